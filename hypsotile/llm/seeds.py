"""Match document passages to benchmark items using rare word n-grams (seeds) as join keys.

Frequency is measured over the benchmark items, so a leak is detected even if it is repeated across
the corpus. An n-gram shared by many items is extended until few share it. This limits join fan-out:
each document hit matches only a few items, however many items and documents use a common phrase.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hypsotile.llm.batches import map_slices
from hypsotile.llm.joins import SIEVE_BITS, build_bloom_filter, with_group_aggregates
from hypsotile.llm.words import Words, iter_windows
from hypsotile.operators.skew import salted_join
from hypsotile.sources.parquet import materialize_as_table

# Padding around a passage, and extra distance allowed between supporting seeds, in words.
_MARGIN = 16


@dataclass(frozen=True)
class SeedRule:
    """Settings for selecting an item's seed n-grams.

    At each word offset, the seed is the shortest n-gram of at least ``min_words`` words that occurs
    in at most ``max_items`` distinct items. An n-gram of ``max_words`` words qualifies regardless
    of frequency, as does a whole item, however short. To detect copies with no intact run of
    ``min_words`` words, rare gapped n-grams (two shorter runs around one replaced word) are also
    used as seeds.
    """

    min_words: int = 3
    max_words: int = 13
    max_items: int = 8

    @property
    def gapped_words(self) -> int:
        """Number of words spanned by a gapped seed, including the gap."""
        return 2 * self.min_words - 1


def find_candidate_passages(
    texts: DataFrame, items: DataFrame, rule: SeedRule
) -> DataFrame:
    """Return word ranges [``first``, ``end``) in each ``doc`` that may contain an ``item``.

    A candidate requires two nearby seed hits for the item, or one seed that is long or covers the
    whole item. Each passage is padded to fit the whole item around its seeds, and its length is
    bounded relative to the item's.
    """
    ngrams = materialize_as_table(_build_seeds_and_prefixes(items, rule))
    seeds = (
        ngrams.filter("is_seed")
        .groupBy("gram", "item", "item_words", "words")
        .agg(
            F.max("offset").alias("before"),
            F.max(F.expr("item_words - offset")).alias("after"),
        )
    )
    hits = salted_join(
        materialize_as_table(_find_seed_hits(texts, ngrams, rule)),
        seeds,
        ["gram"],
        "doc",
    )

    pos = F.col("at")
    max_distance = F.col("item_words") + _MARGIN
    window = Window.partitionBy("doc", "item").orderBy(pos)
    nearest_distance = F.least(
        pos - F.lag(pos).over(window), F.lead(pos).over(window) - pos
    )
    min_standalone_words = F.least(
        "item_words", F.lit(min(2 * rule.min_words, rule.max_words))
    )
    flagged = hits.withColumn(
        "supported",
        (F.col("words") >= min_standalone_words) | (nearest_distance <= max_distance),
    )
    passages = (
        flagged.filter("supported")
        .groupBy("doc", "item", F.floor(pos / (8 * max_distance)))
        .agg(
            F.greatest(F.min(pos - 2 * F.col("before")) - _MARGIN, F.lit(0)).alias(
                "first"
            ),
            (F.max(pos + 2 * F.col("after")) + _MARGIN).alias("end"),
        )
    )
    return passages.select("doc", "item", "first", "end")


def _build_seeds_and_prefixes(items: DataFrame, rule: SeedRule) -> DataFrame:
    """Return every item's seeds and the frequent prefix n-grams they were extended from."""

    def iter_ngrams(words: Words) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        for n in range(1, rule.max_words + 1):
            yield n, False, *words.ngrams(n)
        yield rule.gapped_words - 1, True, *words.ngrams(
            rule.gapped_words, gap=rule.min_words - 1
        )

    def extract_ngrams(batch: pa.RecordBatch) -> dict:
        words = Words(batch["item_text"].to_pylist())
        columns = zip(*(np.broadcast_arrays(*group) for group in iter_ngrams(words)))
        word_counts, gapped, starts, hashes = map(np.concatenate, columns)
        row_indices = words.owners[starts]
        return {
            "item": batch["item"].take(row_indices),
            "item_words": np.diff(words.offsets)[row_indices],
            "offset": starts - words.offsets[row_indices],
            "words": word_counts,
            "gapped": gapped,
            "gram": hashes.view(np.int64),
        }

    schema = (
        "item long, item_words long, offset long, words long, gapped boolean, gram long"
    )
    ngram_size = F.col("words")
    ngrams = map_slices(items, extract_ngrams, schema, slice_bytes=1 << 17)
    ngrams = ngrams.filter(ngram_size >= F.least("item_words", F.lit(rule.min_words)))
    with_counts = with_group_aggregates(
        ngrams, "gram", "item", F.count_distinct("item").alias("holders")
    )
    is_eligible = (F.col("holders") <= rule.max_items) | ngram_size.isin(
        rule.max_words, F.col("item_words")
    )
    seed_size = F.min(F.when(is_eligible, ngram_size)).over(
        Window.partitionBy("item", "offset", "gapped")
    )
    selected = with_counts.withColumn("shortest", seed_size).filter("words <= shortest")
    return selected.withColumn("is_seed", F.expr("words = shortest"))


def _find_seed_hits(texts: DataFrame, ngrams: DataFrame, rule: SeedRule) -> DataFrame:
    """Return each ``gram`` in a ``doc`` that may be a seed, with its word offset (``at``)."""
    probe_filter = _build_bloom_filter(
        ngrams.selectExpr("if(is_seed, gram, ~gram) as key")
    )
    # Safe to collect: there are fewer than min_words distinct sizes.
    size_rows = (
        ngrams.filter(F.col("words") < rule.min_words)
        .select("words")
        .distinct()
        .collect()
    )
    short_sizes = [size for (size,) in size_rows]

    def iter_candidates(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield from map(words.ngrams, short_sizes)
        yield words.ngrams(rule.gapped_words, gap=rule.min_words - 1)
        prefix_starts = None
        for n in range(rule.min_words, rule.max_words + 1):
            starts, hashes = words.ngrams(n, among=prefix_starts)
            yield starts, hashes
            prefix_starts = starts[probe_filter(~hashes)]

    def extract_hits(batch: pa.RecordBatch) -> dict:
        hits = []
        for window in iter_windows(
            batch["text"], lookahead=max(rule.max_words, rule.gapped_words)
        ):
            words = window.words
            for starts, hashes in iter_candidates(words):
                hit_indices = probe_filter(
                    hashes[: np.searchsorted(starts, window.n_words)]
                )
                row_indices = words.owners[starts[hit_indices]]
                positions = (
                    window.first_word + starts[hit_indices] - words.offsets[row_indices]
                )
                hits.append(
                    (row_indices, positions, hashes[hit_indices].view(np.int64))
                )
        row_indices, positions, hashes = map(np.concatenate, zip(*hits))
        return {"doc": batch["doc"].take(row_indices), "at": positions, "gram": hashes}

    schema = StructType(
        [texts.schema["doc"], *StructType.fromDDL("at bigint, gram bigint")]
    )
    return map_slices(texts, extract_hits, schema)


def _build_bloom_filter(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build and broadcast a fixed-size Bloom filter over the ``key`` column.

    Returns a function that maps an array of hashes to the indices of possible matches.
    """
    halves = keys.select(
        F.explode(F.array("key", F.shiftright("key", 32))).alias("half")
    )
    filter_words = build_bloom_filter(halves, F.col("half")).toArrow()
    bitmap = np.zeros(SIEVE_BITS // 64, np.int64)
    bitmap[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    broadcast_bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bits(hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (SIEVE_BITS - 1)
        return np.flatnonzero(
            (broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1
        )

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        candidates = probe_bits(hashes)
        return candidates[probe_bits(hashes[candidates] >> 32)]

    return probe_filter
