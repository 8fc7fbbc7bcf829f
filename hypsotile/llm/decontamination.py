"""Find benchmark items in training documents, including edited or paraphrased copies.

Rare word n-grams (seeds) are the join keys between passages and items. Only passages with enough
seeds are extracted, and each is aligned with its item using Smith-Waterman, ignoring case and
punctuation. A document's matches never depend on other documents. The benchmark can be any size:
it is joined, and only a fixed-size bitmap is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hypsotile.llm.batches import map_slices, sanitize_text
from hypsotile.llm.joins import document_key, split_by_bloom_filter
from hypsotile.llm.seeds import SeedRule, find_candidate_passages
from hypsotile.llm.words import Words, iter_windows
from hypsotile.operators.skew import salted_join
from hypsotile.operators.tasks import Output, Record, map_groups
from hypsotile.sources.parquet import materialize_as_table

# Per-word alignment scoring: match reward, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_ALIGNMENTS_PER_SALT = 10_000


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for reporting an alignment as a match and a match as contamination.

    A match must reach ``min_similarity`` of the item's maximum score, or the score of
    ``sure_words`` matching words. It also needs at least the score of ``min_words`` matching words,
    or a full match if the item is shorter than that. Matches of items with fewer than
    ``min_item_words`` words, such as "None of the above", are reported but do not count as
    contamination. Set it to 1 to count every match.
    """

    seeds: SeedRule = SeedRule()
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    min_item_words: int = 8

    def needed_score(self, item_words: int) -> float:
        """Return the minimum alignment score required to match an item of this length."""
        required_words = min(self.min_similarity * item_words, self.sure_words)
        return MATCH * max(required_words, min(self.min_words, item_words))


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Find the best match of each benchmark item (``item_id``, ``text``) in each document.

    Each row has the ``doc`` key, the ``item_id``, the alignment ``score``, its ``similarity`` as a
    fraction of the item's maximum score, its ``start`` and exclusive ``end`` as code point offsets
    in the document, and a ``contaminates`` flag. Ties go to the earliest match. Texts that are null
    or have no words match nothing, and the result is empty if either input is. Rows are
    deduplicated by id and text, and ids may be null. A very long document is read in windows, and
    uses about 16 bytes of memory per word.
    """
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    item_lookup = items.select("item_id", sanitize_text().alias("item_text")).distinct()
    item_lookup = materialize_as_table(
        item_lookup.withColumn("item", F.xxhash64("item_text"))
    )
    distinct_items = item_lookup.select("item", "item_text").distinct()
    candidates = materialize_as_table(
        find_candidate_passages(texts, distinct_items, criteria.seeds)
    )
    join_kwargs = {
        "keys": ["item"],
        "spread_by": "doc",
        "counts": candidates.groupBy("item").count(),
    }

    passages = _extract_passages(texts, candidates)
    pairs = salted_join(
        passages, distinct_items, **join_kwargs, rows_per_salt=_ALIGNMENTS_PER_SALT
    )
    match_fields = (
        "score int, similarity double, start int, end int, contaminates boolean"
    )
    schema = StructType(
        [texts.schema["doc"], *StructType.fromDDL(f"item bigint, {match_fields}")]
    )
    aligned = map_slices(pairs, lambda batch: _align_passages(batch, criteria), schema)
    best_match = F.max_by(
        F.struct(*schema.names[2:]), F.struct("score", -F.col("end"), "start")
    )
    matches = aligned.groupBy("doc", "item").agg(best_match.alias("copy"))
    return salted_join(matches, item_lookup, **join_kwargs).select(
        "doc", "item_id", "copy.*"
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and ``copies`` for each input row.

    ``copies`` holds the matches from `find_benchmark_matches`, ordered by item.
    """
    match = F.struct("item_id", "score", "similarity", "start", "end")
    aggs = F.sort_array(F.collect_list(match)).alias("copies"), F.max(
        "contaminates"
    ).alias("any")
    matches_by_doc = materialize_as_table(
        find_benchmark_matches(docs, items, criteria).groupBy("doc").agg(*aggs)
    )
    joined = docs.select(document_key().alias("doc")).join(
        matches_by_doc, "doc", "left"
    )
    return joined.select(
        "doc.doc_id",
        F.col("any").eqNullSafe(True).alias("contaminated"),
        F.coalesce("copies", F.array()).alias("copies"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, and return the rest unchanged."""
    contaminating_matches = find_benchmark_matches(docs, items, criteria).filter(
        "contaminates"
    )
    flagged = materialize_as_table(contaminating_matches.select("doc").distinct())
    candidates, clean = split_by_bloom_filter(docs, document_key(), flagged, "doc")
    keyed = candidates.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return clean.union(keyed.join(flagged, "doc", "left_anti").select("row.*"))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in the passage and the item.

    Ties go to the earliest end. Only one row of the scoring matrix is kept, and gaps along the
    passage are computed with a running maximum.
    """
    gap_costs = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        passage_end = int(row.argmax())
        best = min(best, (-int(row[passage_end]), passage_end, item_end))
    return -best[0], best[1], best[2]


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Bound the alignment score using the longest common subsequence (LCS), with no gap penalty.

    Bit-parallel LCS stores a matrix row in one integer, which is far cheaper than aligning.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(item.tolist()):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item)) - 1
    for word_mask in filter(None, map(word_masks.get, passage.tolist())):
        matched = row & word_mask
        row = ((row + matched) | (row - matched)) & full_mask
    return MATCH * (len(item) - row.bit_count())


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each candidate's ``passage`` and its start offset (``origin``) in the document.

    Each group reads the document text first, then streams its candidates.
    """

    def extract_from_doc(rows: Iterator[Record]) -> Output:
        text, bounds = next(rows).text, None
        for span in rows:
            starts, ends = bounds = bounds or _word_bounds(text)
            start = starts[span.first]
            end = ends[: span.end][-1]
            yield dict(
                doc=span.doc, item=span.item, origin=start, passage=text[start:end]
            )

    candidate_docs, _ = split_by_bloom_filter(texts, "doc", candidates, "doc")
    combined = candidate_docs.dropDuplicates(["doc"]).unionByName(
        candidates, allowMissingColumns=True
    )
    schema = (
        f"{candidates.select('doc', 'item').schema.toDDL()}, origin int, passage string"
    )
    return map_groups(combined, ["doc"], extract_from_doc, schema, order=["first"])


def _word_bounds(text: str) -> tuple[np.ndarray, ...]:
    window_bounds = (
        (
            np.stack((window.words.starts, window.words.ends))[:, : window.n_words]
            + window.first_char
        )
        for window in iter_windows(pa.array([text]))
    )
    return tuple(np.hstack([bounds.astype(np.int32) for bounds in window_bounds]))


def _align_passages(batch: pa.RecordBatch, criteria: ContaminationCriteria) -> dict:
    passages = Words(batch["passage"].to_pylist())
    items = Words(batch["item_text"].to_pylist())
    shifts = batch["origin"].to_numpy() - passages.origins[:-1]
    matches = []
    for row, offset in enumerate(passages.offsets[:-1]):
        item = items.hashes[items.offsets[row] : items.offsets[row + 1]]
        passage = passages.hashes[offset : passages.offsets[row + 1]]
        if match := _find_best_match(item, passage, criteria.needed_score(len(item))):
            score, start, end = match
            span = np.array(
                [passages.starts[offset + start], passages.ends[offset + end - 1]]
            )
            matches.append((row, score, len(item), *(span + shifts[row])))
    row_indices, scores, item_lengths, starts, ends = (
        np.array(matches, np.int32).reshape(-1, 5).T
    )
    return {
        **{name: batch[name].take(row_indices) for name in ("doc", "item")},
        "score": scores,
        "similarity": scores / (MATCH * item_lengths),
        "start": starts,
        "end": ends,
        "contaminates": item_lengths >= criteria.min_item_words,
    }


def _find_best_match(
    item: np.ndarray, passage: np.ndarray, min_score: float
) -> tuple[int, int, int] | None:
    """Return the best alignment's score and word range, or None if it is below ``min_score``."""
    if score_upper_bound(item, passage) < min_score:
        return None
    score, end, item_end = smith_waterman(item, passage)
    if score < min_score:
        return None
    # Align the reversed prefixes to recover the start of the alignment.
    _, length, _ = smith_waterman(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end
