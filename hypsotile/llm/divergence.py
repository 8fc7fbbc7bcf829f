"""Measure how term distributions diverge between the sources of a corpus, per language.

Each source gets a smoothed distribution over its language's vocabulary, in integer parts per
billion. It is stored sparsely: one posting per term the source uses, and one baseline probability
for all other terms.

Pairwise distances between sources are a sparse matrix product, computed row by row following
Gustavson (1978). Each source looks up its terms in an inverted index and scatters the results into
a dense accumulator with one slot per peer, so pairs of postings are never emitted. The matrix is
tiled by source block and term shard, and Spark sums over the shards. The shard count is chosen per
block pair based on its size, so a very large source is split without splitting all the others.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypsotile.llm.batches import (
    map_slices,
    counts_to_offsets,
    sanitize_text,
    concat_ranges,
)
from hypsotile.llm.joins import with_group_aggregates
from hypsotile.operators.skew import broadcast_if_small, salted_join
from hypsotile.operators.tasks import Columns, Output, map_cogroups
from hypsotile.sources.parquet import materialize_as_table

SCALE = 1_000_000_000

SOURCES_PER_BLOCK = 256
POSTINGS_PER_SHARD = 32_768

# A term is a run of ASCII letters and non-ASCII characters. All other bytes map to a space.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_SLICE_BYTES = 3 << 20
_GROUP = ["lang", "source"]
_TILE = ["lang", "shard", "row_block", "peer_block"]


@dataclass(frozen=True)
class SourceProfiles:
    """Per-source term distributions of a corpus, as returned by `profile_sources`.

    ``groups`` has one row per ``lang`` and ``source``, with the ``baseline`` probability of an
    unseen term. ``postings`` has the probability (``share``) of each ``term`` the source uses,
    along with that term's probability across the whole language (``lang_share``).
    """

    groups: DataFrame
    postings: DataFrame

    def distances(self) -> DataFrame:
        """Return the L1 ``distance`` from each source to every ``peer`` in the same language.

        Peers are ranked by descending distance, with ties broken by ascending name. All distances
        are 0 for a language with an empty vocabulary.
        """
        layout = materialize_as_table(_build_tile_layout(self.groups))
        layout = broadcast_if_small(layout, layout.count())
        groups = _replicate_to_tiles(self.groups, layout, _explode_range("shards"))
        postings = _replicate_to_tiles(
            self.postings, layout, F.pmod(F.xxhash64("term"), "shards")
        )
        postings = postings.select(*_TILE, "source", "term", "share")
        schema = "lang string, one string, other string, distance bigint"
        partial_distances = map_cogroups(
            groups, postings, _TILE, _tile_distances, schema
        )
        pairs = partial_distances.groupBy("lang", "one", "other").agg(
            F.sum("distance").alias("distance")
        )
        both_directions = "inline(array((one as source, other as peer), (other as source, one as peer)))"
        return _with_rank(
            pairs.selectExpr("lang", both_directions, "distance"), "distance", "peer"
        )

    def distinctive_terms(self, top: int = 50) -> DataFrame:
        """Return each source's ``top`` terms by ``excess`` (``share`` minus ``lang_share``).

        Only terms that occur in the source are considered. Ties are broken by ascending term.
        """
        excess = (F.col("share") - F.col("lang_share")).alias("excess")
        overrepresented = self.postings.select(*_GROUP, "term", excess).filter(
            "excess > 0"
        )
        return _with_rank(overrepresented, "excess", "term").filter(
            F.col("rank") <= top
        )


def profile_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5
) -> SourceProfiles:
    """Build term distributions per ``lang`` and ``source`` from the full, ASCII-lowercased texts.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its rows.
    Given N occurrences of those terms, a share is
    ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``, computed exactly.

    A null text, language or source is treated as an empty string, and a group with no terms still
    gets a baseline. Duplicate rows are each counted, other columns are ignored, and empty input
    yields no groups. Long texts are not chunked and need about 12 bytes of memory per character.
    """
    if smoothing < 1:
        raise ValueError(
            "without smoothing, a source that uses no kept term has no distribution"
        )

    def smoothed_share(count: str, total: str) -> Column:
        # Use a decimal: ten billion occurrences of a term would overflow a bigint here.
        numerator = f"cast({count} + {smoothing} as decimal(20)) * {SCALE}"
        return F.expr(
            f"1 + {numerator} div greatest({total} + {smoothing} * vocabulary, 1)"
        )

    counts = materialize_as_table(
        _filter_to_vocabulary(_term_counts(docs), min_documents)
    )
    groups = materialize_as_table(
        _aggregate_group_totals(counts).withColumn(
            "baseline", smoothed_share("0", "total")
        )
    )
    vocab_counts = counts.filter("term != ''")
    group_sizes = groups.select(*_GROUP, F.col("n_terms").alias("count"))
    postings = salted_join(
        vocab_counts, groups, _GROUP, "term", counts=group_sizes
    ).select(
        *_GROUP,
        "term",
        smoothed_share("uses", "total").alias("share"),
        smoothed_share("lang_uses", "lang_total").alias("lang_share"),
        "block",
    )
    return SourceProfiles(groups, materialize_as_table(postings))


def _term_counts(docs: DataFrame) -> DataFrame:
    """Compute term frequency (``uses``) and document frequency (``documents``) per group."""
    columns = (*_GROUP, "text")
    rows = docs.select(
        *(sanitize_text(F.col(name).cast("string")).alias(name) for name in columns)
    )
    schema = "lang string, source string, term string, uses bigint, documents bigint"
    partial_counts = map_slices(rows, _count_terms, schema, _SLICE_BYTES).groupBy(
        *_GROUP, "term"
    )
    return partial_counts.agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents")
    )


def _count_terms(rows: pa.RecordBatch) -> dict:
    """Compute term and document frequencies per group for one record batch.

    Prepending a space makes every text emit the empty term, so groups with no terms are preserved.
    """
    texts = pc.ascii_lower(pc.binary_replace_slice(rows["text"], 0, 0, " "))
    *layout_buffers, data_buffer = texts.buffers()
    cleaned_buffers = [
        *layout_buffers,
        pa.py_buffer(data_buffer.to_pybytes().translate(_TERM_BYTES)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(rows), cleaned_buffers)
    )
    terms = tokens.flatten().dictionary_encode()
    n_terms = len(terms.dictionary)
    doc_term_keys = (
        pc.list_parent_indices(tokens).to_numpy() * n_terms + terms.indices.to_numpy()
    )
    doc_term_keys, term_freqs = np.unique(doc_term_keys, return_counts=True)

    lang_ids, source_ids = (rows[name].dictionary_encode().indices for name in _GROUP)
    _, group_first_rows, group_ids = np.unique(
        [lang_ids, source_ids], axis=1, return_index=True, return_inverse=True
    )
    group_term_keys = pa.array(
        group_first_rows[group_ids][doc_term_keys // n_terms] * n_terms
        + doc_term_keys % n_terms
    ).dictionary_encode()
    first_rows, term_ids = np.divmod(group_term_keys.dictionary.to_numpy(), n_terms)
    return {
        **{name: rows[name].take(first_rows) for name in _GROUP},
        "term": terms.dictionary.take(term_ids),
        "uses": np.bincount(group_term_keys.indices, term_freqs).astype(np.int64),
        "documents": np.bincount(group_term_keys.indices),
    }


def _filter_to_vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """Filter the counts to vocabulary terms and the empty term, and add ``lang_uses``.

    Within a language, a term has at most one row per source, and exactly one is ``is_first``.
    """
    term_window = Window.partitionBy("lang", "term")
    flagged = counts.select(
        "*",
        F.sum("uses").over(term_window).alias("lang_uses"),
        (F.min("source").over(term_window) == F.col("source")).alias("is_first"),
        (F.sum("documents").over(term_window) >= min_documents).alias("is_kept"),
    )
    return flagged.filter("is_kept or term = ''").drop("documents", "is_kept")


def _aggregate_group_totals(counts: DataFrame) -> DataFrame:
    """Return one row per group with its totals, its language's totals and its source ``block``."""
    is_term = F.col("term") != ""
    groups = counts.groupBy(*_GROUP).agg(
        F.sum(F.when(is_term, F.col("uses")).otherwise(0)).alias("total"),
        F.count_if(is_term).alias("n_terms"),
        F.count_if(is_term & F.col("is_first")).alias("n_firsts"),
    )
    with_lang_totals = with_group_aggregates(
        groups,
        "lang",
        "source",
        F.sum("n_firsts").alias("vocabulary"),
        F.sum("total").alias("lang_total"),
        F.ceil(F.count("*") / SOURCES_PER_BLOCK).alias("blocks"),
    )
    return with_lang_totals.withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))


def _build_tile_layout(groups: DataFrame) -> DataFrame:
    """Compute ``shards`` for each (``block``, ``partner``) pair, sized for the larger block."""
    required_shards = (F.floor(F.sum("n_terms") / POSTINGS_PER_SHARD) + 1).alias(
        "needed"
    )
    blocks = groups.groupBy("lang", "blocks", "block").agg(required_shards)
    pair_window = Window.partitionBy(
        "lang", F.least("block", "partner"), F.greatest("block", "partner")
    )
    block_pairs = blocks.withColumn("partner", _explode_range("blocks"))
    return block_pairs.select(
        "lang", "block", "partner", F.max("needed").over(pair_window).alias("shards")
    )


def _replicate_to_tiles(rows: DataFrame, layout: DataFrame, shard: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its source's ``block`` with each block."""
    replicated = rows.join(layout, ["lang", "block"]).withColumn("shard", shard)
    return replicated.withColumns(
        {
            "row_block": F.least("block", "partner"),
            "peer_block": F.greatest("block", "partner"),
        }
    )


def _explode_range(count: str) -> Column:
    return F.expr(f"explode(sequence(0L, {count} - 1))")


def _tile_distances(groups: pa.Table, postings: pa.Table) -> Output:
    """Yield one term shard's contribution to the distance of each source pair in a tile.

    Shard 0 starts by assuming neither source uses any term, so every vocabulary term contributes
    the difference between their baselines. For a term used by one source, that is replaced by the
    difference between its share and the other's baseline. Terms used by both get a further
    correction.
    """
    (tile,) = groups.slice(0, 1).to_pylist()
    langs, sources, blocks, baselines = (
        groups[name].to_numpy() for name in (*_GROUP, "block", "baseline")
    )
    source_ids = pc.index_in(
        postings["source"], groups["source"].combine_chunks()
    ).to_numpy()
    term_ids = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    shares = postings["share"].to_numpy()
    postings_by_source = np.split(
        np.argsort(source_ids),
        np.cumsum(np.bincount(source_ids, minlength=len(sources))),
    )

    baseline_diffs = abs(baselines[:, None] - baselines)
    one_sided_corrections = np.stack(
        [
            _sum_abs_differences(shares[posting_ids], baselines)
            - len(posting_ids) * diff
            for posting_ids, diff in zip(postings_by_source, baseline_diffs)
        ]
    )
    disjoint_distances = (
        one_sided_corrections
        + one_sided_corrections.T
        + (tile["shard"] == 0) * tile["vocabulary"] * baseline_diffs
    )

    is_peer = blocks == tile["peer_block"]
    inverted_index = np.flatnonzero(is_peer[source_ids])
    inverted_index = inverted_index[np.argsort(term_ids[inverted_index])]
    list_sizes = np.bincount(term_ids[inverted_index], minlength=len(term_ids))
    list_offsets = counts_to_offsets(list_sizes)
    indexed_peers = source_ids[inverted_index]
    indexed_shares = shares[inverted_index]
    for row in np.flatnonzero(blocks == tile["row_block"]):
        posting_ids, accumulator = postings_by_source[row], disjoint_distances[row]
        matches = concat_ranges(
            list_offsets[term_ids[posting_ids]], list_sizes[term_ids[posting_ids]]
        )
        peers = indexed_peers[matches]
        peer_shares = indexed_shares[matches]
        row_shares = shares[posting_ids].repeat(list_sizes[term_ids[posting_ids]])
        already_counted = (
            abs(row_shares - baselines[peers])
            + abs(peer_shares - baselines[row])
            - baseline_diffs[row, peers]
        )
        np.add.at(accumulator, peers, abs(row_shares - peer_shares) - already_counted)
        is_peer[row] = False
        yield Columns(
            lang=langs[is_peer],
            one=sources[[row]],
            other=sources[is_peer],
            distance=accumulator[is_peer],
        )


def _sum_abs_differences(values: np.ndarray, baselines: np.ndarray) -> np.ndarray:
    """Return, for each baseline, the sum of its absolute differences from all values."""
    sorted_values = np.sort(values)
    n_below = np.searchsorted(sorted_values, baselines)
    prefix_sums = counts_to_offsets(sorted_values)
    return (
        prefix_sums[-1]
        - 2 * prefix_sums[n_below]
        + baselines * (2 * n_below - len(values))
    )


def _with_rank(rows: DataFrame, order_by: str, name: str) -> DataFrame:
    rank_window = Window.partitionBy(*_GROUP).orderBy(F.desc(order_by), name)
    return rows.withColumn("rank", F.row_number().over(rank_window))
