"""SimHash near-duplicate detection using an inverted index over fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each
(position, byte) to a posting list of fingerprints. Scanning these lists counts the matching bytes
per pair, and only candidate pairs that meet the minimum are verified.

A single index would put 1/256 of the corpus in every posting list, so it is sharded by a pair's
first three matching bytes, and each shard indexes the positions after those. Fingerprints are
deduplicated, skewed shards are split into tiles, and tasks emit a forest instead of every edge.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.llm.batches import (
    make_arrow_udf,
    counts_to_offsets,
    sanitize_text,
    concat_ranges,
)
from hypsotile.llm.components import find_connected_components, to_star_edges
from hypsotile.llm.joins import (
    document_key,
    split_by_bloom_filter,
    with_group_aggregates,
)
from hypsotile.llm.shingles import shingle_hashes
from hypsotile.operators.skew import salted_join
from hypsotile.session import ship_package, get_shuffle_partitions
from hypsotile.sources.parquet import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 8192

_FINGERPRINT_BYTES = 8
_SHARD_BYTES = 3
_MAX_TILED_SHARDS = 100_000
_HITS_PER_STEP = 1 << 20
_BITS_OF_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little") * 1.0
)


def fingerprint(spark: SparkSession, text: Column | str, shingle_words: int) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digests = (
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(digests), "<i8"))

    return make_arrow_udf(spark, compute_fingerprints, "bigint")(sanitize_text(text))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest id in the connected component. Blank texts and rows with a null id are matched as
    usual; ``component_id`` is null only if every id in the component is null. Empty input gives
    empty output, and very long texts are processed in windows to bound memory use.
    """
    with_roots = _with_roots(docs, shingle_words, max_distance)
    grouped = with_group_aggregates(
        with_roots, "root", "doc", F.min("doc.doc_id").alias("component_id")
    )
    return grouped.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each `group_near_duplicates` group to the single row with the smallest id.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    with_roots = _with_roots(docs, shingle_words, max_distance)
    min_doc = F.min("doc").alias("kept")
    group_size = F.count("*").alias("n")
    grouped = with_group_aggregates(with_roots, "root", "doc", min_doc, group_size)
    drop_flags = grouped.filter("n > 1").select(
        "doc", (F.col("doc") != F.col("kept")).alias("goes")
    )
    drop_flags = materialize_as_table(drop_flags.distinct())
    candidates, unique_docs = split_by_bloom_filter(
        docs, document_key(), drop_flags, "doc"
    )
    keyed = candidates.select(document_key().alias("doc"), F.struct("*").alias("row"))
    deduplicated = keyed.join(
        drop_flags.filter("goes"), "doc", "left_anti"
    ).dropDuplicates(["doc"])
    return unique_docs.union(deduplicated.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges between ``fingerprint`` values, each from a ``child`` to a smaller ``parent``.

    The graph has the same connected components as the graph of all pairs within ``max_distance``,
    with far fewer edges.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"only distances from 0 to {_FINGERPRINT_BYTES - 1} guarantee a shared byte"
        )
    min_shared = _FINGERPRINT_BYTES - max_distance
    shard_bytes = min(_SHARD_BYTES, min_shared - 1)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, prefix_lengths, values in _rebatch_by_cell(batches):
            edges = np.empty((2, 0), np.int64)
            for pairs, match_counts in _count_shared_bytes(
                cells, prefix_lengths, values
            ):
                left, right = candidates = values[
                    pairs[:, shard_bytes + match_counts >= min_shared]
                ]
                within_distance = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                edges = to_star_edges(
                    np.hstack((edges, candidates[:, within_distance]))
                )
            yield pa.record_batch(list(edges), ["child", "parent"])

    ship_package(fingerprints.sparkSession)
    shard_positions = list(combinations(range(max_distance + shard_bytes), shard_bytes))
    # Rows are tiny, so partitions sized by bytes would give each task millions of entries to sort.
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    distinct = distinct.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), F.xxhash64("fingerprint")
    )
    entries = _assign_cells(distinct, shard_positions, tile_size)
    return entries.mapInArrow(find_edges, "child bigint, parent bigint")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    counts = np.zeros((_FINGERPRINT_BYTES, 256), np.int64)
    for hashes in shingle_hashes(text, shingle_words):
        bins = hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) + 256 * np.arange(
            _FINGERPRINT_BYTES
        )
        counts += np.bincount(bins.ravel(), minlength=counts.size).reshape(counts.shape)
    return np.packbits(
        2 * (counts @ _BITS_OF_BYTE) > counts[0].sum(), bitorder="little"
    ).tobytes()


def _with_roots(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and ``root`` (its component's min fingerprint)."""
    simhash = fingerprint(docs.sparkSession, "text", shingle_words)
    fingerprints = materialize_as_table(
        docs.select(document_key().alias("doc"), simhash.alias("fingerprint"))
    )
    roots = find_connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    joined = salted_join(fingerprints, roots, ["fingerprint"], "doc", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _assign_cells(
    fingerprints: DataFrame, shard_positions: list[tuple[int, ...]], tile_size: int
) -> DataFrame:
    """Replicate each fingerprint to one shard per combination in ``shard_positions``.

    Each shard is one cell, except skewed shards, which get one cell per pair of tiles. Partitions
    are sorted by ``cell``. ``lead`` is the prefix length in bytes, through the last shard key byte.
    """
    masks = np.array(
        [sum(0xFF << 8 * pos for pos in choice) for choice in shard_positions],
        np.uint64,
    )
    mask = F.array(
        *(F.lit(value).cast("bigint") for value in masks.view(np.int64).tolist())
    )
    prefix_lengths = F.lit([max(choice, default=-1) + 1 for choice in shard_positions])
    choice = F.col("choice")
    shard = F.xxhash64(choice, F.col("fingerprint").bitwiseAND(mask[choice]))
    entries = fingerprints.withColumn(
        "choice", F.explode(F.lit(list(range(len(shard_positions)))))
    )

    shard_sizes = (
        entries.groupBy(shard.alias("shard")).count().filter(F.col("count") > tile_size)
    )
    skewed_shards = shard_sizes.orderBy(F.desc("count"), "shard").limit(
        _MAX_TILED_SHARDS
    )
    n_tiles = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    other_tile = F.col("other")
    tiled = (
        entries.join(F.broadcast(skewed_shards), shard == F.col("shard"), "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumn(
            "tile_pair",
            F.least(tile, other_tile) * n_tiles + F.greatest(tile, other_tile),
        )
        .select("fingerprint", "choice", "tile_pair")
    )
    cell = F.xxhash64(shard, "tile_pair")
    partitioned = tiled.repartition(cell)
    with_cells = partitioned.select(
        cell.alias("cell"), prefix_lengths[choice].alias("lead"), "fingerprint"
    )
    return with_cells.sortWithinPartitions("cell")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input on cell boundaries, yielding matrices with one row per input column."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack((pending, [column.to_numpy() for column in batch.columns]))
        complete, pending = np.hsplit(
            columns, np.searchsorted(columns[0], columns[0, -1:])
        )
        yield complete
    yield pending


def _count_shared_bytes(
    cells: np.ndarray, prefix_lengths: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of same-cell candidate pairs and how many posting lists each shares."""
    _, cell, sizes = np.unique(cells, return_inverse=True, return_counts=True)
    indexed = (np.arange(_FINGERPRINT_BYTES) >= prefix_lengths[:, None]) & (
        sizes[cell, None] > 1
    )
    entry, position = np.nonzero(indexed)
    index_keys = (cell[entry] * _FINGERPRINT_BYTES + position) << 8 | (
        values[entry] >> 8 * position
    ) & 0xFF
    order = np.argsort(index_keys, kind="stable")
    postings = entry[order]
    posting_idx = np.argsort(order)
    n_following = (
        np.searchsorted(index_keys[order], index_keys, "right") - posting_idx - 1
    )

    # Scan all of an entry's posting lists in the same step so its match counts are complete.
    step = (
        counts_to_offsets(n_following)[np.searchsorted(entry, entry)] // _HITS_PER_STEP
    )
    for chunk in np.split(np.arange(len(entry)), np.flatnonzero(np.diff(step)) + 1):
        left = np.repeat(entry[chunk], n_following[chunk])
        right = postings[concat_ranges(posting_idx[chunk] + 1, n_following[chunk])]
        pairs, match_counts = np.unique(left << 32 | right, return_counts=True)
        yield np.stack((pairs >> 32, pairs & 0xFFFFFFFF)), match_counts
