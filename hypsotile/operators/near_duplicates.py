"""Find near-duplicate granules whose file names refer to different squares.

Each granule is treated as a set of (land cell, height) elements. MinHash locality-sensitive hashing
(LSH) generates candidate pairs, land cell counts and a bottom-k sketch prune most of them, and the
rest are compared exactly. Granules are first deduplicated within each square, and versions of the
same square are never paired, so the cost is linear in the number of redeliveries of a square.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.grid import Grid
from hypsotile.operators.granules import (
    SQUARE,
    filter_by_squares,
    with_coordinates,
    map_values,
)
from hypsotile.operators.skew import salted_join, with_group_summary
from hypsotile.operators.tasks import Output, Record, map_groups
from hypsotile.rasters.hashing import splitmix64
from hypsotile.rasters.heights import to_granule_array
from hypsotile.session import materialize

# A pair with similarity s shares a bucket with probability 1 - (1 - s ** 16) ** 256: 99.9% at
# 0.8, 7% at 0.6 and 0.4% at 0.5.
_NUM_BUCKETS = 256
_HASHES_PER_BUCKET = 16
# A sketch of this many hashes estimates similarity with a standard error below 0.02.
_SKETCH_HASHES = 1024
_SKETCH_MARGIN = 0.07
_RASTER_BYTES_PER_SALT = 256 << 20
_COPIES_PER_SALT = 1000
_PAIR_COLUMNS = ["model_a", "salts_a", "model_b", "salts_b"]


def find_similar_granules(
    granules: DataFrame, grid: Grid, threshold: float = 0.8, min_land_cells: int = 100
) -> DataFrame:
    """Return ``path_a``, ``path_b`` and exact Jaccard ``similarity`` for matches across squares."""
    signatures = materialize(
        _compute_signatures(granules, grid, threshold, min_land_cells)
    )
    # Deduplicate by square and land digest. The "model" column is each group's representative path.
    aggregates = F.min("path").alias("model"), F.ceil(
        F.count("*") / _COPIES_PER_SALT
    ).alias("salts")
    files = materialize(
        with_group_summary(signatures, ["square", "digest"], "path", *aggregates)
    )
    representatives = files.filter("path = model")
    candidates = materialize(
        _filter_by_sketch_similarity(
            _find_candidate_pairs(representatives, threshold),
            representatives,
            threshold,
        )
    )

    identical_pairs = candidates.filter("identical").select(
        *_PAIR_COLUMNS, F.lit(1.0).alias("similarity")
    )
    scored_pairs = _measure(candidates.filter("not identical"), granules, grid)
    pairs = identical_pairs.union(scored_pairs.filter(F.col("similarity") >= threshold))
    for end in "ab":
        pairs = _expand_exact_duplicates(pairs, files, end)
    return pairs.select(
        F.least("copy_a", "copy_b").alias("path_a"),
        F.greatest("copy_a", "copy_b").alias("path_b"),
        "similarity",
    )


def _compute_signatures(
    granules: DataFrame, grid: Grid, threshold: float, min_land_cells: int
) -> DataFrame:
    """Compute each granule's land digest, LSH buckets, land cell count and bottom-k sketch."""

    def compute_signature(values: np.ndarray) -> dict:
        land_heights = np.maximum(values, 0).ravel()
        if len(land_indexes := np.flatnonzero(land_heights)) < max(min_land_cells, 1):
            return {}
        cell_hashes = splitmix64(land_indexes << 16 | land_heights[land_indexes])
        # A matching granule with fewer land cells may use fewer bins.
        bin_counts = {
            _count_hash_bins(len(cell_hashes)),
            _count_hash_bins(threshold * len(cell_hashes)),
        }
        buckets = np.unique(
            [_compute_lsh_buckets(cell_hashes, n_bins) for n_bins in bin_counts]
        )
        sketch_size = min(_SKETCH_HASHES, len(cell_hashes))
        return dict(
            digest=hashlib.sha256(land_heights).digest(),
            buckets=buckets.view(np.int64),
            land=len(cell_hashes),
            sketch=np.partition(cell_hashes, sketch_size - 1)[:sketch_size].astype(
                np.int32
            ),
        )

    rasters = granules.select("path", *SQUARE, "heights")
    schema = "digest binary, buckets array<bigint>, land int, sketch array<int>"
    signatures = map_values(rasters, grid, compute_signature, schema).filter(
        "digest is not null"
    )
    return signatures.withColumn("square", F.struct(*SQUARE)).drop(*SQUARE)


def _count_hash_bins(n_cells: float) -> int:
    """Return how many bins one hash function can fill without its buckets sharing cells."""
    valid_counts = (
        n_bins
        for n_bins in (4, 16, 64, _NUM_BUCKETS)
        if n_cells >= 2 * _HASHES_PER_BUCKET * n_bins
    )
    return max(valid_counts, default=1)


def _compute_lsh_buckets(cell_hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Hash cells onto rings of ``n_bins`` bins and sum each bin's lowest hashes into a bucket key.

    Small sets use many hash rings and large sets only one, so the hashing cost is roughly constant.
    """
    rings = np.sort(
        splitmix64(
            cell_hashes + np.arange(_NUM_BUCKETS // n_bins, dtype=np.uint64)[:, None]
        )
    )
    bin_starts = np.arange(n_bins, dtype=np.uint64)[:, None] * (
        np.iinfo(np.uint64).max // n_bins
    )
    offsets = np.arange(_HASHES_PER_BUCKET)
    min_hashes = [
        ring.take(ring.searchsorted(bin_starts) + offsets, mode="wrap")
        for ring in rings
    ]
    return np.concatenate(min_hashes).sum(axis=1)


def _find_candidate_pairs(representatives: DataFrame, threshold: float) -> DataFrame:
    """Pair representatives from different squares with a shared bucket and similar land counts."""
    columns = ("model", "salts", "digest", "land")
    bucket_members = representatives.select(
        *columns, "square", F.explode("buckets").alias("key")
    )
    squares = F.collect_set("square").alias("squares")
    later_squares = F.filter("squares", lambda square: square > F.col("square"))
    probes = with_group_summary(bucket_members, ["key"], "model", squares).select(
        "key",
        F.explode(later_squares).alias("square"),
        *(F.col(name).alias(f"{name}_a") for name in columns),
    )
    has_similar_size = (
        F.least("land", "land_a") / F.greatest("land", "land_a") >= threshold
    )
    candidates = (
        probes.join(bucket_members, ["key", "square"])
        .filter(has_similar_size)
        .selectExpr(
            "model_a",
            "salts_a",
            "model as model_b",
            "salts as salts_b",
            "digest = digest_a identical",
        )
    )
    return candidates.distinct()


def _filter_by_sketch_similarity(
    pairs: DataFrame, representatives: DataFrame, threshold: float
) -> DataFrame:
    """Keep pairs whose sketch-estimated similarity is at least ``threshold - _SKETCH_MARGIN``."""
    joined = pairs
    for end, other_end in ("ab", "ba"):
        sketches = representatives.selectExpr(
            f"model as model_{end}", f"struct(land, sketch) as {end}"
        )
        joined = salted_join(joined, sketches, [f"model_{end}"], f"model_{other_end}")
    overlap_sql = "size(array_intersect(a.sketch, b.sketch)) / greatest(size(a.sketch), size(b.sketch))"
    intersection_size = F.expr(f"{overlap_sql} * greatest(a.land, b.land)")
    jaccard_estimate = intersection_size / (
        F.col("a.land") + F.col("b.land") - intersection_size
    )
    return joined.filter(jaccard_estimate >= threshold - _SKETCH_MARGIN).select(
        pairs.columns
    )


def _expand_exact_duplicates(pairs: DataFrame, files: DataFrame, end: str) -> DataFrame:
    """Expand side ``end`` of each pair to one row per file in that representative's group."""
    salted_pairs = pairs.withColumn(
        "salt", F.expr(f"explode(sequence(0, salts_{end} - 1))")
    )
    duplicates = files.selectExpr(
        f"model as model_{end}",
        "pmod(xxhash64(path), salts) as salt",
        f"path as copy_{end}",
    )
    return salted_pairs.join(duplicates, [f"model_{end}", "salt"]).drop("salt")


def _measure(pairs: DataFrame, granules: DataFrame, grid: Grid) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair from its two rasters."""

    def compute_jaccard(rows: Iterator[Record]) -> Output:
        first, second = rows
        a, b = (
            to_granule_array(row.heights, grid.granule_side) for row in (first, second)
        )
        intersection_size = np.count_nonzero((a == b) & (a > 0))
        union_size = (
            np.count_nonzero(a > 0) + np.count_nonzero(b > 0) - intersection_size
        )
        yield dict(first._asdict(), similarity=intersection_size / union_size)

    path = F.explode(F.array("model_a", "model_b")).alias("path")
    pair_paths = pairs.select(F.struct(*_PAIR_COLUMNS).alias("pair"), path)
    rows_per_salt = max(1, _RASTER_BYTES_PER_SALT // grid.granule_bytes)
    rasters = filter_by_squares(granules, with_coordinates(pair_paths)).select(
        "path", "heights"
    )
    pair_rasters = salted_join(
        pair_paths, rasters, ["path"], "pair", rows_per_salt=rows_per_salt
    )
    schema = f"{pairs.select(*_PAIR_COLUMNS).schema.toDDL()}, similarity double"
    return map_groups(
        pair_rasters.select("pair.*", "heights"), _PAIR_COLUMNS, compute_jaccard, schema
    )
