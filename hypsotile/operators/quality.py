"""Data quality checks for delivered height files: per-file validity and cross-file consistency."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.names import is_valid_square, parse_square_coords
from hypsotile.grid import MAX_GROUND_HEIGHT, MIN_GROUND_HEIGHT, MAX_HEIGHT, VOID, Grid
from hypsotile.operators.granules import (
    SQUARE,
    decode,
    filter_by_squares,
    with_coordinates,
    with_value_range,
)
from hypsotile.operators.lanes import Lanes, make_max_height_combiner
from hypsotile.operators.skew import with_group_summary
from hypsotile.operators.surface import reduce_by_square, map_merged
from hypsotile.operators.tasks import Output, Record, map_rows
from hypsotile.rasters.heights import pack, unpack
from hypsotile.session import materialize


def compute_file_stats(files: DataFrame, grid: Grid) -> DataFrame:
    """Return one row with the file, granule, square and void cell counts and the height range."""
    heights = F.when(F.isnotnull("lat"), F.col("heights")).alias("heights")
    ranges = with_value_range(decode(files, grid).select(*SQUARE, heights), grid)
    return ranges.agg(
        F.count("*").alias("n_files"),
        F.count("void_cells").alias("n_granules"),
        F.count_distinct(F.when(F.isnotnull("void_cells"), F.col("lat")), "lng").alias(
            "n_squares"
        ),
        F.min("min_elev").alias("min_elev"),
        F.max("max_elev").alias("max_elev"),
        F.coalesce(F.sum("void_cells"), F.lit(0)).alias("void_cells"),
    )


def with_validation_result(files: DataFrame, grid: Grid) -> DataFrame:
    """Add each file's actual size as ``n_bytes`` and its first error (or ``ok``) as ``verdict``."""

    def validate_values(file: Record) -> Output:
        yield dict(
            file._asdict(),
            verdict=file.verdict or _validate_height_values(file.content),
        )

    size = F.octet_length("content").cast("bigint")
    failure_reason = (
        F.when(parse_square_coords("path")["lat"].isNull(), "bad_name")
        .when(size.isNull(), "unreadable")
        .when(size == 0, "empty")
        .when(size % 2 == 1, "odd_length")
        .when(size < grid.granule_bytes, "short")
        .when(size > grid.granule_bytes, "long")
    )
    prechecked = files.withColumns({"n_bytes": size, "verdict": failure_reason})
    return map_rows(prechecked, validate_values, prechecked.schema.toDDL())


def _validate_height_values(content: bytes) -> str:
    values = unpack(content, 1)
    non_void = values[values != VOID]
    if not non_void.size:
        return "all_void"
    return (
        "ok"
        if MIN_GROUND_HEIGHT <= non_void.min() and non_void.max() <= MAX_GROUND_HEIGHT
        else "out_of_range"
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files with duplicate content, each with the path of the earliest file in its group.

    Only digests are shuffled, and large duplicate groups do not cause task skew.
    """
    digests = files.filter(F.octet_length("content") > 0).select(
        "path", "modified_at", F.sha2("content", 256).alias("digest")
    )
    square = F.when(F.isnotnull("lat"), F.struct(*SQUARE))
    grouped = with_group_summary(
        materialize(with_coordinates(digests)),
        ["digest"],
        "path",
        F.min(F.struct("modified_at", "path"))["path"].alias("first_path"),
        F.count("*").alias("group_size"),
        F.size(F.collect_set(square)).alias("n_squares"),
    )
    return grouped.filter("group_size > 1").select(
        "path", "first_path", "group_size", "n_squares"
    )


def find_redelivery_conflicts(granules: DataFrame, grid: Grid) -> DataFrame:
    """Report versions, conflicting cells and max spread for squares with several packed granules."""
    side = grid.granule_side

    def compute_cell_ranges(
        rows: Iterator[Record],
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        min_heights = np.full((side, side), MAX_HEIGHT, np.int16)
        max_heights = np.full((side, side), VOID, np.int16)
        for row in rows:
            high = unpack(row.high, side)
            low = (
                unpack(row.low, side)
                if row.low
                else np.where(high == VOID, MAX_HEIGHT, high)
            )
            min_heights = np.minimum(min_heights, low)
            max_heights = np.maximum(max_heights, high)
        return dict(lat=row.lat, lng=row.lng), min_heights, max_heights

    def combine_ranges(rows: Iterator[Record]) -> Output:
        square, min_heights, max_heights = compute_cell_ranges(rows)
        yield dict(square, low=pack(min_heights), high=pack(max_heights))

    def summarise_conflicts(rows: Iterator[Record]) -> Output:
        square, min_heights, max_heights = compute_cell_ranges(rows)
        spread = np.maximum(max_heights.astype(np.int32) - min_heights, 0)
        yield dict(
            square, conflict_cells=np.count_nonzero(spread), max_spread=spread.max()
        )

    delivery_counts = granules.groupBy(*SQUARE).agg(
        F.count("*").alias("n_files"),
        F.count_distinct(F.sha2("heights", 256)).alias("n_versions"),
    )
    redelivered = materialize(delivery_counts.filter("n_files > 1"))
    versions = filter_by_squares(granules, redelivered).selectExpr(
        *SQUARE, "binary(null) low", "heights high"
    )
    schema = "lat int, lng int, conflict_cells int, max_spread int"
    return redelivered.join(
        reduce_by_square(versions, combine_ranges, summarise_conflicts, schema), SQUARE
    )


def find_seam_mismatches(granules: DataFrame, grid: Grid) -> DataFrame:
    """Summarise height differences on the shared edge of each pair of adjacent covered squares."""
    return (
        _compute_seam_differences(granules, grid)
        .filter("has_near and has_far")
        .drop("has_near", "has_far")
    )


def find_coverage_gaps(granules: DataFrame, grid: Grid) -> DataFrame:
    """Find squares that have no granule but border land on a neighbouring square's edge."""
    unmatched_seams = _compute_seam_differences(granules, grid).filter(
        "has_near != has_far"
    )
    lat = F.expr("lat - int(has_near and side = 'south') as lat")
    lng = F.expr("lng + int(has_near and side = 'east') as lng")
    gaps = unmatched_seams.groupBy(lat, lng).agg(
        F.count("*").cast("int").alias("covered_sides"),
        F.sum("differing_cells").cast("int").alias("land_edge_cells"),
        F.max("max_gap").alias("max_edge_elev"),
    )
    return gaps.filter(is_valid_square(*SQUARE) & (F.col("land_edge_cells") > 0))


def _compute_seam_differences(granules: DataFrame, grid: Grid) -> DataFrame:
    """Compute height differences along the seam on the east or south ``side`` of each square.

    "Near" refers to that square and "far" to its neighbour. A missing square is treated as sea
    level. Only the four edges of each granule are shuffled.
    """

    def extract_edges(lat: int, lng: int, values: np.ndarray) -> Output:
        yield dict(
            lat=lat, lng=lng, side="east", near=True, heights=pack(values[:, -1])
        )
        yield dict(lat=lat, lng=lng, side="south", near=True, heights=pack(values[-1]))
        yield dict(
            lat=lat, lng=lng - 1, side="east", near=False, heights=pack(values[:, 0])
        )
        yield dict(
            lat=lat + 1, lng=lng, side="south", near=False, heights=pack(values[0])
        )

    def compare_edges(rows: Iterator[Record]) -> Output:
        edge_heights = {}
        for row in rows:
            edge_heights[row.near] = np.maximum(
                edge_heights.get(row.near, 0), unpack(row.heights, 1)
            )
        diffs = abs(edge_heights.get(True, 0) - edge_heights.get(False, 0))
        stats = dict(
            differing_cells=np.count_nonzero(diffs),
            max_gap=diffs.max(),
            gap_sum=diffs.sum(),
        )
        yield dict(
            row._asdict() | stats,
            has_near=True in edge_heights,
            has_far=False in edge_heights,
        )

    seam_schema = "lat int, lng int, side string"
    edges = map_merged(
        granules, grid, extract_edges, f"{seam_schema}, near boolean, heights binary"
    )
    stats_schema = "differing_cells int, max_gap int, gap_sum bigint, has_near boolean, has_far boolean"
    lanes = Lanes.of_squares(granules).reaching(
        lambda lat, lng: [(lat, lng), (lat, lng - 1), (lat + 1, lng)]
    )
    group_keys = [*SQUARE, "side"]
    return lanes.map_groups(
        edges,
        group_keys,
        make_max_height_combiner("near"),
        compare_edges,
        f"{seam_schema}, {stats_schema}",
    )
