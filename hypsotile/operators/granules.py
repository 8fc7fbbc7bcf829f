"""Operators for granules: georeferenced, decoded elevation files.

A granule DataFrame follows `SCHEMA`. ``heights`` holds the full grid as packed binary, which
Parquet, shuffles and Arrow all transfer as a single blob. Operators also accept an
``array<smallint>`` of any length, which they pad or truncate on read.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.cells import explode_block_range, tile_span_at_zoom
from hypsotile.functions.columns import div
from hypsotile.functions.heights import normalize_granule_bytes
from hypsotile.functions.names import is_valid_square, parse_square_coords
from hypsotile.grid import VOID, Grid
from hypsotile.operators.tasks import Output, Record, map_rows
from hypsotile.rasters.heights import clamp_to_byte, cut, to_granule_array, pack

SCHEMA = "path string, lat int, lng int, version_at timestamp, heights binary"
SQUARE = ["lat", "lng"]
# Keys are non-nullable; otherwise joins add null filters that prevent shuffle reuse.
FRAGMENT_SCHEMA = (
    "x int not null, y int not null, top int, left int, width int, heights binary"
)
CLAMP_COLUMNS = "shifted_cells int, capped_cells int, min_value int, max_value int"

SquareKey = tuple[int, int]


def with_coordinates(files: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lng`` parsed from ``path``, or nulls if the file name is invalid."""
    return files.withColumns(parse_square_coords("path"))


def filter_valid_names(df: DataFrame) -> DataFrame:
    """Keep the rows whose file name was successfully parsed by `with_coordinates`."""
    return df.filter("lat is not null")


def decode(files: DataFrame, grid: Grid) -> DataFrame:
    """Convert all files to the granule schema. Invalid files get null coordinates or heights."""
    version = F.col("modified_at")
    heights = normalize_granule_bytes("content", grid)
    return with_coordinates(files).select(
        "path", *SQUARE, version.alias("version_at"), heights.alias("heights")
    )


def from_files(files: DataFrame, grid: Grid) -> DataFrame:
    """Build granules from the files that have a valid name and non-null content."""
    return from_files_keep_unreadable(files.filter("content is not null"), grid)


def from_files_keep_unreadable(files: DataFrame, grid: Grid) -> DataFrame:
    """Like `from_files`, but keep unreadable files with null heights.

    `Surface` skips those rows, so it can count and locate files without reading their content.
    """
    return filter_valid_names(decode(files, grid))


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` for each file that `from_files` rejects."""
    reason = F.when(F.isnull("lat"), "bad_name").when(F.isnull("content"), "unreadable")
    return (
        with_coordinates(files)
        .select("path", reason.alias("reason"))
        .filter("reason is not null")
    )


def parse_staged_arrays(staged: DataFrame) -> DataFrame:
    """Convert ``path``, ``staged_at`` and ``elev`` to granule columns, keeping invalid names."""
    return with_coordinates(staged).selectExpr(
        "path", *SQUARE, "staged_at version_at", "elev heights"
    )


def from_arrays(staged: DataFrame) -> DataFrame:
    """Build granules from rows of ``path``, ``staged_at`` and ``elev``, dropping invalid names."""
    return filter_valid_names(parse_staged_arrays(staged))


def anchor_south_west(granules: DataFrame) -> DataFrame:
    """Interpret each file name as the south-west corner, shifting granules one degree north."""
    return granules.withColumn("lat", F.col("lat") + 1).filter(is_valid_square(*SQUARE))


def map_values(
    granules: DataFrame, grid: Grid, func: Callable[[np.ndarray], dict], schema: str
) -> DataFrame:
    """Replace ``heights`` with the columns that ``func`` computes from each non-null grid."""

    def transform_row(row: Record) -> Output:
        result = row._asdict()
        if (heights := result.pop("heights")) is not None:
            result |= func(to_granule_array(heights, grid.granule_side))
        yield result

    return map_rows(
        granules, transform_row, f"{granules.drop('heights').schema.toDDL()}, {schema}"
    )


def pack_granules(granules: DataFrame, grid: Grid) -> DataFrame:
    """Convert ``heights`` from arrays to the packed binary format used for staging."""
    return map_values(
        granules, grid, lambda values: {"heights": pack(values)}, "heights binary"
    )


def unpack_granules(granules: DataFrame, grid: Grid) -> DataFrame:
    """Unpack ``heights`` into an ``elev`` array for use in SQL."""
    schema = "elev array<smallint>"
    return map_values(granules, grid, lambda values: {"elev": values.ravel()}, schema)


def explode_cells(granules: DataFrame, grid: Grid) -> DataFrame:
    """Explode granules into one row per cell, with ``path``, ``gx``, ``gy`` and ``elev``."""
    arrays = unpack_granules(granules.select("path", *SQUARE, "heights"), grid)
    values = arrays.select("path", *SQUARE, F.posexplode("elev").alias("index", "elev"))
    row = div("index", grid.granule_side)
    column = F.col("index") % grid.granule_side
    return values.select(
        "path",
        (grid.gx(F.col("lng")) + column).alias("gx"),
        (grid.gy(F.col("lat")) + row).alias("gy"),
        F.col("elev").cast("int"),
    )


def split_into_tiles(granules: DataFrame, grid: Grid) -> DataFrame:
    """Split each granule into unmerged base tile fragments, tagged with the source ``path``."""

    def split_granule(row: Record) -> Output:
        values = to_granule_array(row.heights, grid.granule_side)
        for fragment in cut(values, grid.gx(row.lng), grid.gy(row.lat), grid.tile_side):
            yield dict(fragment, path=row.path)

    return map_rows(
        granules.drop("version_at"), split_granule, f"path string, {FRAGMENT_SCHEMA}"
    )


def with_value_range(granules: DataFrame, grid: Grid) -> DataFrame:
    """Replace ``heights`` with ``void_cells`` and the non-void ``min_elev`` and ``max_elev``."""

    def compute_stats(values: np.ndarray) -> dict:
        non_void = values[values != VOID]
        min_max = (
            dict(min_elev=non_void.min(), max_elev=non_void.max())
            if non_void.size
            else {}
        )
        return dict(min_max, void_cells=values.size - non_void.size)

    return map_values(
        granules, grid, compute_stats, "min_elev int, max_elev int, void_cells int"
    )


def clamp(granules: DataFrame, grid: Grid) -> DataFrame:
    """Clamp heights to the byte range and add the clamping statistics in `CLAMP_COLUMNS`."""

    def clamp_heights(values: np.ndarray) -> dict:
        clamped = clamp_to_byte(values)
        return dict(
            heights=pack(clamped),
            shifted_cells=np.count_nonzero(values < 0),
            capped_cells=np.count_nonzero(values > 255),
            min_value=clamped.min(),
            max_value=clamped.max(),
        )

    return map_values(granules, grid, clamp_heights, f"heights binary, {CLAMP_COLUMNS}")


def filter_by_squares(granules: DataFrame, squares: DataFrame) -> DataFrame:
    """Keep granules in the given squares. There are at most 65,160, few enough to broadcast."""
    square_keys = squares.select(*SQUARE).filter(is_valid_square(*SQUARE)).distinct()
    return granules.join(F.broadcast(square_keys), SQUARE, "left_semi")


def sort_by_square(granules: DataFrame) -> DataFrame:
    """Range-partition and sort granules so that `is_in_squares` filters can skip most files."""
    sort_keys = [*SQUARE, "path"]
    return granules.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def collect_distinct_squares(df: DataFrame) -> list[SquareKey]:
    """Collect the distinct valid squares to the driver. There are at most 65,160 worldwide."""
    return [
        *map(
            tuple,
            df.select(*SQUARE).filter(is_valid_square(*SQUARE)).distinct().collect(),
        )
    ]


def is_in_squares(squares: Iterable[SquareKey]) -> Column:
    """Build a ``lat``/``lng`` predicate for ``squares`` that can be pushed down to the scan."""
    lngs_by_lat = defaultdict(list)
    for lat, lng in sorted(squares):
        lngs_by_lat[lat].append(str(lng))
    clauses = (
        f"lat = {lat} and lng in ({', '.join(lngs)})"
        for lat, lngs in lngs_by_lat.items()
    )
    return F.expr(" or ".join(clauses) or "false")


def cover(
    squares: DataFrame, grid: Grid, halo: int = 0, side: int | None = None
) -> DataFrame:
    """Explode each square into one row per base tile ``x``, ``y`` within ``halo`` cells of it.

    If ``side`` is given, use blocks with that side length in cells instead of base tiles.
    """
    last_offset = grid.granule_side - 1
    for name, start in (("x", grid.gx(F.col("lng"))), ("y", grid.gy(F.col("lat")))):
        tiles = explode_block_range(
            start - halo, start + last_offset + halo, side or grid.tile_side
        )
        squares = squares.withColumn(name, tiles)
    return squares


def explode_overlapping_squares(
    tiles: DataFrame, grid: Grid, halo: int = 0
) -> DataFrame:
    """Explode each base tile into one row per square ``lat``, ``lng`` within ``halo`` cells."""
    for name, index in (("lng", "x"), ("lat", "y")):
        first = F.col(index) * grid.tile_side
        last = first + grid.tile_side - 1
        tiles = tiles.withColumn(
            name, explode_block_range(first - halo, last + halo, grid.granule_side)
        )
    squares = tiles.withColumns({"lat": 90 - F.col("lat"), "lng": F.col("lng") - 180})
    return squares.filter(is_valid_square(*SQUARE))


def explode_covering_tiles(squares: DataFrame, grid: Grid) -> DataFrame:
    """Explode each square into one row per overlapping tile ``z``, ``x``, ``y``.

    ``cells`` is the number of cells in the overlap.
    """
    tiles = squares.withColumn(
        "z", F.explode(F.sequence(F.lit(0), F.lit(grid.base_zoom)))
    )
    span = tile_span_at_zoom("z", grid)
    overlap_cells = F.lit(1)
    for name, start in (("x", grid.gx(F.col("lng"))), ("y", grid.gy(F.col("lat")))):
        end = start + grid.granule_side
        tile_start = F.col(name) * span
        tiles = tiles.withColumn(name, explode_block_range(start, end - 1, span))
        overlap_cells *= F.least(end, tile_start + span) - F.greatest(start, tile_start)
    return tiles.withColumn("cells", overlap_cells)
