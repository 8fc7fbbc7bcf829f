"""Mosaic granules into one raster per tile or square, and compare the resulting surfaces."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.heights import normalize_granule_bytes
from hypsotile.functions.names import format_file_name
from hypsotile.grid import VOID, Grid
from hypsotile.operators.granules import (
    SQUARE,
    cover,
    filter_by_squares,
    with_coordinates,
    filter_valid_names,
)
from hypsotile.operators.skew import broadcast_if_small
from hypsotile.operators.surface import (
    BLOCK_KEYS,
    Surface,
    reduce_by_square,
    map_cogrouped_blocks,
    square_of_block,
)
from hypsotile.operators.tasks import Output, Record
from hypsotile.palette import BANDS, Palette
from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import pack, unpack

NEWEST_COLUMNS = "newest_path string, patched_cells int, void_cells int"

# Two measurements of a cell are treated as equal if they differ by at most this many metres.
NOISE_THRESHOLD_METRES = 10


def height_tiles(granules: DataFrame, grid: Grid) -> DataFrame:
    """Return each base tile's merged, packed ``heights``, summary stats and distinct path count."""

    def summarise_tile(tile: Block) -> Output:
        yield dict(
            x=tile.x,
            y=tile.y,
            covered_cells=np.count_nonzero(tile.covered),
            max_elev=tile.heights.max(),
            elev_sum=tile.heights.sum(),
            heights=pack(tile.heights),
        )

    schema = (
        "x int, y int, covered_cells int, max_elev int, elev_sum bigint, heights binary"
    )
    # Each path belongs to one square, so per-square distinct counts can be summed per tile.
    square_path_counts = granules.groupBy(*SQUARE).agg(
        F.count_distinct("path").alias("n_paths")
    )
    tile_path_counts = (
        cover(square_path_counts, grid)
        .groupBy(*BLOCK_KEYS)
        .agg(F.sum("n_paths").alias("n_paths"))
    )
    tiles = Surface(granules, grid).map_tiles(summarise_tile, schema)
    return tiles.join(
        broadcast_if_small(tile_path_counts, grid.tile_count), BLOCK_KEYS, "left"
    )


def mosaic_by_max(granules: DataFrame, grid: Grid) -> DataFrame:
    """Merge each square's granules into one by cell-wise maximum. The surface is unchanged."""

    def pack_square(square: Block) -> Output:
        yield dict(square_of_block(square), heights=pack(square.values))

    surface = Surface(granules, grid, side=grid.granule_side)
    return as_granules(surface.map(pack_square, "lat int, lng int, heights binary"))


def mosaic_by_latest(files: DataFrame, grid: Grid) -> DataFrame:
    """Merge each square's files into one granule, taking the latest non-void value per cell."""
    side = grid.granule_side

    def drop_superseded(newest_first: Iterator[Record]) -> Output:
        void_mask = np.ones((side, side), bool)
        for index, file in enumerate(newest_first):
            fill_mask = void_mask & (unpack(file.heights, side) != VOID)
            if index == 0 or fill_mask.any():
                void_mask &= ~fill_mask
                yield file._asdict()

    def fill_voids(newest_first: Iterator[Record]) -> Output:
        newest = next(newest_first)
        values = unpack(newest.heights, side)
        initial_voids = np.count_nonzero(values == VOID)
        for older in newest_first:
            values = np.where(values == VOID, unpack(older.heights, side), values)
        remaining_voids = np.count_nonzero(values == VOID)
        yield dict(
            newest._asdict(),
            heights=pack(values),
            newest_path=newest.path,
            patched_cells=initial_voids - remaining_voids,
            void_cells=remaining_voids,
        )

    versions = filter_valid_names(
        with_coordinates(files.filter("content is not null"))
    ).select(
        *SQUARE,
        "path",
        F.col("modified_at").alias("version_at"),
        normalize_granule_bytes("content", grid, padding=VOID).alias("heights"),
    )
    schema = f"lat int, lng int, version_at timestamp, heights binary, {NEWEST_COLUMNS}"
    order_by = [F.desc("version_at"), F.desc("path")]
    merged = reduce_by_square(versions, drop_superseded, fill_voids, schema, order_by)
    return merged.withColumn("path", format_file_name())


def downsample_granules(
    granules: DataFrame, fine_grid: Grid, coarse_grid: Grid
) -> DataFrame:
    """Downsample to one granule per square by averaging the fine cells around each coarse cell."""
    step, remainder = divmod(fine_grid.granule_side - 1, coarse_grid.granule_side - 1)
    if remainder:
        raise ValueError("the coarse grid's lines must fall on lines of the fine grid")
    centres = np.arange(coarse_grid.granule_side) * step
    starts = np.maximum(centres - step // 2, 0)
    ends = np.minimum(centres + step // 2 + 1, fine_grid.granule_side)

    def downsample_square(square: Block) -> Output:
        sums = square.heights
        for _ in ("columns", "rows"):
            prefix_sums = np.pad(sums, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int64)
            sums = (prefix_sums[:, ends] - prefix_sums[:, starts]).T
        counts = np.outer(ends - starts, ends - starts)
        yield dict(
            square_of_block(square), heights=pack((2 * sums + counts) // (2 * counts))
        )

    surface = Surface(granules, fine_grid, side=fine_grid.granule_side)
    return as_granules(
        surface.map(downsample_square, "lat int, lng int, heights binary")
    )


def as_granules(squares: DataFrame) -> DataFrame:
    """Add the square's file name and the current timestamp so derived rasters can be staged."""
    return squares.withColumns(
        {"path": format_file_name(), "version_at": F.current_timestamp()}
    )


def compare_squares(
    granules: DataFrame, other_granules: DataFrame, grid: Grid
) -> DataFrame:
    """Return the differing cell count and maximum height difference per square in both surfaces."""
    side = grid.granule_side

    def compare_square(square: Block, fragments: Iterator[Record]) -> Output:
        diffs = abs(square.heights - Block.merge(fragments, side).heights)
        n_differing = np.count_nonzero(diffs > NOISE_THRESHOLD_METRES)
        yield dict(
            square_of_block(square), differing_cells=n_differing, max_gap=diffs.max()
        )

    left, right = (
        Surface(df, grid, side)
        for df in (granules, filter_by_squares(other_granules, granules))
    )
    schema = "lat int, lng int, differing_cells int, max_gap int"
    lanes = left.lanes | right.lanes
    return map_cogrouped_blocks(
        left.fragments, side, right.fragments, compare_square, schema, lanes
    )


def compute_height_changes(
    old_granules: DataFrame,
    new_granules: DataFrame,
    grid: Grid,
    palette: Palette = BANDS,
) -> DataFrame:
    """Summarise height and band changes per base tile for cells that are land in both surfaces."""
    band_lookup = palette.band_table().astype(np.int16)

    def compare_block(block: Block, fragments: Iterator[Record]) -> Output:
        new_heights = Block.merge(fragments, block.side).heights
        for tile in block.tiles(grid.tile_side):
            land_mask = (tile.heights > 0) & (block.crop(new_heights, tile) > 0)
            if land_mask.any():
                stats = summarise_changes(
                    tile.heights[land_mask], block.crop(new_heights, tile)[land_mask]
                )
                yield dict(stats, x=tile.x, y=tile.y)

    def summarise_changes(before: np.ndarray, after: np.ndarray) -> dict:
        diffs = after - before
        return dict(
            compared_cells=diffs.size,
            raised_cells=np.count_nonzero(diffs > NOISE_THRESHOLD_METRES),
            lowered_cells=np.count_nonzero(diffs < -NOISE_THRESHOLD_METRES),
            net_change=diffs.sum(),
            band_changes=np.count_nonzero(
                band_lookup.take(before) != band_lookup.take(after)
            ),
        )

    schema = (
        "x int, y int, compared_cells int, raised_cells int, lowered_cells int, "
        "net_change bigint, band_changes int"
    )
    old_surface = Surface(old_granules, grid)
    new_surface = Surface(new_granules, grid)
    lanes = old_surface.lanes | new_surface.lanes
    return map_cogrouped_blocks(
        old_surface.fragments,
        old_surface.side,
        new_surface.fragments,
        compare_block,
        schema,
        lanes,
    )
