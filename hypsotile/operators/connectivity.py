"""Terrain connectivity analysis: land masses, flood extents, depressions and peak prominence."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.grid import LONGITUDES, MAX_HEIGHT, Grid
from hypsotile.operators import seams
from hypsotile.operators.tasks import (
    Columns,
    Output,
    Record,
    RowsFunction,
    map_partition_groups,
)
from hypsotile.rasters import spanning
from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import NEIGHBOURS, SIDE_NEIGHBOURS, pack
from hypsotile.rasters.nodes import Box, decode_coordinates, decode_tags
from hypsotile.session import materialize

_COMPONENTS = seams.SeamProblem(
    spanning.EDGE_ROW_WIDTH,
    overlap=1,
    condense=spanning.border_components,
    settle=spanning.components,
)
_PATHS_TO_SEA = seams.SeamProblem(
    spanning.EDGE_ROW_WIDTH,
    overlap=1,
    condense=spanning.condense,
    settle=spanning.costs_to_sea,
)

_PEAK_COLUMNS = ("gx", "gy", "elev", "saddle_elev")
_PEAKS_SCHEMA = "x int, y int, graph binary, " + ", ".join(
    f"{c} array<int>" for c in _PEAK_COLUMNS
)

NeighbourOffsets = Sequence[tuple[int, int]]


def land_masses(granules: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per 4-connected component of land cells, identified by its first cell."""

    def compute_basins(block: Block) -> spanning.Basins:
        return _compute_block_basins(block, np.zeros_like, SIDE_NEIGHBOURS)

    def aggregate_block(block: Block, border_edges: np.ndarray) -> Output:
        basins = compute_basins(block)
        is_land = block.core() > 0
        nodes, roots, _ = spanning.components(
            np.vstack([basins.land_edges, border_edges])
        ).T
        component_ids = _map_basin_values_to_cells(basins, nodes, roots)[is_land]
        gx, gy, heights = block.cells(is_land).values()
        square_ids = gy // grid.granule_side * len(LONGITUDES) + gx // grid.granule_side
        coast_edges = np.count_nonzero(block.neighbours(SIDE_NEIGHBOURS) == 0, axis=0)[
            is_land
        ]

        # Emit one partial aggregate per (component, square) in this block.
        order = np.lexsort((square_ids, component_ids))
        keys = np.stack([component_ids, square_ids])[:, order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        yield Columns(
            decode_coordinates(keys[0, group_starts]),
            square=keys[1, group_starts],
            cells=np.diff(group_starts, append=len(order)),
            coast_edges=np.add.reduceat(coast_edges[order], group_starts),
            max_elev=np.maximum.reduceat(heights[order], group_starts),
        )

    schema = "gx int, gy int, square int, cells int, coast_edges int, max_elev int"
    partial_aggregates = seams.solve(
        granules,
        grid,
        _COMPONENTS,
        lambda block: compute_basins(block).land_edges,
        aggregate_block,
        schema,
    )
    return partial_aggregates.groupBy("gx", "gy").agg(
        F.sum("cells").alias("cells"),
        F.size(F.collect_set("square")).alias("n_squares"),
        F.sum("coast_edges").alias("coast_edges"),
        F.max("max_elev").alias("max_elev"),
    )


def compute_flood_extents(
    granules: DataFrame, grid: Grid, rises: Sequence[int] = (5, 20, 100)
) -> DataFrame:
    """Count low-lying and flooded land cells per sea-level rise and base tile.

    Low-lying cells are at or below the new sea level; they flood only if connected to the sea.
    A cell's cost is the number of rises its height exceeds, so one solve covers all rises.
    """
    rises = sorted(set(rises))
    cost_by_height = np.searchsorted(rises, np.arange(MAX_HEIGHT + 1)).astype(np.int16)

    def count_flooded(tile: Block, spill_levels: np.ndarray) -> Output:
        is_land = tile.core() > 0
        heights = tile.core()[is_land]
        spill_levels = spill_levels[is_land]
        for rank, rise in enumerate(rises):
            if n_low := np.count_nonzero(heights <= rise):
                n_flooded = np.count_nonzero(spill_levels <= rank)
                yield dict(
                    rise=rise,
                    x=tile.x,
                    y=tile.y,
                    low_cells=n_low,
                    flooded_cells=n_flooded,
                )

    schema = "rise int, x int, y int, low_cells int, flooded_cells int"
    return _map_spill_levels(
        granules, grid, cost_by_height.take, SIDE_NEIGHBOURS, count_flooded, schema
    )


def fill_depressions(granules: DataFrame, grid: Grid) -> DataFrame:
    """Fill depressions to their spill level.

    Returns lake statistics and the filled, packed ``heights`` for each base tile with land.
    """

    def summarize_tile(tile: Block, spill_levels: np.ndarray) -> Output:
        depths = spill_levels - tile.core()
        yield dict(
            x=tile.x,
            y=tile.y,
            land_cells=np.count_nonzero(spill_levels),
            lake_cells=np.count_nonzero(depths),
            depth_sum=depths.sum(),
            max_depth=depths.max(),
            heights=pack(spill_levels),
        )

    schema = (
        "x int, y int, land_cells int, lake_cells int, depth_sum bigint, max_depth int, "
        "heights binary"
    )
    return _map_spill_levels(
        granules, grid, np.asarray, NEIGHBOURS, summarize_tile, schema
    )


def find_prominent_peaks(
    granules: DataFrame, grid: Grid, min_prominence: int = 150
) -> DataFrame:
    """Find peaks with a topographic prominence of at least ``min_prominence`` metres.

    A cell's cost is ``MAX_HEIGHT`` minus its height, so the least-cost path to a higher cell
    crosses the highest saddle. Most peaks are resolved within their block. The rest are resolved
    bottom-up in progressively larger groups of blocks, with no top-down pass needed.
    """
    if min_prominence < 1:
        raise ValueError("min_prominence must be positive")

    def resolve_peaks(edges: np.ndarray, x: int, y: int, side: int) -> dict:
        resolved, remaining_edges = spanning.compute_escape_costs(
            edges, Box.of_block(x, y, side, overlap=1), MAX_HEIGHT
        )
        nodes, costs = resolved.T
        elev = MAX_HEIGHT - decode_tags(nodes)
        saddle_elev = MAX_HEIGHT - costs
        peaks = np.array(
            [*decode_coordinates(nodes).values(), elev, saddle_elev], np.int32
        )
        prominent_peaks = peaks[:, elev - saddle_elev >= min_prominence]
        return dict(
            zip(_PEAK_COLUMNS, prominent_peaks),
            x=x,
            y=y,
            graph=remaining_edges.tobytes(),
        )

    def resolve_blocks(blocks: Iterator[Block]) -> Output:
        for block in blocks:
            if block.heights[:-1, :-1].any():
                peak_basins = _compute_block_basins(
                    block, _invert_heights, NEIGHBOURS, tagged=True
                )
                yield resolve_peaks(
                    peak_basins.land_edges, block.x, block.y, block.side
                )

    def make_group_resolver(side: int) -> RowsFunction:
        def resolve_group(rows: Iterator[Record]) -> Output:
            members = list(rows)
            edges = seams.read_graph(members, spanning.EDGE_ROW_WIDTH)
            yield resolve_peaks(edges, members[0].group_x, members[0].group_y, side)

        return resolve_group

    levels = [
        materialize(
            seams.build_block_surface(granules, grid).scan(
                resolve_blocks, _PEAKS_SCHEMA
            )
        )
    ]
    for child_side, side in pairwise(seams.get_group_sizes(grid)):
        groups = seams.partition_by_group(
            levels[-1].select("x", "y", "graph"), side // child_side
        )
        levels.append(
            map_partition_groups(
                groups, seams.GROUP, make_group_resolver(side), _PEAKS_SCHEMA
            )
        )
    peaks = reduce(DataFrame.union, levels).select(
        F.inline(F.arrays_zip(*_PEAK_COLUMNS))
    )
    return peaks.withColumn("prominence", F.col("elev") - F.col("saddle_elev"))


def _invert_heights(heights: np.ndarray) -> np.ndarray:
    return MAX_HEIGHT - heights


def _map_spill_levels(
    granules: DataFrame,
    grid: Grid,
    cost_func: Callable[[np.ndarray], np.ndarray],
    offsets: NeighbourOffsets,
    func: Callable[[Block, np.ndarray], Output],
    schema: str,
) -> DataFrame:
    """Apply ``func(tile, spill_levels)`` to each base tile with land.

    A cell's spill level is the cost of its least-cost path to the sea.
    """

    def build_graph(block: Block) -> np.ndarray:
        return _compute_block_basins(block, cost_func, offsets).edges

    def finalize_block(block: Block, border_edges: np.ndarray) -> Output:
        basins = _compute_block_basins(block, cost_func, offsets)
        nodes, _, costs = spanning.costs_to_sea(
            np.vstack([basins.edges, border_edges])
        ).T
        spill_levels = np.maximum(
            cost_func(block.core()), _map_basin_values_to_cells(basins, nodes, costs)
        )
        for tile in block.tiles(grid.tile_side):
            if tile.core().any():
                yield from func(tile, block.crop(spill_levels, tile))

    return seams.solve(
        granules, grid, _PATHS_TO_SEA, build_graph, finalize_block, schema
    )


def _compute_block_basins(
    block: Block,
    cost_func: Callable[[np.ndarray], np.ndarray],
    offsets: NeighbourOffsets,
    tagged: bool = False,
) -> spanning.Basins:
    """Compute basins over a block's core and its one-cell overlap to the west and north."""
    heights = block.heights[:-1, :-1]
    box = Box.of_block(block.x, block.y, block.side, overlap=1)
    return spanning.find_basins(cost_func(heights), heights > 0, box, offsets, tagged)


def _map_basin_values_to_cells(
    basins: spanning.Basins, nodes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Map each core cell to its basin's value, or to 0 for sea. ``nodes`` must be sorted."""
    basin_values = values[np.searchsorted(nodes, basins.nodes[1:])]
    return np.append(0, basin_values)[basins.labels[1:, 1:]]
