"""Exact Manhattan distance from every land cell to the sea.

The distance transform is separable into a horizontal and a vertical pass. After each block computes
its local distances, one sweep along each row of blocks and one along each column give the global
result, regardless of how far away the sea is. The sweeps shuffle only the block edges.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from hypsotile.grid import Grid
from hypsotile.operators.surface import Surface
from hypsotile.operators.tasks import Output, Record, RowsFunction, map_groups
from hypsotile.rasters.block import Block

_INFINITE_DISTANCE = 1 << 30
# Distances along a block's edges: its first and last column, and its first and last row.
_EDGES_SCHEMA = "x int, y int, columns array<int>, rows array<int>"


def distance_tiles(
    granules: DataFrame, grid: Grid, coastal_steps: int = 5
) -> DataFrame:
    """Compute distances to the sea and summary statistics for each base tile with land.

    ``distances`` holds big-endian 32-bit integers in row-major order.
    """

    def compute_edge_distances(block: Block) -> Output:
        if block.core().any():
            distances = block.core(
                _propagate_distances(
                    _propagate_distances(_init_distances(block.heights)).T
                ).T
            )
            edges = dict(
                columns=distances.T[[0, -1]].ravel(), rows=distances[[0, -1]].ravel()
            )
            yield dict(edges, x=block.x, y=block.y)

    def finalize_block(block: Block, resolved_edges: Record) -> Output:
        distances = _init_distances(block.core())
        distances[:, [0, -1]] = resolved_edges.columns.reshape(2, -1).T
        distances[[0, -1]] = resolved_edges.rows.reshape(2, -1)
        distances = _propagate_distances(_propagate_distances(distances).T).T
        for tile in block.tiles(grid.tile_side):
            if tile.core().any():
                yield dict(
                    summarize_tile(block.crop(distances, tile)), x=tile.x, y=tile.y
                )

    def summarize_tile(distances: np.ndarray) -> dict:
        land_distances = distances[distances > 0]
        return dict(
            land_cells=land_distances.size,
            coastal_cells=np.count_nonzero(land_distances <= coastal_steps),
            distance_sum=land_distances.sum(),
            max_distance=land_distances.max(),
            distances=distances.astype(">i4").tobytes(),
        )

    blocks = Surface(granules, grid, halo=1)
    edges = blocks.map(compute_edge_distances, _EDGES_SCHEMA)
    edges = map_groups(
        edges, ["y"], _make_distance_sweep("x", "columns", "rows"), _EDGES_SCHEMA, ["x"]
    )
    edges = map_groups(
        edges, ["x"], _make_distance_sweep("y", "rows", "columns"), _EDGES_SCHEMA, ["y"]
    )
    schema = (
        "x int, y int, land_cells int, coastal_cells int, distance_sum bigint, max_distance int, "
        "distances binary"
    )
    return blocks.map_with(edges, finalize_block, schema)


def _make_distance_sweep(
    axis: str, perpendicular_col: str, parallel_col: str
) -> RowsFunction:
    """Return a function that propagates distances through a row or column of blocks.

    It updates the edges perpendicular to ``axis`` first, then the edges parallel to it.
    """

    def sweep(rows: Iterator[Record]) -> Output:
        blocks = [row._asdict() for row in rows]
        perpendicular = np.array(
            [block[perpendicular_col] for block in blocks]
        ).reshape(len(blocks), 2, -1)
        parallel = np.array([block[parallel_col] for block in blocks]).reshape(
            perpendicular.shape
        )
        side = perpendicular.shape[2]
        positions = np.array([block[axis] for block in blocks])[:, None] * side + [
            0,
            side - 1,
        ]
        perpendicular = _propagate_distances(
            perpendicular.reshape(-1, side).T, positions.ravel()
        ).T.reshape(perpendicular.shape)
        # Perpendicular and parallel edges share their corner cells.
        parallel[:, :, [0, -1]] = perpendicular[:, :, [0, -1]].swapaxes(1, 2)
        for block, perpendicular_pair, parallel_pair in zip(
            blocks, perpendicular, _propagate_distances(parallel)
        ):
            yield block | {
                perpendicular_col: perpendicular_pair.ravel(),
                parallel_col: parallel_pair.ravel(),
            }

    return sweep


def _init_distances(heights: np.ndarray) -> np.ndarray:
    return np.where(heights > 0, np.int32(_INFINITE_DISTANCE), 0)


def _propagate_distances(
    distances: np.ndarray, positions: np.ndarray | None = None
) -> np.ndarray:
    """Apply a 1D distance transform along the last axis.

    Element ``i`` becomes the minimum of ``distances[j] + abs(positions[i] - positions[j])``.
    """
    positions = (
        np.arange(distances.shape[-1]) if positions is None else positions
    ).astype(np.int32)
    forward = np.minimum.accumulate(distances - positions, axis=-1) + positions
    backward = (
        np.minimum.accumulate((distances + positions)[..., ::-1], axis=-1)[..., ::-1]
        - positions
    )
    return np.minimum(forward, backward)
