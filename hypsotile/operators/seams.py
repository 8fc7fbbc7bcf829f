"""Solve graph problems with arbitrarily long cross-tile paths in a fixed number of shuffles.

Each surface block is condensed to a small graph on its border cells. Groups of neighbouring
blocks are recursively condensed to the group's border until one group covers the whole grid.
Border solutions then propagate back down the hierarchy, and each block is finalized locally.
Rasters are shuffled once; later stages shuffle only borders, and the grid bounds the group size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hypsotile.functions.columns import div
from hypsotile.grid import Grid
from hypsotile.operators.surface import Surface, default_block_side
from hypsotile.operators.tasks import (
    Output,
    Record,
    map_cogroups,
    map_partition_groups,
    iter_records,
)
from hypsotile.rasters.block import Block
from hypsotile.rasters.nodes import Box, encode_nodes, decode_coordinates

GROUP = ["group_x", "group_y"]
# Maximum border cells per task. Only some of these cells become graph nodes.
MAX_GROUP_CELLS = 4_000_000
MAX_GROUP_SIDE = 8

_GRAPH_SCHEMA = "x int, y int, graph binary"


@dataclass(frozen=True)
class SeamProblem:
    """Defines how to condense and solve a graph encoded as rows of 64-bit integers.

    Attributes:
        width: Number of values per row. The first is a node ID.
        overlap: 1 if a block's graph includes the last column of its western neighbour and the
            last row of its northern neighbour.
        condense: Reduces a graph to the information needed outside a bounding box.
        settle: Solves a graph, returning one row per node, sorted by node. When added to a part's
            graph, the rows on its border must capture all it needs from the rest of the grid.
    """

    width: int
    overlap: int
    condense: Callable[[np.ndarray, Box], np.ndarray]
    settle: Callable[[np.ndarray], np.ndarray]


def build_block_surface(granules: DataFrame, grid: Grid) -> Surface:
    """Build the surface whose blocks form the lowest level of the hierarchy."""
    return Surface(granules, grid, halo=1, cpu_bound=True)


def solve(
    granules: DataFrame,
    grid: Grid,
    problem: SeamProblem,
    build_graph: Callable[[Block], np.ndarray],
    finalize: Callable[[Block, np.ndarray], Output],
    schema: str,
) -> DataFrame:
    """Call ``finalize`` on each block that contains land, passing its solved border rows."""

    def condense_blocks(blocks: Iterator[Block]) -> Output:
        for block in blocks:
            if block.heights.any():
                yield from _condense_graph(
                    problem, build_graph(block), block.x, block.y, block.side
                )

    def finalize_block(block: Block, solution: Record) -> Output:
        if block.core().any():
            yield from finalize(block, read_graph([solution], problem.width))

    surface = build_block_surface(granules, grid)
    solutions = _solve_borders(
        surface.scan(condense_blocks, _GRAPH_SCHEMA), problem, get_group_sizes(grid)
    )
    return surface.map_with(solutions, finalize_block, schema, how="left")


def get_group_sizes(grid: Grid) -> list[int]:
    """Return each level's side length in cells, from one block to a group wider than the grid."""
    sides = [default_block_side(grid)]
    while sides[-1] <= grid.width:
        side = sides[-1]
        max_parts = MAX_GROUP_CELLS // (4 * side)
        if len(sides) > 1 and grid.block_count(side) <= max_parts:
            sides.append(side * (grid.width // side + 1))
        else:
            sides.append(side * max(2, min(MAX_GROUP_SIDE, int(max_parts**0.5))))
    return sides


def partition_by_group(parts: DataFrame, parts_per_side: int) -> DataFrame:
    """Derive the `GROUP` columns from ``x`` and ``y`` and repartition by them."""
    group_columns = {name: div(axis, parts_per_side) for name, axis in zip(GROUP, "xy")}
    return parts.withColumns(group_columns).repartition(*GROUP)


def read_graph(rows: Iterable[Record], width: int) -> np.ndarray:
    """Concatenate the rows' ``graph`` values into one array without retaining the rows."""
    buffer = bytearray()
    for row in rows:
        buffer += row.graph or b""
    return np.frombuffer(buffer, np.int64).reshape(-1, width)


def _solve_borders(
    parts: DataFrame, problem: SeamProblem, sides: list[int]
) -> DataFrame:
    """Recursively solve the border of each part of side ``sides[0]`` from the condensed graphs."""
    part_side, group_side = sides[:2]
    parts_per_side = group_side // part_side

    def condense_group(rows: Iterator[Record]) -> Output:
        members = list(rows)
        x, y = members[0].group_x, members[0].group_y
        return _condense_graph(
            problem, read_graph(members, problem.width), x, y, group_side
        )

    def solve_group(rows: Iterator[Record]) -> Output:
        first = next(rows)
        solution = problem.settle(read_graph(chain([first], rows), problem.width))
        for (x, y), border in _split_by_part(solution, part_side, problem.overlap):
            if (x // parts_per_side, y // parts_per_side) == (
                first.group_x,
                first.group_y,
            ):
                yield dict(x=x, y=y, graph=border.tobytes())

    def solve_cogroup(members: pa.Table, group_border: pa.Table) -> Output:
        return solve_group(chain(iter_records(members), iter_records(group_border)))

    grouped = partition_by_group(parts, parts_per_side)
    if len(sides) == 2:
        return map_partition_groups(grouped, GROUP, solve_group, _GRAPH_SCHEMA)
    group_borders = _solve_borders(
        map_partition_groups(grouped, GROUP, condense_group, _GRAPH_SCHEMA),
        problem,
        sides[1:],
    )
    return map_cogroups(
        grouped,
        group_borders.toDF(*GROUP, "graph"),
        GROUP,
        solve_cogroup,
        _GRAPH_SCHEMA,
    )


def _condense_graph(
    problem: SeamProblem, graph: np.ndarray, x: int, y: int, side: int
) -> Output:
    border = problem.condense(graph, Box.of_block(x, y, side, problem.overlap))
    if len(border):
        yield dict(x=x, y=y, graph=border.tobytes())


def _split_by_part(
    rows: np.ndarray, side: int, overlap: int
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group rows by the parts containing their node. With overlap, a node can be in up to four."""
    gx, gy = decode_coordinates(rows[:, 0]).values()
    offsets = product(range(overlap + 1), repeat=2)
    part_ids = np.concatenate(
        [encode_nodes((gx + dx) // side, (gy + dy) // side) for dx, dy in offsets]
    )
    row_ids = np.resize(np.arange(len(rows)), len(part_ids))
    order = np.argsort(part_ids)
    unique_part_ids, starts = np.unique(part_ids[order], return_index=True)
    part_coords = np.stack(
        list(decode_coordinates(unique_part_ids).values()), axis=1
    ).tolist()
    return zip(
        part_coords,
        (rows[np.unique(ids)] for ids in np.split(row_ids[order], starts[1:])),
    )
