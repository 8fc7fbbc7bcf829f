"""Fill voids inward from their boundaries, one ring of cells per step.

Most holes lie within one square and are filled in the task that merges it. Squares that share a
hole exchange a wide halo and then run one local step per cell of halo width, so the number of
shuffles is the depth of the largest hole divided by that width.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.grid import SQUARE_COUNT, VOID, Grid
from hypsotile.operators.mosaics import as_granules
from hypsotile.operators.skew import broadcast_if_small
from hypsotile.operators.surface import Surface
from hypsotile.operators.tasks import (
    Columns,
    Output,
    Record,
    RowsFunction,
    map_groups,
    map_rows,
)
from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import NEIGHBOURS, pack, unpack
from hypsotile.session import materialize

# ``holes`` are flat cell indices within the square. The matching ``steps`` are 0 while unfilled.
FILL_COLUMNS = "holes array<int>, steps array<int>"

# ``ringed`` holds a square's packed values with a one-cell halo. A square is ``waiting`` while it
# has holes that depend on other squares, and ``moving`` if its last step may allow more progress.
_STATE_SCHEMA = (
    f"x int, y int, ringed binary, {FILL_COLUMNS}, waiting boolean, moving boolean"
)


def fill_granule_voids(granules: DataFrame, grid: Grid) -> DataFrame:
    """Return one merged granule per square, with its holes filled and listed in `FILL_COLUMNS`."""
    side = grid.granule_side

    def fill_local_holes(square: Block) -> Output:
        values = square.values.copy()
        holes = square.covered & (square.values == VOID)
        core_holes = square.core(holes)
        halo_holes = holes.copy()
        square.core(halo_holes)[:] = False
        has_shared_hole = any(
            (core_holes & square.core(halo_holes, dy, dx)).any()
            for dy, dx in NEIGHBOURS
        )
        steps = _fill_in_place(
            values, holes & ~halo_holes, 0 if has_shared_hole else core_holes.size
        )
        fill_fields = dict(
            holes=np.flatnonzero(core_holes).astype(np.int32),
            steps=square.core(steps)[core_holes],
        )
        flags = dict(waiting=has_shared_hole, moving=has_shared_hole)
        yield dict(fill_fields | flags, x=square.x, y=square.y, ringed=pack(values))

    def crop_halo(square: Record) -> Output:
        heights = pack(unpack(square.ringed, side + 2)[1:-1, 1:-1])
        yield dict(
            square._asdict(), lat=90 - square.y, lng=square.x - 180, heights=heights
        )

    state = materialize(
        Surface(granules, grid, side, halo=1).map(fill_local_holes, _STATE_SCHEMA)
    )
    finished, steps_taken = [], 0
    while state.select(F.bool_or("waiting") & F.bool_or("moving")).first()[0]:
        finished.append(state.filter("not waiting"))
        state = materialize(
            _fill_pending_squares(state.filter("waiting"), side, steps_taken)
        )
        steps_taken += side - 1
    squares = reduce(DataFrame.union, finished, state)
    return as_granules(
        map_rows(
            squares, crop_halo, f"lat int, lng int, heights binary, {FILL_COLUMNS}"
        )
    )


def list_holes(filled: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per original hole with its fill value and step, both null if unfilled."""
    side = grid.granule_side

    def explode_holes(square: Record) -> Output:
        rows, columns = np.divmod(square.holes, side)
        coords = dict(gx=grid.gx(square.lng) + columns, gy=grid.gy(square.lat) + rows)
        yield Columns(
            coords, elev=unpack(square.heights, side)[rows, columns], step=square.steps
        )

    squares = filled.filter("size(holes) > 0").select(
        "lat", "lng", "heights", "holes", "steps"
    )
    holes = map_rows(squares, explode_holes, "gx int, gy int, elev int, step int")
    return holes.withColumns(
        {c: F.when(F.col("step") > 0, F.col(c)) for c in ("elev", "step")}
    )


def _fill_pending_squares(pending: DataFrame, side: int, steps_taken: int) -> DataFrame:
    """Run ``side - 1`` more fill steps in each pending square, using its pending neighbours."""
    offset = F.explode(F.lit([-1, 0, 1]))
    replicated = pending.withColumn("dx", offset).withColumn("dy", offset)
    keyed = replicated.selectExpr("*", "x - dx as to_x", "y - dy as to_y")
    targets = pending.selectExpr("x as to_x", "y as to_y")
    neighbourhoods = keyed.join(
        broadcast_if_small(targets, SQUARE_COUNT), targets.columns, "left_semi"
    )
    return map_groups(
        neighbourhoods,
        targets.columns,
        _make_neighbourhood_filler(side, steps_taken),
        _STATE_SCHEMA,
    )


def _make_neighbourhood_filler(side: int, steps_taken: int) -> RowsFunction:
    """Return a function that fills a 3x3 neighbourhood of squares and yields the centre square."""

    def fill_neighbourhood(squares: Iterator[Record]) -> Output:
        values = np.full((3 * side + 2,) * 2, VOID, np.int16)
        holes = np.zeros(values.shape, bool)
        for square in squares:
            top = (square.dy + 1) * side
            left = (square.dx + 1) * side
            padded = values[top : top + side + 2, left : left + side + 2]
            np.maximum(padded, unpack(square.ringed, side + 2), out=padded)
            rows, columns = np.divmod(square.holes, side)
            hole_indices = (top + 1 + rows, left + 1 + columns)
            holes[hole_indices] = square.steps == 0
            if square.dx == square.dy == 0:
                centre = square
                centre_padded = padded
                centre_hole_indices = hole_indices
        new_steps = _fill_in_place(values, holes, side - 1)[centre_hole_indices]
        steps = np.where(new_steps > 0, new_steps + steps_taken, centre.steps)
        flags = dict(
            waiting=not steps.all(), moving=bool((new_steps == side - 1).any())
        )
        yield dict(centre._asdict() | flags, ringed=pack(centre_padded), steps=steps)

    return fill_neighbourhood


def _fill_in_place(values: np.ndarray, holes: np.ndarray, max_steps: int) -> np.ndarray:
    """Fill holes in place and return the step that filled each. No hole may lie on the border."""
    flat = values.reshape(-1)
    unfilled = holes.flatten()
    offsets = np.array([dy * len(values) + dx for dy, dx in NEIGHBOURS])
    steps = np.zeros(values.size, np.int32)
    frontier = np.flatnonzero(unfilled)
    frontier = frontier[(flat[frontier[:, None] + offsets] != VOID).any(axis=1)]
    for step in range(1, max_steps + 1):
        if not frontier.size:
            break
        neighbours = frontier[:, None] + offsets
        has_value = flat[neighbours] != VOID
        flat[frontier] = (flat[neighbours] * has_value).sum(axis=1) // has_value.sum(
            axis=1
        )
        steps[frontier], unfilled[frontier] = step, False
        frontier = np.unique(neighbours[unfilled[neighbours]])
    return steps.reshape(values.shape)
