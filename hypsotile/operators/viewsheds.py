"""Line-of-sight coverage: the viewshed of a mast on the highest cell of each base tile.

A halo as wide as a mast's range lets each tile compute its viewshed locally. The viewshed is then
shuffled as a bitmap to the few tiles it overlaps, which count the masts covering each cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.grid import Grid
from hypsotile.operators.surface import BLOCK_KEYS, Surface
from hypsotile.operators.tasks import Output, Record, map_groups
from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import pack

# Sentinel for sea cells in the coverage counts, since 0 means land that no mast covers.
SEA = -1

_VIEW_SCHEMA = (
    "x int, y int, gx int, gy int, elev int, range_cells int, view binary, land binary"
)
_COVERAGE_SCHEMA = (
    "x int, y int, land_cells int, seen_cells int, counts binary, masts array<struct<"
    "gx: int, gy: int, elev: int, range_cells: int, visible_cells: int, sole_cells: int>>"
)


@dataclass(frozen=True)
class Mast:
    """Line-of-sight parameters of a mast.

    Attributes:
        height: Observer height above the ground, in metres.
        reach: The radius of its range, in cells.
        curvature: Ground that is d cells away appears lower by d * d / curvature metres.
    """

    height: int = 30
    reach: int = 50
    curvature: int = 20

    def survey(self, heights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of in-range land and visible land, given heights centred on the mast.

        All lines of sight advance together, a cell at a time, and are dropped once blocked.
        Heights are scaled by the curvature so that all comparisons use integer arithmetic.
        """
        reach = self.reach
        dy, dx = np.mgrid[-reach : reach + 1, -reach : reach + 1]
        squared_distance = dx**2 + dy**2
        observer_elev = int(heights[reach, reach]) + self.height
        relative_elev = (
            self.curvature * (heights.astype(np.int64) - observer_elev)
            - squared_distance
        )
        in_range = (heights > 0) & (squared_distance <= reach**2)
        steps = np.maximum(abs(dx), abs(dy))

        visible = in_range.copy()
        for step in range(1, reach):
            rays = np.flatnonzero(visible & (steps > step))
            n = steps.take(rays)
            row, column = (
                reach + (2 * step * d.take(rays) + n) // (2 * n) for d in (dy, dx)
            )
            visible.put(
                rays[n * relative_elev[row, column] > step * relative_elev.take(rays)],
                False,
            )
        return in_range, visible


def compute_coverage_tiles(
    granules: DataFrame, grid: Grid, mast: Mast = Mast()
) -> DataFrame:
    """Count the masts covering each cell of every base tile that contains land.

    Each such tile has a mast on its highest cell, with ties broken in row-major order. ``counts``
    holds big-endian 16-bit integers in row-major order, with `SEA` for non-land cells. ``masts``
    lists the masts covering the tile, with their ``visible_cells`` and ``sole_cells`` inside it.
    """
    side = grid.tile_side
    reach = mast.reach
    extent = 2 * mast.reach + 1

    def compute_viewshed(tile: Block) -> Output:
        ground = tile.core()
        row, column = divmod(int(ground.argmax()), side)
        if not (elev := int(ground[row, column])):
            return
        gx, gy = tile.west + column, tile.north + row
        in_range, visible = mast.survey(
            tile.heights[row : row + extent, column : column + extent]
        )
        view = dict(
            gx=gx, gy=gy, elev=elev, range_cells=in_range.sum(), view=_to_bits(visible)
        )
        rows = np.flatnonzero(visible.any(axis=1))
        columns = np.flatnonzero(visible.any(axis=0))
        for y in np.unique((gy - reach + rows) // side):
            for x in np.unique((gx - reach + columns) // side):
                is_mast_tile = (x, y) == (tile.x, tile.y)
                yield dict(
                    view, x=x, y=y, land=_to_bits(ground > 0) if is_mast_tile else None
                )

    def get_visible_cells(view: Record) -> np.ndarray:
        rows, columns = np.nonzero(_from_bits(view.view, extent))
        cy = view.gy - reach + rows - view.y * side
        cx = view.gx - reach + columns - view.x * side
        return (cy * side + cx)[(0 <= cy) & (cy < side) & (0 <= cx) & (cx < side)]

    def merge_viewsheds(views: Iterator[Record]) -> Output:
        if not (
            coverage := [
                (view, cells) for view in views if len(cells := get_visible_cells(view))
            ]
        ):
            return
        local_view = next(view for view, _ in coverage if view.land)
        land = _from_bits(local_view.land, side)
        counts = np.bincount(
            np.concatenate([cells for _, cells in coverage]), minlength=land.size
        )
        covered_once = counts == 1
        yield dict(
            x=local_view.x,
            y=local_view.y,
            land_cells=land.sum(),
            seen_cells=np.count_nonzero(counts),
            counts=pack(np.where(land, counts.reshape(land.shape), SEA)),
            masts=[
                dict(
                    view._asdict(),
                    visible_cells=len(cells),
                    sole_cells=covered_once[cells].sum(),
                )
                for view, cells in coverage
            ],
        )

    views = Surface(granules, grid, halo=reach, cpu_bound=True).map_tiles(
        compute_viewshed, _VIEW_SCHEMA
    )
    return map_groups(
        views, BLOCK_KEYS, merge_viewsheds, _COVERAGE_SCHEMA, ["gy", "gx"]
    )


def aggregate_coverage_by_mast(coverage: DataFrame) -> DataFrame:
    """Count in-range, visible and uniquely covered land per mast from `compute_coverage_tiles`."""
    by_mast = coverage.select(F.inline("masts")).groupBy(
        "gx", "gy", "elev", "range_cells"
    )
    return by_mast.agg(
        *(F.sum(c).cast("int").alias(c) for c in ("visible_cells", "sole_cells"))
    )


def _to_bits(mask: np.ndarray) -> bytes:
    return np.packbits(mask).tobytes()


def _from_bits(bits: bytes, side: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=side * side).reshape(
        side, side
    )
