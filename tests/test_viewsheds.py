"""Test tiled viewsheds against a brute-force line-of-sight reference implementation."""

from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import product
from math import floor

import numpy as np
import pytest

from hypsotile.operators.viewsheds import (
    SEA,
    Mast,
    compute_coverage_tiles,
    aggregate_coverage_by_mast,
)
from hypsotile.queries import terrain
from tests.support import brute_force
from tests.support.brute_force import Cell, Cells
from tests.support.compare import assert_rows
from tests.support.frames import TINY_GRID, create_granules_df, split_into_squares

Viewsheds = dict[Cell, tuple[list[Cell], list[Cell]]]


@cache
def sight_line(dx: int, dy: int) -> list[tuple[Fraction, int, int]]:
    """Return the fractional distance and offset of each cell between a mast and a target."""
    steps = max(abs(dx), abs(dy))
    half = Fraction(1, 2)
    fractions = (Fraction(step, steps) for step in range(1, steps))
    return [
        (frac, floor(frac * dx + half), floor(frac * dy + half)) for frac in fractions
    ]


def compute_viewshed(
    site: Cell, land_cells: Cells, mast: Mast
) -> tuple[list[Cell], list[Cell]]:
    """Return the land cells in range of a mast and the subset visible from it."""
    (gx, gy), observer_elev = site, land_cells[site] + mast.height

    @cache
    def relative_elev(dx: int, dy: int) -> Fraction:
        return (
            land_cells.get((gx + dx, gy + dy), 0)
            - Fraction(dx * dx + dy * dy, mast.curvature)
            - observer_elev
        )

    in_range, visible = [], []
    for dx, dy in product(range(-mast.reach, mast.reach + 1), repeat=2):
        if (
            dx * dx + dy * dy <= mast.reach**2
            and (cell := (gx + dx, gy + dy)) in land_cells
        ):
            in_range.append(cell)
            if all(
                relative_elev(x, y) <= frac * relative_elev(dx, dy)
                for frac, x, y in sight_line(dx, dy)
            ):
                visible.append(cell)
    return in_range, visible


def compute_all_viewsheds(land_cells: Cells, tile_side: int, mast: Mast) -> Viewsheds:
    site_by_tile = {}
    for gx, gy in sorted(
        land_cells, key=lambda cell: (-land_cells[cell], cell[1], cell[0])
    ):
        site_by_tile.setdefault((gx // tile_side, gy // tile_side), (gx, gy))
    return {
        site: compute_viewshed(site, land_cells, mast) for site in site_by_tile.values()
    }


def count_visibility(viewsheds: Viewsheds) -> Counter:
    return Counter(cell for _, visible in viewsheds.values() for cell in visible)


def summarize_viewsheds(viewsheds: Viewsheds, land_cells: Cells) -> list[tuple]:
    visibility_counts = count_visibility(viewsheds)
    return [
        (
            *site,
            land_cells[site],
            len(in_range),
            len(visible),
            sum(visibility_counts[cell] == 1 for cell in visible),
        )
        for site, (in_range, visible) in viewsheds.items()
    ]


def test_query_matches_brute_force(spark, data_dir):
    land_cells = brute_force.filter_land_cells(brute_force.file_values(data_dir))
    masts_df = terrain.mast_viewsheds(spark, data_dir)
    expected_columns = [
        "gx",
        "gy",
        "elev",
        "range_cells",
        "visible_cells",
        "sole_cells",
    ]
    assert masts_df.dtypes == [(name, "int") for name in expected_columns]
    assert_rows(
        masts_df,
        summarize_viewsheds(compute_all_viewsheds(land_cells, 85, Mast()), land_cells),
    )


@pytest.mark.parametrize(
    "mast", [Mast(0, 0, 1), Mast(2, 5, 1), Mast(30, 22, 20)], ids=str
)
def test_counts_match_brute_force_with_ties_and_gaps_at_grid_corner(spark, mast):
    rng = np.random.default_rng(3)
    tile_side = TINY_GRID.tile_side
    elevations = rng.choice([-5, 0, 3, 3, 15, 20, 20, 40], (52, 52))
    elevations[0, 0] = elevations[30, 31] = 32767
    squares = [
        square
        for i, square in enumerate(split_into_squares(elevations, 90, -180))
        if i % 5 != 1
    ]
    land_cells = brute_force.filter_land_cells(brute_force.merge(squares))
    viewsheds = compute_all_viewsheds(land_cells, tile_side, mast)
    expected_counts = count_visibility(viewsheds)

    tiles_df = compute_coverage_tiles(
        create_granules_df(spark, squares + squares[:2]), TINY_GRID, mast
    )
    assert_rows(
        aggregate_coverage_by_mast(tiles_df), summarize_viewsheds(viewsheds, land_cells)
    )
    actual_counts = {
        (x * tile_side + index % tile_side, y * tile_side + index // tile_side): count
        for x, y, raster in tiles_df.select("x", "y", "counts").collect()
        for index, count in enumerate(np.frombuffer(raster, ">i2").tolist())
        if count != SEA
    }
    assert actual_counts == {cell: expected_counts[cell] for cell in land_cells}


@pytest.mark.parametrize("ridge, is_visible", [(8, True), (9, False)])
def test_terrain_occludes_only_when_strictly_above_line_of_sight(ridge, is_visible):
    elevations = np.zeros((5, 5), np.int16)
    elevations[2, 2:] = 10, ridge, 8
    _, visible = Mast(height=0, reach=2, curvature=1).survey(elevations)
    assert visible[2, 4] == is_visible


def test_query_returns_no_masts_for_empty_input(spark, empty_dir):
    assert terrain.mast_viewsheds(spark, empty_dir).isEmpty()
