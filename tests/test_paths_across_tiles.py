"""Tests that tiled path algorithms match in-memory, brute-force reference implementations."""

import numpy as np
import pytest

from hypsotile.grid import COARSE_GRID, FULL_GRID, VOID, Grid
from hypsotile.operators import connectivity, distance, drainage, seams, surface, voids
from hypsotile.queries import hydrology, staging
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.frames import TINY_GRID, create_granules_df, split_into_squares
from tests.support.sample_world import generate_terrain

QUERIES = {
    hydrology.land_masses: lambda land: brute_force.find_land_masses(land, 121),
    hydrology.sea_level_flood: lambda land: brute_force.compute_flood_stats(land, 85),
    hydrology.depression_fill: lambda land: brute_force.compute_lake_stats(land, 85),
    hydrology.distance_to_sea: lambda land: brute_force.compute_sea_distance_stats(
        land, 85
    ),
    hydrology.peak_prominence: lambda land: brute_force.find_peaks(land, 150),
    hydrology.drainage_basins: brute_force.drainage_basins,
    hydrology.river_cells: lambda land: brute_force.find_river_cells(land, 100),
}
SIZE = 8 * TINY_GRID.granule_side


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_brute_force(spark, data_dir, query):
    land = brute_force.filter_land_cells(brute_force.file_values(data_dir))
    assert_rows(query(spark, data_dir), QUERIES[query](land))


def test_void_fill_matches_brute_force(spark, data_dir):
    expected = brute_force.fill_voids(brute_force.file_values(data_dir))
    assert_rows(staging.void_fill(spark, data_dir), expected)


def noise() -> list:
    """Generate terrain with ties, diagonal adjacency and missing squares where square and tile borders meet."""
    rng = np.random.default_rng(5)
    heights = rng.choice([0, 3, 3, 15, 60, 60, 200, 400], (SIZE, SIZE))
    return [
        square for square in split_into_squares(heights, 4, -4) if rng.random() < 0.8
    ]


def serpentine() -> list:
    """Generate a single, monotonically descending valley that crosses every tile many times."""
    heights = np.full((SIZE, SIZE), 9000)
    for turn, row in enumerate(range(1, SIZE - 1, 2)):
        valley_heights = 8000 - turn * SIZE - np.arange(SIZE - 2)
        heights[row, 1:-1] = valley_heights[:: (-1) ** turn]
        heights[row + 1, -2 if turn % 2 == 0 else 1] = valley_heights[-1] - 1
    heights[-1, -2] = 5000
    return split_into_squares(heights, 90, -180)


def continent() -> list:
    """Generate a land mass in the grid's south-east corner whose centre is many tiles from the sea."""
    heights = np.maximum(generate_terrain(7, SIZE, SIZE, wavelength=15), 1)
    heights[30, 71] = 0
    return split_into_squares(heights, -83, 172)


@pytest.mark.parametrize("world", [noise, serpentine, continent])
def test_operators_match_brute_force_with_deep_group_hierarchy(
    spark, monkeypatch, world
):
    monkeypatch.setattr(surface, "WIDE_BLOCK_CELLS", TINY_GRID.tile_side)
    monkeypatch.setattr(seams, "MAX_GROUP_SIDE", 3)
    monkeypatch.setattr(seams, "MAX_GROUP_CELLS", 600_000)
    assert len(seams.get_group_sizes(TINY_GRID)) > 3
    granules = create_granules_df(spark, world())
    side = TINY_GRID.tile_side
    land = brute_force.filter_land_cells(brute_force.merge(world()))

    masses = connectivity.land_masses(granules, TINY_GRID)
    assert_rows(masses, brute_force.find_land_masses(land, TINY_GRID.granule_side))
    assert_rows(
        connectivity.compute_flood_extents(granules, TINY_GRID),
        brute_force.compute_flood_stats(land, side),
    )
    assert_rows(
        connectivity.find_prominent_peaks(granules, TINY_GRID, 1),
        brute_force.find_peaks(land, 1),
    )
    assert_rows(
        drainage.compute_basins(granules, TINY_GRID), brute_force.drainage_basins(land)
    )
    assert_rows(
        drainage.rivers(granules, TINY_GRID, 1), brute_force.find_river_cells(land, 1)
    )
    filled = connectivity.fill_depressions(granules, TINY_GRID).select(
        "x", "y", "heights"
    )
    assert unpack_nonzero_cells(filled, ">i2") == brute_force.compute_water_levels(land)
    distances = distance.distance_tiles(granules, TINY_GRID).select(
        "x", "y", "distances"
    )
    assert unpack_nonzero_cells(distances, ">i4") == brute_force.spread(
        brute_force.find_coastal_cells(land), land
    )


def test_void_fill_matches_brute_force_for_voids_spanning_many_squares(spark):
    rng = np.random.default_rng(9)
    heights = rng.integers(-50, 900, (SIZE, SIZE))
    heights[rng.random(heights.shape) < 0.3] = VOID
    heights[10:80, 20:] = VOID
    squares = split_into_squares(heights, 4, -4)[:-3]
    holes = voids.list_holes(
        voids.fill_granule_voids(create_granules_df(spark, squares), TINY_GRID),
        TINY_GRID,
    )
    assert_rows(holes, brute_force.fill_voids(brute_force.merge(squares)))


@pytest.mark.parametrize("grid", [COARSE_GRID, FULL_GRID, Grid(3601, 256, 10)])
def test_groups_nest_and_largest_exceeds_grid_width(grid):
    sides = seams.get_group_sizes(grid)
    assert sides[0] % grid.tile_side == 0 and sides[-1] > grid.width
    assert all(larger % smaller == 0 for smaller, larger in zip(sides, sides[1:]))


def unpack_nonzero_cells(tiles, dtype: str) -> brute_force.Cells:
    """Return the non-zero cells from a DataFrame of ``x``, ``y`` and packed raster columns."""
    side = TINY_GRID.tile_side
    return {
        (x * side + index % side, y * side + index // side): value
        for x, y, raster in tiles.collect()
        for index, value in enumerate(np.frombuffer(raster, dtype).tolist())
        if value
    }
