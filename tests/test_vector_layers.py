"""Test the accuracy of contour vector tiles and meshes against the source elevation data."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow.parquet as pq
import pytest

from hypsotile.grid import COARSE_GRID as GRID
from hypsotile.operators import contours, meshes
from hypsotile.queries import layers
from hypsotile.queries.workspace import read_file_granules
from hypsotile.rasters import mesh
from tests.support import brute_force
from tests.support.frames import create_granules_df, split_into_squares
from tests.support.sample_world import generate_terrain


def read_varint(data: Iterator[int]) -> int | None:
    value = 0
    for index, byte in enumerate(data):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value
    return None


def message(encoded: bytes) -> dict[int, list]:
    data, fields = iter(encoded), defaultdict(list)
    while (tag := read_varint(data)) is not None:
        value = read_varint(data)
        fields[tag >> 3].append(
            bytes(next(data) for _ in range(value)) if tag & 7 == 2 else value
        )
    return fields


def decode_contour_lines(tile: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the contour level and vertices, in cell coordinates, of each line in a vector tile."""
    layer = message(message(tile["mvt"])[3][0])
    span = GRID.span(tile["z"])
    assert (layer[15], layer[1], layer[3]) == ([2], [b"contours"], [b"level"])
    for feature in map(message, layer[2]):
        level = message(layer[4][feature[2][0][1]])[5][0]
        data, cursor, lines = iter(feature[4][0]), 0, []
        while (command := read_varint(data)) is not None:
            if command & 7 == 1:
                lines.append([])
            for _ in range(command >> 3):
                cursor += complex(
                    *(
                        (n >> 1) ^ -(n & 1)
                        for n in (read_varint(data), read_varint(data))
                    )
                )
                lines[-1].append(
                    (complex(tile["x"], tile["y"]) + cursor / layer[5][0]) * span
                )
        yield from ((level, np.array(line)) for line in lines)


def test_cone_contours_are_closed_circles_at_every_zoom(spark):
    dy, dx = np.mgrid[-181:182, -181:182]
    cone = np.rint(4000 - 25 * np.hypot(dy, dx))
    centre = complex(GRID.gx(-1) + 181, GRID.gy(2) + 181)
    granules_df = create_granules_df(spark, split_into_squares(cone, 2, -1, GRID), GRID)
    winding_numbers = Counter()
    vertex_counts = Counter()
    # Skip level 0: the surface is flat below it, so the coastline does not follow the cone.
    levels = (50, 200, 600, 2000, 3500)
    for tile in contours.vector_tiles(granules_df, GRID, levels).toArrow().to_pylist():
        for level, line in decode_contour_lines(tile):
            offsets = line - centre
            radius = (4000 - level - 0.5) / 25
            sample_points = np.concatenate([offsets, (offsets[1:] + offsets[:-1]) / 2])
            assert (
                abs(abs(sample_points) - radius).max()
                <= 0.05 + GRID.span(tile["z"]) / 256
            )
            winding_numbers[tile["z"], level] += np.angle(
                offsets[1:] / offsets[:-1]
            ).sum() / (2 * np.pi)
            vertex_counts[tile["z"]] += len(line)
        assert tile["n_lines"] <= 10
    assert {z for z, _ in winding_numbers} == set(range(9)) and sum(
        z == 8 for z, _ in winding_numbers
    ) == 5
    assert list(winding_numbers.values()) == pytest.approx([-1] * len(winding_numbers))
    assert vertex_counts[8] > vertex_counts[6] > vertex_counts[4] > vertex_counts[2]


def test_base_vector_tiles_match_extracted_segments(spark, sample_dir, tmp_path):
    summary_df = layers.contour_vector_tiles(spark, sample_dir, str(tmp_path))
    tiles = pq.read_table(tmp_path / "vector_tiles").to_pylist()
    assert summary_df.count() == len(
        {(tile["z"], tile["x"], tile["y"]) for tile in tiles}
    )
    endpoints = defaultdict(list)
    for x, y, level, *coords in contours.extract_segments(
        read_file_granules(spark, sample_dir), GRID
    ).collect():
        endpoints[x, y, level] += [complex(*coords[:2]), complex(*coords[2:])]
    for tile in (tile for tile in tiles if tile["z"] == 8):
        for level, line in decode_contour_lines(tile):
            distances = abs(
                line[:, None] - np.array(endpoints[tile["x"], tile["y"], level])
            )
            assert (
                distances.min(axis=1).max() < 0.02
                and np.diff(line).all()
                and len(line) > 1
            )


def measure_mesh_error(
    tile: dict, side: int, land_heights: dict[tuple[int, int], int]
) -> float:
    """Return the maximum vertical error at the given cells, mesh vertices and triangle centroids.

    Points missing from `land_heights` are treated as sea level. Also assert that the mesh covers
    its tile without overlaps or cracks.
    """
    triangles = np.reshape(tile["triangles"], (-1, 3))
    vertices = np.array(tile["u"], float) + 1j * np.array(tile["v"])
    elev = np.array(tile["elev"])
    corners = vertices[triangles]
    areas = (
        (corners[:, 1] - corners[:, 0]) * (corners[:, 2] - corners[:, 0]).conj()
    ).imag
    assert (areas > 0).all() and areas.sum() == 2 * side**2
    edges = set(zip(triangles.ravel(), np.roll(triangles, 1, axis=1).ravel()))
    assert (
        sum(abs(vertices[a] - vertices[b]) for a, b in edges if (b, a) not in edges)
        == 4 * side
    )

    sample_points = np.rint(np.append(vertices, corners.mean(axis=1)))
    cells = {
        (int(point.real), int(point.imag)): 0 for point in sample_points
    } | land_heights
    u, v, heights = np.array(
        sorted((*cell, height) for cell, height in cells.items())
    ).T

    # Pair each triangle with the cells in its bounding box, one column of cells at a time.
    def range_join(
        keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        start = np.searchsorted(keys, low)
        end = np.searchsorted(keys, high, "right")
        range_ids = np.repeat(np.arange(len(start)), end - start)
        return (
            range_ids,
            np.arange(len(range_ids)) + (end - np.cumsum(end - start))[range_ids],
        )

    columns = np.unique(u)
    triangle, column = range_join(
        columns, corners.real.min(axis=1), corners.real.max(axis=1)
    )
    offset = columns[column] * (side + 1)
    rows = corners.imag[triangle]
    strip, cell = range_join(
        u * (side + 1) + v, offset + rows.min(axis=1), offset + rows.max(axis=1)
    )
    triangle = triangle[strip]

    corner_vectors = corners[triangle] - (u + 1j * v)[cell, None]
    weights = (corner_vectors[:, [1, 2, 0]] * corner_vectors[:, [2, 0, 1]].conj()).imag
    inside = (weights >= 0).all(axis=1)
    assert len(set(cell[inside])) == len(heights)
    interpolated = (weights * elev[triangles[triangle]]).sum(axis=1) / areas[triangle]
    return abs(interpolated - heights[cell])[inside].max()


def assert_meshes_fit(tiles: list[dict], cells: brute_force.Cells) -> None:
    base_tiles = {(gx // 85, gy // 85) for gx, gy in cells}
    expected_tiles = {
        (8 - shift, x >> shift, y >> shift) for x, y in base_tiles for shift in range(9)
    }
    assert sorted((tile["z"], tile["x"], tile["y"]) for tile in tiles) == sorted(
        expected_tiles
    )
    coords = np.array(list(cells))
    heights = np.maximum(list(cells.values()), 0)
    for tile in tiles:
        span = GRID.span(tile["z"])
        local_coords = coords - np.array([tile["x"], tile["y"]]) * span
        inside = ((local_coords >= 0) & (local_coords <= span)).all(axis=1)
        land_heights = dict(
            zip(map(tuple, local_coords[inside].tolist()), heights[inside])
        )
        assert (
            measure_mesh_error(tile, span, land_heights) - 1e-6
            <= tile["max_error"]
            <= tile["allowed_error"]
        )


def build_simplified_mesh(heights: np.ndarray, tolerance: float) -> mesh.Mesh:
    levels = mesh.build_quadtree(mesh.build_cell_patches(heights))
    return mesh.triangulate(mesh.select_coarsest_patches(levels, tolerance))


@pytest.mark.parametrize("side", [2, 16, 21])
@pytest.mark.parametrize("tolerance", [0, 30, 300, 10**6])
def test_mesh_error_is_within_tolerance(side, tolerance):
    heights = np.maximum(generate_terrain(3, side + 1, side + 1), 0)
    simplified_mesh = build_simplified_mesh(heights, tolerance)
    error = measure_mesh_error(
        simplified_mesh._asdict(), side, dict(np.ndenumerate(heights.T))
    )
    assert error - 1e-6 <= simplified_mesh.error <= tolerance


def test_plane_simplifies_to_two_triangles():
    assert (
        len(
            build_simplified_mesh(
                np.add.outer(np.arange(33) * 7, np.arange(33) * 3), 0
            ).triangles
        )
        == 2
    )


def test_cone_peak_is_preserved_within_tolerance(spark):
    cone = np.maximum(3000 - 100 * np.hypot(*np.ogrid[-61:60, -47:74]), 0).astype(int)
    tiles = (
        meshes.build_mesh_tiles(create_granules_df(spark, [(5, 5, cone)], GRID), GRID)
        .toArrow()
        .to_pylist()
    )
    assert_meshes_fit(tiles, brute_force.merge([(5, 5, cone)]))
    assert all(
        tile["max_error"] >= 3000 - max(tile["elev"]) for tile in tiles if tile["z"] < 3
    )


def test_written_meshes_match_every_cell_at_every_zoom(spark, sample_dir, tmp_path):
    summary_df = layers.terrain_mesh_tiles(spark, sample_dir, str(tmp_path))
    tiles = pq.read_table(tmp_path / "meshes").to_pylist()
    assert summary_df.filter("max_error <= allowed_error").count() == len(tiles)
    assert_meshes_fit(tiles, brute_force.file_values(sample_dir))
