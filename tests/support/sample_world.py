"""Small input tables covering data quality issues. All rows, even corrupt ones, are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import pngs

SIDE = 121
VOID = -32768
NAN, INFINITY = float("nan"), float("inf")

_TIME = pa.timestamp("us", "UTC")
_FILES = dict(
    path=pa.string(),
    file_name=pa.string(),
    modified_at=_TIME,
    length=pa.int64(),
    content=pa.binary(),
)
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
SCHEMAS = {
    "height_files": _FILES,
    "fine_height_files": _FILES,
    "staged_granules": dict(path=_TEXT, staged_at=_TIME, elev=pa.list_(pa.int16())),
    "image_tiles": dict(
        render_id=_LONG, z=_INT, x=_INT, y=_INT, rendered_at=_TIME, rgb=pa.binary()
    ),
    "tile_puts": dict(
        put_id=_LONG, tile_key=_TEXT, position_path=_TEXT, put_at=_TIME, png=pa.binary()
    ),
    "survey_points": dict(
        point_id=_LONG,
        track_id=_LONG,
        recorded_at=_TIME,
        lat=_DOUBLE,
        lng=_DOUBLE,
        measured_elev=_DOUBLE,
        cover=_TEXT,
    ),
    "map_areas": dict(
        area_id=_LONG,
        area_name=_TEXT,
        min_zoom=_INT,
        max_zoom=_INT,
        outline=pa.list_(pa.struct(dict(lat=_DOUBLE, lng=_DOUBLE))),
    ),
    "palettes": dict(palette=_TEXT, min_elev=_INT, r=_INT, g=_INT, b=_INT),
}


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def day_timestamp(day_offset: float) -> datetime:
    return datetime(2024, 2, 29, tzinfo=UTC) + timedelta(days=day_offset)


def make_file_row(
    path: str, modified_day: float, content: np.ndarray | bytes | None
) -> tuple:
    if isinstance(content, np.ndarray):
        content = content.astype(">i2").tobytes()
    return path, path.rpartition("/")[2], day_timestamp(modified_day), 29282, content


def generate_terrain(
    seed: int, num_rows: int, num_cols: int, wavelength: float = 60
) -> np.ndarray:
    """Generate noisy hills with flat terraces, from below sea level to above the snow line."""
    rng = np.random.default_rng(seed)
    phase_y, phase_x = np.mgrid[:num_rows, :num_cols] * (2 * np.pi / wavelength)
    waves = sum(
        np.sin(a * phase_y + b * phase_x + 9 * c)
        for a, b, c in rng.normal(0, 0.6, (8, 3))
    )
    terrain = np.sign(waves + 2.2) * 90 * (waves + 2.2) ** 2 + rng.normal(
        0, 12, waves.shape
    )
    return np.where(np.sin(phase_x / 5) > 0.7, terrain // 150 * 150, terrain).astype(
        np.int16
    )


def tables() -> dict[str, list[tuple]]:
    return {
        "height_files": _make_height_file_rows(),
        "fine_height_files": _make_fine_height_file_rows(),
        "staged_granules": _make_staged_granule_rows(),
        "image_tiles": _make_image_tile_rows(),
        "tile_puts": _make_tile_put_rows(),
        "survey_points": _make_survey_point_rows(),
        "map_areas": _make_map_area_rows(),
        "palettes": [
            ("high start", 900, 300, -5, 7),
            ("high start", 1500, 1, 2, 3),
            ("High start", -400, 9, 9, 9),
            ("High start", -20, 40, 50, 60),
            ("High start", 1, 250, 240, 230),
            ("High start", 40000, 0, 0, 0),
            ("", 0, 10, 20, 30),
        ],
    }


def _make_square(lat: int, lng: int) -> np.ndarray:
    """Return one square of the synthetic terrain that spans the equator and the prime meridian."""
    top = (1 - lat) * (SIDE - 1)
    left = (lng + 1) * (SIDE - 1)
    return generate_terrain(1, 2 * SIDE, 3 * SIDE)[top : top + SIDE, left : left + SIDE]


def _make_height_file_rows() -> list[tuple]:
    centre = _make_square(1, 0)
    west = _make_square(1, -1)
    east = _make_square(1, 1)
    centre[40:50, :6], west[44:60, -9:], centre[70::9, 20::11] = VOID, VOID, VOID
    centre[0, 0], centre[100, 100], east[60, -1] = 32767, 20000, 9000
    east_near_duplicate = np.where(np.arange(SIDE) % 13 == 0, east + 1, east)
    all_void = np.full((SIDE, SIDE), VOID)
    plateau = np.full((SIDE, SIDE), 15)
    full_content = _make_square(0, 1).astype(">i2").tobytes()
    files = [
        ("a/N01E000.hgt", 2, centre),
        ("a/n01w001.HGT", 3, west),
        ("a/copy_of_N01E001.hgt", 25, east),
        ("with space/50% [x]*{y}/S00W001.hgt", 4, _make_square(0, -1)),
        ("_hidden/.N00W000.hgt", 26, _make_square(0, 0)),
        ("ünïcode/N00E001.hgt", 5, full_content[:20001]),
        ("b/N00E001.hgt", 5, full_content[:9000]),
        ("b/N01E000.hgt", 27, centre),
        ("c/N01E000.hgt", 2, centre),
        ("d/N01E001.hgt", 6, east_near_duplicate),
        ("e/N01E001.hgt", 28, b""),
        (
            "/".join(["deep-folder"] * 30) + "/N02E000.hgt",
            7,
            full_content + b"surplus!",
        ),
        # A void region two squares deep, and an isolated one that can never be filled.
        ("voids/N01E002.hgt", 8, all_void),
        ("voids/N01E003.hgt", 8, all_void),
        ("voids/S40E040.hgt", 24.99, all_void),
        # Square and tile boundaries align here, and the two squares share only a corner.
        ("aligned/N06W095.hgt", 9, east),
        ("aligned/N05W096.hgt", 9, plateau + np.arange(SIDE) * 4),
        ("corners/N90W180.hgt", 10, plateau),
        ("corners/S90E179.hgt", 30, plateau),
        ("corners/S89E179.hgt", 11, b""),
        ("N10E010.hgt", 12, b"<html>not found</html>"),
        ("unreadable/N03E000.hgt", 13, None),
        ("unreadable/notes.txt", 14, None),
    ]
    invalid_names = [
        "N91E000.hgt",
        "N00E180.hgt",
        "X01E000.hgt",
        "N01E000.hgt ",
        "N01E000.hgt\n",
    ]
    invalid_names += [
        "N０1E000.hgt",
        "ſ01E000.hgt",
        "N-1E000.hgt",
        "N1E1.hgt",
        "N01E000.hgt.gz",
    ]
    files += [(f"bad/{name}", 1 + i, centre) for i, name in enumerate(invalid_names)]
    return [make_file_row(*file) for file in files]


def _make_fine_height_file_rows() -> list[tuple]:
    terrain = generate_terrain(2, 1201, 1201, wavelength=600)
    terrain[300:320, 400:440] = VOID
    truncated = (terrain + 40).astype(">i2").tobytes()[:700_001]
    files = [("a/n01w001.hgt", 1, terrain), ("b/N01W001.hgt", 2, truncated)]
    files += [
        ("b/S17E179.hgt", 3, b""),
        ("b/N02E002.hgt", 3, None),
        ("b/readme", 4, b"hello"),
    ]
    return [make_file_row(*file) for file in files]


def _make_staged_granule_rows() -> list[tuple]:
    old_elev = (_make_square(1, 0) * 0.98).astype(int).ravel().tolist()
    elev_with_gaps = [
        None if i % 7 == 0 else VOID if i % 11 == 0 else v
        for i, v in enumerate(old_elev)
    ]
    rows = [
        ("a/N01E000.hgt", 1, old_elev),
        ("a/N01E000.hgt", 1, old_elev),
        ("a/N01E000.hgt", 2, old_elev[::-1]),
        ("a/n01w001.HGT", 2, elev_with_gaps),
        ("a/N01W001.hgt", 9, old_elev[:500]),
        ("b/N01E000.hgt", 28, old_elev + [7] * 99),
        ("pôle/N90E179.hgt", 3, old_elev),
        ("pôle/S90W180.hgt", 3, []),
        ("1.hgt", 3, old_elev),
    ]
    return [(path, day_timestamp(day), elev) for path, day, elev in rows]


def make_tile_image(seed: int) -> np.ndarray:
    """Generate a tile image that is half sea. Larger seeds produce more colours."""
    rng = np.random.default_rng(seed)
    colours = rng.integers(0, 256, (1 + 7 * seed, 3), np.uint8)
    pixels = colours[rng.integers(0, len(colours), (32, 32))]
    pixels[seed % 16 : seed % 16 + 16] = (0, 75, 255)
    return pixels


def _make_image_tile_rows() -> list[tuple]:
    coords = [
        (255, 127),
        (256, 127),
        (256, 128),
        (257, 128),
        (257, 126),
        (0, 0),
        (999, 999),
    ]
    rows = [
        (i, 8, x, y, day_timestamp(10), make_tile_image(i).tobytes())
        for i, (x, y) in enumerate(coords)
    ]
    other_rgb = make_tile_image(9).tobytes()
    return [
        *rows,
        rows[0],
        (20, 8, 255, 127, day_timestamp(10), other_rgb),
        (21, 8, 256, 127, day_timestamp(9), other_rgb),
        (22, 8, 256, 128, day_timestamp(20), None),
        (23, 8, 257, 128, day_timestamp(20), other_rgb[:-3]),
        (24, 7, 128, 64, day_timestamp(20), other_rgb),
        (25, 8, -1, 5, day_timestamp(20), other_rgb),
        (26, 8, 5, 1000, day_timestamp(20), other_rgb),
    ]


def _make_tile_put_rows() -> list[tuple]:
    sea_pixels = np.full((32, 32, 3), (0, 75, 255), np.uint8)
    valid_png = pngs.write(make_tile_image(3))
    corrupt_png = valid_png[:60] + bytes([valid_png[60] ^ 1]) + valid_png[61:]
    puts = [
        ("8/255/127", 10, valid_png),
        ("8/256/127", 11, pngs.write(make_tile_image(3), range(5), split=True)),
        ("8/256/128", 12, corrupt_png),
        ("8/257/128", 5, valid_png),
        ("8/257/128", 5, valid_png[:-12]),
        ("8/257/126", 14, valid_png),
        ("8/257/126", 15, None),
        ("8/999/999", 16, pngs.write(sea_pixels)),
        ("7/499/499", 16, pngs.write(sea_pixels, [4])),
        ("7/127/63", 2, pngs.write(sea_pixels)),
        ("7/128/63", 27, b""),
        ("6/64/31", 29, pngs.write(make_tile_image(1)[:16, :16])),
        ("5/3/3", 4, valid_png),
        ("2/999/7", 4, valid_png),
    ]
    overwrites = [
        pngs.write(make_tile_image(i // 2 % 5), [i % 5]) if i % 6 else corrupt_png
        for i in range(40)
    ]
    puts += [("0/1/0", 30 - i // 2, png) for i, png in enumerate(overwrites)]
    invalid_keys = [
        "",
        "../1/1",
        "08/1/1",
        "9/1/1",
        "8/1000/1",
        "8/1/1\n",
        " 8/1/1",
        "８/1/1",
        "8/-1/1",
    ]
    puts += [
        (key, 3, None if i % 2 else valid_png) for i, key in enumerate(invalid_keys)
    ]
    rows = [
        (i, key, [key, key, key, None, f"/{key}"][i % 5], day_timestamp(day), png)
        for i, (key, day, png) in enumerate(puts)
    ]
    return rows + rows[::4]


def _make_survey_point_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    terrain = generate_terrain(1, 2 * SIDE, 3 * SIDE)
    rows = []
    for i, (lat, lng) in enumerate(rng.uniform((-1, -1), (1, 2), (9000, 2)).tolist()):
        row = int((1 - lat) * SIDE)
        column = int((1 + lng) * SIDE)
        height = max(int(terrain[row - row // SIDE, column - column // SIDE]), 0)
        measured_elev = (
            0.97 * height - 6 * (height > 0) + rng.normal(0, 2) + 900 * (i % 37 == 0)
        )
        cover = ["water", "grass", "forest", "rock"][
            np.searchsorted([0, 300, 1200], height)
        ]
        label = None if i % 4 == 0 else "Grass" if i % 23 == 0 else cover
        recorded_at = day_timestamp(1) + timedelta(minutes=10 * int(rng.integers(2000)))
        rows.append(
            (
                i,
                1 if i % 3 == 0 else i // 60 - 20,
                recorded_at,
                lat,
                lng,
                measured_elev,
                label,
            )
        )
    edge_case_coords = [
        (None, 1.0),
        (NAN, 0.5),
        (0.5, INFINITY),
        (90.5, 0.0),
        (0.0, 0.0),
        (1.0, 2.0),
    ]
    edge_case_coords += [
        (90.0, -180.0),
        (-90.0, 180.0),
        (-90.0, 179.999),
        (50.0, 50.0),
        (0.5, 0.5),
    ]
    edge_case_heights = [None, NAN, INFINITY, -INFINITY, 5.0]
    rows += [
        (-1 - i, 2**40, day_timestamp(2), *coords, edge_case_heights[i % 5], "")
        for i, coords in enumerate(edge_case_coords)
    ]
    return rows + rows[::50] + [rows[1]] * 300


def _make_map_area_rows() -> list[tuple]:
    cell_centre_lat = 90 - (10800 + 0.5) / SIDE
    angles = np.arange(400) * 2 * np.pi / 400
    radii = 0.6 + 0.3 * np.sin(25 * angles)
    outlines = [
        [(0.9, -0.7), (0.2, 1.6), (-0.8, 0.1)],
        [(-0.8, 0.1), (0.2, 1.6), (0.9, -0.7), (-0.8, 0.1)],
        [(0.8, 0.1), (0.1, 0.9), (0.8, 0.93), (0.13, 0.1)],
        [(cell_centre_lat, 0.1), (cell_centre_lat, 0.6), (0.3, 0.4)],
        [(0.5001, 0.5001), (0.5002, 0.5003), (0.5003, 0.5001)],
        [(25.0, -100.0), (20.0, 15.0), (-9.0, 3.0), (-2.0, -99.0)],
        [(-89.5, 179.5), (-89.5, 180.0), (-90.0, 180.0)],
        [(60.0, 60.0), (61.0, 60.0), (61.0, 61.0)],
        list(zip((radii * np.sin(angles)).tolist(), (radii * np.cos(angles)).tolist())),
        None,
        [],
        [(0.0, 0.0), (1.0, 1.0)],
        [(0.0, 0.0), (1.0, 1.0), None, (0.0, 1.0)],
        [(0.0, 0.0), (1.0, 1.0), (None, 1.0)],
        [(0.0, 0.0), (1.0, 1.0), (NAN, 1.0)],
        [(0.0, 0.0), (1.0, 1.0), (0.0, 180.5)],
    ]
    zoom_ranges = [(None, None), (7, 12), (5, 3), (-2, 2), (None, 8), (0, 6)]
    return [
        (i, None, *zoom_ranges[i % len(zoom_ranges)], outline)
        for i, outline in enumerate(outlines)
    ]
