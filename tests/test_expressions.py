"""Test column expressions against hand-computed values at the full grid size."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from hypsotile.functions import cells, heights, keys, names
from hypsotile.functions.columns import is_finite, utc_day
from hypsotile.grid import COARSE_GRID, FULL_GRID, Grid
from hypsotile.operators import granules
from tests.support.compare import collect_rows


def evaluate(spark, schema: str, inputs, *columns) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    aliased_columns = (column.alias(f"c{i}") for i, column in enumerate(columns))
    results = collect_rows(spark.createDataFrame(rows, schema).select(*aliased_columns))
    return [row if len(row) > 1 else row[0] for row in results]


def test_grid_sizes():
    assert (FULL_GRID.tile_side, FULL_GRID.granule_bytes) == (844, 2_884_802)
    assert (COARSE_GRID.tile_side, COARSE_GRID.cell_metres) == (85, 919)


@pytest.mark.parametrize(
    "sizes", [(1201, 255, 8), (1201, 0, 8), (121, 32, 16), (121, 32, -1)]
)
def test_grid_rejects_invalid_sizes(sizes):
    with pytest.raises(ValueError):
        Grid(*sizes)


def test_parses_square_coords_from_file_names(spark):
    expected = {
        "dem/N44W001.hgt": (44, -1),
        "s17e179.HGT": (-17, 179),
        "copy_of_S90W180.hgt": (-90, -180),
        "S00W000.hgt": (0, 0),
    }
    invalid_names = [
        "",
        "readme.txt",
        "X44W001.hgt",
        "E44N001.hgt",
        "N99E000.hgt",
        "N00E180.hgt",
    ]
    expected |= dict.fromkeys(
        [*invalid_names, "N44W001.hgt\n", "N44W001_hgt", "N 4W001.hgt"], (None, None)
    )
    actual = evaluate(
        spark, "path string", expected, *names.parse_square_coords("path").values()
    )
    assert actual == list(expected.values())


def test_formats_file_names_from_square_coords(spark):
    actual = evaluate(
        spark, "lat int, lng int", [(44, -1), (-7, 0)], names.format_file_name()
    )
    assert actual == ["N44W001.hgt", "S07E000.hgt"]


def test_granule_intersects_four_six_or_nine_tiles(spark):
    expected = {
        "N00E000.hgt": (256, 257, 128, 129, 4),
        "N44W001.hgt": (254, 256, 65, 66, 6),
        "N01W001.hgt": (254, 256, 126, 128, 9),
        "s17e179.hgt": (510, 512, 152, 153, 6),
        "N65W180.hgt": (0, 1, 35, 36, 4),
    }
    paths_df = spark.createDataFrame([(path,) for path in expected], "path string")
    tiles_df = granules.cover(granules.with_coordinates(paths_df), FULL_GRID)
    bounds = F.min("x"), F.max("x"), F.min("y"), F.max("y")
    extents_df = tiles_df.groupBy("path").agg(*bounds, F.count("*"))
    assert {path: tuple(extent) for path, *extent in extents_df.collect()} == expected


def test_maps_positions_to_cells_and_tiles(spark):
    cell = cells.position_to_cell(FULL_GRID)
    columns = [*cell.values(), *cells.cell_to_tile(FULL_GRID, **cell).values()]
    positions = [(44.0, -1.0), (float("nan"), 0.0), (0.0, None), (0.0, 1e300)]
    actual = evaluate(spark, "lat double, lng double", positions, *columns)
    assert actual == [(214979, 55246, 254, 65, 603, 386), *[(None,) * 6] * 3]


def test_pads_or_truncates_content_to_granule_size(spark):
    grid = Grid(granule_side=3, image_side=2, base_zoom=0)
    contents = [
        bytes.fromhex("000100c8ffff80007fff"),
        b"",
        b"\0\7\7",
        b"\0\1" * 10,
        None,
    ]
    *rasters, null_result = evaluate(
        spark, "raw binary", contents, heights.normalize_granule_bytes("raw", grid)
    )
    assert null_result is None
    assert [np.frombuffer(packed, ">i2").tolist() for packed in rasters] == [
        [1, 200, -1, -32768, 32767, 0, 0, 0, 0],
        [0] * 9,
        [7] + [0] * 8,
        [1] * 9,
    ]


def test_elevation_band_upper_bounds_are_inclusive(spark):
    elevations = [-32768, 0, 1, 200, 201, 600, 601, 2000, 2001, 3500, 3501, 32767]
    actual = evaluate(spark, "elev int", elevations, heights.elevation_band("elev"))
    assert actual == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_flat_and_blended_colours(spark):
    band = heights.elevation_band("elev")
    columns = [
        heights.packed_colour(band),
        *heights.blended_colour("elev", band).values(),
    ]
    assert evaluate(spark, "elev int", [-32768, 100, 200, 400, 18000], *columns) == [
        (19455, 0, 75, 255),
        (45824, 0, 127, 127),
        (45824, 0, 179, 0),
        (7829308, 59, 149, 30),
        (15921906, 242, 242, 242),
    ]


def test_parses_only_canonical_tile_keys(spark):
    invalid_keys = [
        "08/1/1",
        "9/1/1",
        "8/1000/1",
        "8/1/99999999999",
        "8/1/1\n",
        "8/+1/1",
        "8/1",
        "../1/1",
    ]
    columns = keys.parse_tile_key("key", FULL_GRID).values()
    actual = evaluate(spark, "key string", ["8/999/0", *invalid_keys], *columns)
    assert actual == [(8, 999, 0), *[(None, None, None)] * len(invalid_keys)]


def test_parent_keys_and_quadrants(spark):
    columns = keys.tile_key(), keys.parent_key(), keys.quadrant()
    actual = evaluate(
        spark, "z int, x int, y int", [(8, 255, 65), (1, 2, 1), (0, 1, 0)], *columns
    )
    assert actual == [
        ("8/255/65", "7/127/32", 3),
        ("1/2/1", "0/1/0", 2),
        ("0/1/0", None, None),
    ]


def test_converts_timestamps_to_utc_dates(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    actual = evaluate(spark, "moment timestamp", timestamps, utc_day("moment"))
    assert actual == [date(2024, 3, 1), date(1969, 12, 31)]


def test_is_finite_handles_nan_infinity_and_null(spark):
    numbers = [-1e308, float("nan"), float("-inf"), None]
    assert evaluate(spark, "v double", numbers, is_finite("v")) == [
        True,
        False,
        False,
        None,
    ]
