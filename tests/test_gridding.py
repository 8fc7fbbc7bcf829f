"""Test gridding at square boundaries and coordinate limits, using synthetic measurements."""

import numpy as np

from hypsotile.grid import COARSE_GRID as GRID
from hypsotile.grid import VOID
from hypsotile.plans.ingest import ingest
from hypsotile.queries.staging import points_to_height_files
from hypsotile.queries.staging_sql import POINTS_TO_HEIGHT_FILES
from hypsotile.rasters.heights import unpack
from tests.support import sample_world
from tests.support.compare import assert_matches_sql

# Each elevation rounds to a distinct value and is placed in a separate square.
EXPECTED_ROUNDING = {
    0.49999999999999994: 0,
    2.5: 3,
    -2.5: -2,
    -500.0: -500,
    8999.5: 9000,
}
SAMPLE_POINTS = [
    *((10.5, lng + 0.5, elev) for lng, elev in enumerate(EXPECTED_ROUNDING)),
    *((lat, lng, 7.0) for lat in (-90.0, 90.0) for lng in (-180.0, 180.0)),
    *((20.5, 20.5, elev) for elev in (None, float("nan"), 9000.0, -500.01)),
    *[
        (0.0, 0.0, -3.0),
        (0.0, 0.0, -4.0),
        (0.01, -0.01, 40.0),
        (None, 1.0, 5.0),
        (91.0, 1.0, 5.0),
    ],
    # Three cells from one edge and four from the other: the diagonal square is just out of range.
    (30 - 2.5 / 121, 30 + 3.5 / 121, 12.0),
]


def test_height_files_match_sql_and_can_be_ingested(spark, tmp_path):
    points = [
        (i, 1, sample_world.day_timestamp(1), *point, None)
        for i, point in enumerate(SAMPLE_POINTS)
    ]
    data_dir = sample_world.write(
        tmp_path / "tables", {"survey_points": points + points[::2]}
    )
    manifest_df = points_to_height_files(spark, data_dir, str(tmp_path))
    assert_matches_sql(manifest_df, POINTS_TO_HEIGHT_FILES, data_dir)

    ingest_dirs = str(tmp_path / "height_files"), str(tmp_path / "ingested")
    staged_rows = ingest(spark, *ingest_dirs, GRID, strict=True).read().collect()
    heights_by_square = {
        (row.lat, row.lng): np.unique(unpack(row.heights, 1)).tolist()
        for row in staged_rows
    }
    assert [heights_by_square[11, lng] for lng in range(5)] == [
        [VOID, value] for value in EXPECTED_ROUNDING.values()
    ]
    assert {square for square in heights_by_square if 20 <= square[0] < 40} == {
        (30, 30),
        (31, 30),
        (30, 29),
    }


def test_empty_input_produces_no_files(spark, empty_dir):
    assert points_to_height_files(spark, empty_dir).isEmpty()
