"""Test that streaming jobs match their batch equivalents after restarts and micro-batch replays."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hypsotile.grid import COARSE_GRID as GRID
from hypsotile.operators import granules, puts
from hypsotile.operators.pyramid import render_map
from hypsotile.plans.maintenance import get_rejected_puts_table
from hypsotile.queries.workspace import Workspace, read_file_granules, read_logged_tiles
from hypsotile.sources.landing import read_folder_stream, poll_folder
from hypsotile.sources.staging import GRANULES_PER_ROW_GROUP, Staging
from hypsotile.sources.tables import HEIGHT_FILES, SURVEY_POINTS, TILE_PUTS, InputTable
from hypsotile.streaming import deliveries, positions, replica
from hypsotile.streaming.runner import Runner
from tests.support import sample_world
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import (
    TINY_GRID,
    make_file_rows,
    create_granules_df,
    split_into_squares,
)
from tests.support.sample_world import day_timestamp, make_file_row, generate_terrain


@dataclass(frozen=True)
class CrashingRunner(Runner):
    """Force a replay by failing after the second batch is written but before Spark commits it."""

    def start(self, stream_df, process_batch, output_mode="append"):
        def process_and_crash(batch):
            process_batch(batch)
            if batch.number == 1:
                raise RuntimeError("made-up crash")

        return super().start(stream_df, process_and_crash, output_mode)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def stream(spark, tmp_path) -> Callable:
    """Return a helper that streams a table through a job in three batches, with one crash."""

    def run(
        table: InputTable, data_dir: str, start_query: Callable, *args: object
    ) -> None:
        rows = pq.read_table(table.path(data_dir))
        input_dir = tmp_path / "feed"
        input_dir.mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                input_dir / f"{part}.parquet",
            )
        source_df = table.read_stream(spark, str(input_dir), 1)
        checkpoint = str(tmp_path / "progress")
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(source_df, *args, CrashingRunner(checkpoint)).awaitTermination()
        start_query(source_df, *args, Runner(checkpoint)).awaitTermination()

    return run


def assert_table_equals(table, expected_df) -> None:
    assert_rows(table.read().select(*expected_df.columns), collect_rows(expected_df))


def write_input_tables(tmp_path: Path, **tables: list[tuple]) -> str:
    return sample_world.write(tmp_path / "tables", tables)


def corrupt_distant_row_groups(staging: Staging, lat: int) -> int:
    """Corrupt row groups with no square near `lat` and return the number of rows left intact."""
    intact_rows = 0
    for file in Path(staging.path).rglob("*.parquet"):
        content, footer = bytearray(file.read_bytes()), pq.read_metadata(file)
        for group in map(footer.row_group, range(footer.num_row_groups)):
            lats, rasters = (
                group.column(footer.schema.names.index(n)) for n in ("lat", "heights")
            )
            if lats.statistics.min - 1 <= lat <= lats.statistics.max + 1:
                intact_rows += group.num_rows
            else:
                content[rasters.data_page_offset : rasters.data_page_offset + 32] = (
                    bytes(32)
                )
        file.write_bytes(content)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        staging.read().collect()
    return intact_rows


def run_stream_once(
    workspace: Workspace, table: InputTable, rows: list[tuple], start_query: Callable
) -> None:
    input_dir = Path(workspace.path(table.name))
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        sample_world.make_table(table.name, rows), input_dir / f"{len(rows)}.parquet"
    )
    source_df = table.read_stream(workspace.store().spark, str(input_dir), 1)
    start_query(source_df, Runner(f"{input_dir}-progress")).awaitTermination()


@pytest.mark.parametrize("degrees", [20, 60])
def test_rasters_read_per_batch_do_not_grow_with_table_size(spark, workspace, degrees):
    staging = workspace.staging(grid=TINY_GRID)
    store = workspace.store(grid=TINY_GRID)
    stretches = positions.StretchTable(spark, workspace.path("stretches"))

    def start_map_refresh(files_df, runner):
        return deliveries.keep_map_current(files_df, staging, store, runner)

    def start_sessionization(points_df, runner):
        return positions.track_stretches(
            points_df, staging.read(), TINY_GRID, stretches, runner
        )

    land = split_into_squares(generate_terrain(2, 13 * degrees, 13 * 16), 5, 0)
    new_heights = np.full((13, 13), 8000)
    run_stream_once(workspace, HEIGHT_FILES, make_file_rows(land), start_map_refresh)
    assert (
        corrupt_distant_row_groups(staging, lat=1)
        <= 3 * 16 + 2 * GRANULES_PER_ROW_GROUP
    )
    run_stream_once(
        workspace,
        HEIGHT_FILES,
        make_file_rows([(1, 7, new_heights)]),
        start_map_refresh,
    )
    assert_table_equals(
        store,
        render_map(create_granules_df(spark, [*land, (1, 7, new_heights)]), TINY_GRID),
    )
    run_stream_once(
        workspace,
        SURVEY_POINTS,
        [(1, 1, day_timestamp(1), 0.5, 7.5, None, None)],
        start_sessionization,
    )
    assert_rows(stretches.of_tracks().select("max_elev"), [(8000,)])


def test_each_file_is_staged_or_quarantined_exactly_once(
    spark, sample_dir, workspace, stream
):
    staging = workspace.staging()
    stream(HEIGHT_FILES, sample_dir, deliveries.stage_files, staging)
    assert_table_equals(staging, read_file_granules(spark, sample_dir))
    assert_table_equals(
        staging.quarantine,
        granules.get_rejected_files(HEIGHT_FILES.read(spark, sample_dir)),
    )


def test_running_stream_discovers_new_files(spark, tmp_path):
    def raise_with_path(batch) -> None:
        raise RuntimeError(f"made-up stop after {batch.rows.first().path}")

    (tmp_path / "in").mkdir()
    source_args = spark, str(tmp_path / "in"), str(tmp_path / "ledger"), 10
    query = Runner(str(tmp_path / "progress"), "1 second").start(
        read_folder_stream(*source_args), raise_with_path
    )
    (tmp_path / "in/_late").touch()
    with pytest.raises(StreamingQueryException, match="after _late"):
        poll_folder(*source_args, query, "1 second")


def test_incremental_map_refresh_matches_full_build(
    spark, sample_dir, workspace, stream
):
    tables = workspace.staging(), workspace.store()
    stream(HEIGHT_FILES, sample_dir, deliveries.keep_map_current, *tables)
    assert_table_equals(
        workspace.store(), render_map(read_file_granules(spark, sample_dir), GRID)
    )


def test_replica_keeps_latest_put_per_key(spark, sample_dir, workspace, stream):
    replica_store = workspace.store()
    stream(TILE_PUTS, sample_dir, replica.replicate, replica_store)
    assert_table_equals(replica_store, read_logged_tiles(spark, sample_dir))
    assert_table_equals(
        get_rejected_puts_table(replica_store),
        puts.filter_invalid_puts(TILE_PUTS.read(spark, sample_dir), GRID),
    )


def test_late_files_are_counted_by_event_date(spark, tmp_path, workspace, stream):
    files = [
        make_file_row("a/N01E001.hgt", 30.99, bytes(29282)),
        make_file_row("b/n01e001.hgt", 30, bytes(10)),
        make_file_row("c/N01E002.hgt", 30.5, None),
        make_file_row("notes", 1, bytes(7)),
        make_file_row("d/N01E001.hgt", 1.5, b""),
        make_file_row("e/N02E001.hgt", 2, None),
    ]
    counts = deliveries.daily_counts_table(spark, workspace.path("counts"))
    data_dir = write_input_tables(tmp_path, height_files=files)
    stream(HEIGHT_FILES, data_dir, deliveries.count_daily, GRID, counts)
    expected = {30: (3, 1, 1, 1, 29292), 1: (2, 1, 1, 1, 7), 2: (1, 1, 0, 0, 0)}
    assert_rows(
        counts.read().drop("version"),
        [(day_timestamp(n).date(), *c) for n, c in expected.items()],
    )


def test_tile_ready_time_is_latest_first_arrival_of_its_squares(
    spark, tmp_path, workspace, stream
):
    arrivals = {"a/N90W180.hgt": 9, "b/N90W180.hgt": 2, "N90W179.hgt": 5, "notes": 1}
    files = [make_file_row(path, day, b"") for path, day in arrivals.items()]
    seen_squares = deliveries.seen_squares_table(spark, workspace.path("seen"))
    data_dir = write_input_tables(
        tmp_path, height_files=[*files, make_file_row("N89W180.hgt", 1, None)]
    )
    stream(HEIGHT_FILES, data_dir, deliveries.track_squares, GRID, seen_squares)
    north_tiles = [
        (0, 0, 1, 1, day_timestamp(2)),
        (1, 0, 2, 2, day_timestamp(5)),
        (2, 0, 2, 1, None),
    ]
    south_tiles = [(0, 1, 2, 1, None), (1, 1, 4, 2, None), (2, 1, 4, 1, None)]
    assert_rows(
        deliveries.compute_tile_readiness(seen_squares.read(), GRID),
        north_tiles + south_tiles,
    )


def test_late_points_merge_sessions_and_duplicates_are_dropped(
    spark, tmp_path, workspace, stream
):
    def to_timestamp(minute: int):
        return day_timestamp(1 + minute / 1440)

    def make_point(
        point_id: int, track_id: int, minute: int, lat: float | None = 0.5
    ) -> tuple:
        return point_id, track_id, to_timestamp(minute), lat, 0.5, None, None

    # Whichever batch arrives last closes a session gap that the other two leave in track 1.
    session_points = [make_point(i, 1, 30 * i) for i in range(7)]
    unmapped_points = [make_point(8, 1, 195, None), make_point(9, 1, 196, 50.0)]
    other_points = [make_point(7, 1, 211, 0.9), make_point(10, 2, 5), *unmapped_points]
    files = [make_file_row("N01E000.hgt", 1, b"\0\11" * 121 * 30)]
    data_dir = write_input_tables(
        tmp_path,
        height_files=files,
        survey_points=session_points + other_points + session_points,
    )
    stretches = positions.StretchTable(spark, workspace.path("stretches"))
    granules_df = read_file_granules(spark, data_dir)
    stream(
        SURVEY_POINTS, data_dir, positions.track_stretches, granules_df, GRID, stretches
    )
    assert list(
        (tmp_path / "progress/state").rglob("*.sst")
    ), "the ids belong in RocksDB"
    expected = [(1, 0, 180, 7, 0), (1, 211, 211, 1, 9), (2, 5, 5, 1, 0)]
    assert_rows(
        stretches.of_tracks(),
        [
            (track_id, to_timestamp(start), to_timestamp(end), n, h, h)
            for track_id, start, end, n, h in expected
        ],
    )
