"""Test batch job output, failure recovery and idempotency."""

import os
import shutil
from collections import Counter
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from hypsotile import cli
from hypsotile.grid import COARSE_GRID, Grid
from hypsotile.layers import HILLSHADE, TERRAIN
from hypsotile.plans import ingest, maintenance, maps, reports
from hypsotile.plans.squares import read_surface
from hypsotile.queries import deliveries, overlays
from hypsotile.queries.staging import stage_rebalance
from hypsotile.sources.staging import Staging
from hypsotile.sources.tables import IMAGE_TILES, STAGED_GRANULES, TILE_PUTS
from hypsotile.sources.tile_store import TileStore
from tests.support import stores
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import (
    TINY_GRID,
    create_granules_df,
    format_granule_name,
    split_into_squares,
)
from tests.support.sample_world import day_timestamp, generate_terrain

TILE_COLUMNS = ["layer", "z", "x", "y", "png"]
SQUARES = split_into_squares(generate_terrain(4, 39, 52, wavelength=20), 1, -2)
TINY_GRID_ARGS = ["--granule-side", "13", "--image-side", "4"]


def land(folder: Path, squares, seconds: int = 1000) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for lat, lng, heights in squares:
        file = folder / format_granule_name(lat, lng)
        file.write_bytes(heights.astype(">i2").tobytes())
        os.utime(file, (seconds, seconds))


def run_command(
    folder: Path, command: str, *names: str, more: Sequence[str] = ()
) -> None:
    cli.main([command, *(str(folder / name) for name in names), *more, *TINY_GRID_ARGS])


def assert_store_matches_squares(store: TileStore, squares, layers=(TERRAIN,)) -> None:
    expected_df = maps.render_map(
        create_granules_df(store.spark, squares), TINY_GRID, layers
    )
    assert_rows(
        store.read().select(*TILE_COLUMNS),
        collect_rows(expected_df.select(*TILE_COLUMNS)),
    )


def read_last_written_rows(table, *columns):
    return table.read().filter(f"version = {table.version()}").select(*columns)


@pytest.fixture
def store(spark, tmp_path) -> TileStore:
    return TileStore(spark, str(tmp_path / "store"), TINY_GRID)


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    return Staging(spark, str(tmp_path / "staging"), TINY_GRID)


@pytest.fixture
def logged_store(spark, sample_dir, tmp_path) -> TileStore:
    store = TileStore(spark, str(tmp_path / "store"), COARSE_GRID)
    maintenance.compact_log(TILE_PUTS.read(spark, sample_dir), store)
    return store


@pytest.mark.parametrize(
    ("strict", "status"), [(False, "staged"), (True, "wrong_size")]
)
def test_ingest_stages_granules_and_quarantines_invalid_files(
    spark, tmp_path, strict, status
):
    land(tmp_path / "in/lot 1", SQUARES[:1])
    (tmp_path / "in/N05E005.hgt").touch()
    (tmp_path / "in/.notes").touch()
    staging_table = ingest.ingest(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), TINY_GRID, strict=strict
    )
    assert_rows(
        reports.describe_staging(staging_table).select("path", "status"),
        [
            ("lot 1/N01W002.hgt", "staged"),
            ("N05E005.hgt", status),
            (".notes", "bad_name"),
        ],
    )


def test_incremental_ingest_stages_only_new_and_modified_files(tmp_path, staging):
    land(tmp_path / "in", SQUARES[:3])
    ingest.ingest_changes(str(tmp_path / "in"), staging)
    land(tmp_path / "in", SQUARES[2:4], seconds=2000)
    ingest.ingest_changes(str(tmp_path / "in"), staging)
    assert_rows(
        read_last_written_rows(staging, "lat", "lng"),
        [square[:2] for square in SQUARES[2:4]],
    )
    rows_before = collect_rows(staging.read())
    ingest.ingest_changes(str(tmp_path / "in"), staging)
    assert len(rows_before) == 4
    assert_rows(staging.read(), rows_before)


def test_build_reports_read_and_skipped_granules(spark, sample_dir, tmp_path):
    report = maps.build_map(
        spark, STAGED_GRANULES.path(sample_dir), str(tmp_path), COARSE_GRID
    )
    assert report.granules_read == 8
    assert_rows(report.skipped, [("1.hgt",)])


@pytest.mark.parametrize("zooms_per_commit", [1, 4])
def test_interrupted_build_resumes_without_reading_source(
    spark, store, tmp_path, zooms_per_commit
):
    granules_df = create_granules_df(spark, SQUARES)
    maps.build_by_zoom(
        granules_df, store, min_zoom=6, zooms_per_commit=zooms_per_commit
    )
    committed_rows = collect_rows(store.read())
    # Simulate orphaned files from a job that failed before committing its zoom level.
    uncommitted_df = store.read().filter("z = 6").limit(1).drop("z", "version")
    uncommitted_df.write.parquet(f"{store.location()}/write={store.version() + 1}/z=5")

    unreadable_df = granules_df.filter(
        "raise_error('the heights must not be read') is null"
    )
    maps.build_by_zoom(unreadable_df, store, zooms_per_commit=zooms_per_commit)
    assert_store_matches_squares(store, SQUARES)
    assert_rows(store.read().filter("z >= 6"), committed_rows)

    files_before = set(tmp_path.rglob("*"))
    maps.build_by_zoom(unreadable_df, store)
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    "grid", [Grid(13, 4, 0), Grid(13, 6, 5), Grid(13, 8, 10)], ids=str
)
def test_full_and_incremental_builds_match_on_custom_grids(spark, tmp_path, grid):
    granules_df = create_granules_df(spark, SQUARES, grid)
    full_store, incremental_store = (
        TileStore(spark, str(tmp_path / name), grid) for name in ("built", "grown")
    )
    maps.build_by_zoom(granules_df, full_store)
    staging = Staging(spark, str(tmp_path / "staging"), grid)
    maps.add_delivery(granules_df.filter("lng < 0"), staging, incremental_store)
    maps.add_delivery(granules_df, staging, incremental_store)
    expected = collect_rows(full_store.read().select(*TILE_COLUMNS))
    assert {z for _, z, *_ in expected} == set(range(grid.base_zoom + 1))
    assert_rows(incremental_store.read().select(*TILE_COLUMNS), expected)


def test_build_does_not_overwrite_populated_store(spark, store):
    maps.upsert_map(create_granules_df(spark, SQUARES[:1]), store)
    with pytest.raises(ValueError, match="holds other tiles"):
        maps.build_by_zoom(create_granules_df(spark, SQUARES), store)


def test_failed_zoom_level_preserves_committed_higher_zooms(spark, store, monkeypatch):
    original_ancestors = maps.ancestors

    def fail_at_zoom_5(children, grid, layers, zoom, last):
        if last <= 5:
            raise RuntimeError("made-up crash")
        return original_ancestors(children, grid, layers, zoom, last)

    monkeypatch.setattr(maps, "ancestors", fail_at_zoom_5)
    with pytest.raises(RuntimeError, match="made-up crash"):
        maps.build_by_zoom(create_granules_df(spark, SQUARES), store)
    assert_rows(store.read().select("z").distinct(), [(6,), (7,), (8,)])


def test_update_rejects_store_built_from_another_source(spark, staging, store):
    maps.upsert_map(create_granules_df(spark, SQUARES), store)
    with pytest.raises(ValueError, match="holds other tiles"):
        maps.add_delivery(create_granules_df(spark, SQUARES[:1]), staging, store)
    assert not staging.version()
    assert_store_matches_squares(store, SQUARES)


def test_rejects_different_staging_table_and_missing_layers(tmp_path, staging):
    run = partial(run_command, tmp_path)
    layer_args = ["--layers", "hillshade", "terrain"]
    land(tmp_path / "in", SQUARES[:1])
    run("files-to-map", "in", "staging", "store", more=layer_args)
    land(tmp_path / "in", SQUARES[1:2])
    with pytest.raises(ValueError, match="holds other tiles"):
        run("files-to-map", "in", "other staging", "store", more=layer_args)
    with pytest.raises(ValueError, match="'hillshade', 'terrain'"):
        run("update", "in", "staging", "store")
    assert staging.read().count() == 1


def test_render_includes_newly_staged_granules(spark, tmp_path, staging, store):
    for batch_id, squares in enumerate((SQUARES[:1], SQUARES[1:3])):
        staging.append(create_granules_df(spark, squares, folder=f"lot {batch_id}"))
        run_command(tmp_path, "render", "staging", "store")
    assert_store_matches_squares(store, SQUARES[:3])


def test_render_fails_after_append_to_plain_parquet_source(spark, tmp_path):
    def stage_and_render(name: str) -> None:
        granule_df = spark.sql(
            f"select '{name}' as path, now() as staged_at, array(5S) as elev"
        )
        granule_df.write.parquet(str(tmp_path / "plain"), mode="append")
        run_command(
            tmp_path, "render", "plain", "store", more=["--zooms-per-commit", "8"]
        )

    stage_and_render("N01E001.hgt")
    with pytest.raises(ValueError, match="holds other tiles"):
        stage_and_render("N02E002.hgt")


def test_square_with_many_copies_uses_merged_raster_until_withdrawal(
    spark, staging, store
):
    copies = [(0, 0, np.full((13, 13), height)) for height in (700, *range(100))]
    updates = [(0, 0, np.eye(13, dtype=int) * 3000), (0, 1, np.full((13, 13), 5))]
    maps.add_delivery(create_granules_df(spark, copies), staging, store)
    maps.add_delivery(create_granules_df(spark, updates, folder="new"), staging, store)
    assert (
        read_surface(staging, [(0, 0)]).count() == 2 and staging.merged.version() == 1
    )
    assert_store_matches_squares(store, copies + updates)
    maps.withdraw(staging.read().filter("path like 'lot-0/%'"), staging, store)
    assert_store_matches_squares(store, copies[1:] + updates)


def test_create_store_clears_tiles_and_quarantine(spark, tmp_path, logged_store):
    assert not maintenance.get_rejected_puts_table(logged_store).read().isEmpty()
    new_store = maintenance.create_store(spark, str(tmp_path / "store"), COARSE_GRID)
    assert (
        new_store.read().isEmpty()
        and maintenance.get_rejected_puts_table(new_store).read().isEmpty()
    )


def test_bulk_load_exposes_only_new_tiles_to_parquet_readers(
    spark, sample_dir, logged_store
):
    images_df = IMAGE_TILES.read(spark, sample_dir)
    loaded_store = maintenance.bulk_load(
        spark, images_df, logged_store.path, COARSE_GRID
    )
    expected = [
        (stores.format_tile_key(tile),) for tile in stores.get_latest_images(sample_dir)
    ]
    assert_rows(
        spark.read.parquet(loaded_store.location()).select("tile_key"), expected
    )
    assert_rows(pq.read_table(loaded_store.location(), columns=["tile_key"]), expected)


def test_batch_updates_compact_staging_and_store(spark, staging, store, monkeypatch):
    monkeypatch.setattr("hypsotile.sources.versioned.MIN_WRITES_TO_COMPACT", 1)
    maps.add_delivery(create_granules_df(spark, SQUARES[:2]), staging, store)
    maps.add_delivery(
        create_granules_df(spark, SQUARES[2:3], folder="new"), staging, store
    )
    maps.withdraw(staging.read().filter("path like 'lot-0/%'"), staging, store)
    assert staging.superseded_folders() and store.superseded_folders()
    assert_store_matches_squares(store, SQUARES[1:3])


def test_deliveries_and_withdrawals_match_full_build_for_all_layers(
    spark, staging, store
):
    layers = (TERRAIN, HILLSHADE)
    delivery = [(0, 0, np.full((13, 13), 700)), (40, 40, np.full((13, 13), 5))]
    maps.add_delivery(create_granules_df(spark, SQUARES), staging, store, layers)
    maps.add_delivery(
        create_granules_df(spark, delivery, folder="new"), staging, store, layers
    )
    assert_store_matches_squares(store, SQUARES + delivery, layers)
    assert (
        min(
            x
            for (x,) in collect_rows(read_last_written_rows(store, "x").filter("z = 8"))
        )
        == 259
    )

    rows_before = collect_rows(store.read())
    maps.add_delivery(
        create_granules_df(spark, delivery, folder="new"), staging, store, layers
    )
    assert_rows(store.read(), rows_before)

    maps.withdraw(
        staging.read().filter("path like 'new%' or lng = -2"), staging, store, layers
    )
    assert_store_matches_squares(
        store, [square for square in SQUARES if square[1] != -2], layers
    )
    maps.withdraw(staging.read(), staging, store, layers)
    assert store.read().isEmpty()


def test_refresh_applies_pending_staging_changes(spark, staging, store):
    maps.add_delivery(create_granules_df(spark, SQUARES[:4]), staging, store)
    staging.append(create_granules_df(spark, SQUARES[4:], folder="new"))
    staging.delete(staging.read().filter("path like 'lot-0/%'"))
    staging.compact()
    maps.refresh_map(staging, store)
    assert_store_matches_squares(store, SQUARES[1:])


def test_compaction_quarantines_each_put_with_invalid_key_once(
    sample_dir, logged_store
):
    invalid_put_ids = [
        (put["put_id"],) for put in stores.log(sample_dir) if not put["address"]
    ]
    assert_rows(
        maintenance.get_rejected_puts_table(logged_store).read().select("put_id"),
        invalid_put_ids,
    )


def test_upsert_images_is_idempotent(spark, sample_dir, logged_store):
    images_df = IMAGE_TILES.read(spark, sample_dir)
    maintenance.upsert_images(images_df, logged_store)
    first_run_rows = collect_rows(logged_store.read())
    grid_args = ["--granule-side", "121", "--image-side", "32"]
    cli.main(["upsert", IMAGE_TILES.path(sample_dir), logged_store.path, *grid_args])
    assert_rows(logged_store.read(), first_run_rows)
    fault_counts_df = (
        maintenance.get_rejected_images_table(logged_store)
        .read()
        .groupBy("fault")
        .count()
    )
    assert_rows(fault_counts_df, [("bad_address", 3), ("bad_size", 2)])


def test_repeated_rollback_writes_no_tiles(spark, sample_dir, logged_store):
    puts_df = TILE_PUTS.read(spark, sample_dir)
    maintenance.roll_back(puts_df, logged_store, day_timestamp(15))
    version = logged_store.version()
    maintenance.roll_back(puts_df, logged_store, day_timestamp(15))
    assert logged_store.changed_keys(since=version).isEmpty()


def test_repair_preserves_correct_tile_bytes_and_is_idempotent(
    sample_dir, logged_store
):
    maintenance.repair_pyramid(logged_store)
    expected_png = stores.get_latest_puts(sample_dir)[7, 499, 499]["png"]
    assert_rows(logged_store.tiles(z=7, x=(499, 499)).select("png"), [(expected_png,)])
    version = logged_store.version()
    maintenance.repair_pyramid(logged_store)
    assert logged_store.changed_keys(since=version).isEmpty()


def test_validation_writes_each_file_to_exactly_one_table(spark, sample_dir, tmp_path):
    verdicts = collect_rows(
        deliveries.validate_height_files(spark, sample_dir, str(tmp_path))
    )
    content_by_path = dict(
        collect_rows(pq.read_table(f"{sample_dir}/height_files.parquet").select([0, 4]))
    )
    for outcome in ("accepted", "quarantined"):
        table = pq.read_table(tmp_path / f"files/outcome={outcome}")
        expected = [
            (path, verdict, content_by_path[path])
            for path, _, verdict in verdicts
            if (verdict == "ok") == (outcome == "accepted")
        ]
        assert_rows(table.select(["path", "verdict", "content"]), expected)


def test_rebalance_preserves_rows_and_writes_each_path_to_one_file(
    spark, data_dir, tmp_path
):
    report_df = stage_rebalance(spark, data_dir, str(tmp_path))
    staged_rows = collect_rows(pq.read_table(STAGED_GRANULES.path(data_dir)))
    written_rows = collect_rows(pq.read_table(tmp_path / "staging"))
    assert Counter(map(repr, written_rows)) == Counter(map(repr, staged_rows))

    paths_per_file = [
        set(pq.read_table(file)["path"].to_pylist())
        for file in tmp_path.rglob("*.parquet")
    ]
    paths = {path for path, _, _ in staged_rows}
    assert (
        sum(map(len, paths_per_file)) == len(paths)
        and max(map(len, paths_per_file)) <= 10 + 3 * len(paths) / 434
    )
    arrays_by_path = {
        path: [elev for row_path, _, elev in staged_rows if row_path == path]
        for path in paths
    }
    expected = [
        (
            path,
            len(arrays),
            sum(map(len, arrays)),
            sum(v or 0 for elev in arrays for v in elev),
        )
        for path, arrays in arrays_by_path.items()
    ]
    assert_rows(report_df.drop("file_no"), expected)


def test_packs_contain_each_served_png_once_per_area(spark, sample_dir, tmp_path):
    manifest = collect_rows(overlays.area_tile_packs(spark, sample_dir, str(tmp_path)))
    latest_puts = stores.get_latest_puts(sample_dir)
    served_tiles = {(area, key) for area, _, key, _ in manifest if key}
    expected = [
        (area, key, latest_puts[stores.parse_tile_key(key)]["png"])
        for area, key in served_tiles
    ]
    packs = pq.read_table(
        tmp_path / "packs/tiles", columns=["area_id", "tile_key", "png"]
    )
    assert_rows(packs, expected)


def test_cli_runs_end_to_end_from_ingest_to_export(spark, tmp_path, store):
    run = partial(run_command, tmp_path)
    land(tmp_path / "in", SQUARES[:5])
    run("ingest", "in", "staging")
    run("render", "staging", "store")
    assert_store_matches_squares(store, SQUARES[:5])

    land(tmp_path / "in", SQUARES[5:])
    run("update", "in", "staging", "store")
    assert 0 < read_last_written_rows(store, "z").count() < store.read().count()
    (tmp_path / "faulty.txt").write_text(format_granule_name(*SQUARES[0][:2]))
    run("withdraw", "faulty.txt", "staging", "store")
    run("repair", "store")
    run("compact", "store")
    assert_store_matches_squares(store, SQUARES[1:])

    run("export", "store", "web")
    assert len(list(tmp_path.glob("web/terrain/*/*/*.png"))) == store.read().count()
    run("create-store", "store")
    assert store.read().isEmpty()


def test_cli_streams_files_regardless_of_age(tmp_path, staging, store):
    def run_streams() -> None:
        run_command(tmp_path, "follow-files", "in 1", "staging", "staging progress")
        run_command(tmp_path, "follow-map", "in 1", "squares", "store", "map progress")

    land(tmp_path / "in 1/lot 1", SQUARES[:2], seconds=1_700_000_000)
    run_streams()
    land(tmp_path / "in 1", SQUARES[2:3], seconds=1000)
    run_streams()
    assert_store_matches_squares(store, SQUARES[:3])
    expected_paths = [("lot 1/N01W002.hgt",), ("lot 1/N01W001.hgt",), ("N01E000.hgt",)]
    assert_rows(staging.read().select("path"), expected_paths)


def test_stream_and_batch_stage_the_same_hidden_and_empty_files(
    spark, tmp_path, staging
):
    (tmp_path / "in/_old").mkdir(parents=True)
    for names in (
        ["N11E010.hgt", "_N12E010.hgt", ".notes"],
        ["_old/N13E010.hgt", ".N14E010.hgt"],
    ):
        for size, name in enumerate(names):
            (tmp_path / "in" / name).write_bytes(bytes(size))
        run_command(tmp_path, "follow-files", "in", "staging", "progress")
    batch_staging = ingest.ingest(
        spark, str(tmp_path / "in"), str(tmp_path / "batch"), TINY_GRID
    )
    assert batch_staging.read().count() == 4
    for stream_table, batch_table in (
        (staging, batch_staging),
        (staging.quarantine, batch_staging.quarantine),
    ):
        assert_rows(
            stream_table.read().drop("version"),
            collect_rows(batch_table.read().drop("version")),
        )


def test_cli_rerenders_store_and_exports_bundles(tmp_path, store):
    land(tmp_path / "in", SQUARES[:2])
    run_command(tmp_path, "files-to-map", "in", "staging", "store")
    run_command(tmp_path, "rerender", "staging", "store")
    assert_store_matches_squares(store, SQUARES[:2])
    run_command(tmp_path, "export", "store", "web", more=["--bundles"])
    assert len(pq.read_table(tmp_path / "web/terrain-index")) == store.read().count()


def test_cli_replicates_and_rolls_back_put_log(sample_dir, tmp_path, store):
    (tmp_path / "log").mkdir()
    shutil.copy(TILE_PUTS.path(sample_dir), tmp_path / "log")
    run_command(tmp_path, "follow-puts", "log", "store", "progress")
    run_command(tmp_path, "roll-back", "log", "store", more=["2024-03-15"])
    puts_before_cutoff = (
        put
        for put in stores.log(sample_dir)
        if put["address"] and put["put_at"] < day_timestamp(15)
    )
    expected = {put["tile_key"]: put["put_id"] for put in puts_before_cutoff}
    assert_rows(store.read().select("tile_key", "put_id"), expected.items())


def test_cli_runs_query_by_name(spark, sample_dir, tmp_path):
    cli.main(["query", "tile_mosaic", sample_dir, str(tmp_path)])
    result, tiles = (
        pq.read_table(tmp_path / name) for name in ("result", "height_tiles")
    )
    assert len(result) == len(tiles) > 0
