"""Test that image loads are incremental and write only changed tiles. All images are synthetic."""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from hypsotile import cli
from hypsotile.grid import COARSE_GRID
from hypsotile.plans import maintenance, maps
from hypsotile.sources.tables import IMAGE_TILES
from hypsotile.sources.tile_store import TileStore
from tests.support import pngs, stores

# Each rendering is (render_id, x, y, day).
INITIAL_RENDERINGS = [(1, 10, 10, 5), (2, 11, 10, 5), (3, 40, 12, 5), (4, 700, 90, 5)]


def make_pixels(render_id: int) -> np.ndarray:
    return np.random.default_rng(render_id).integers(0, 256, (32, 32, 3), np.uint8)


def images(spark, renderings: list[tuple]) -> DataFrame:
    rows = [
        (
            render_id,
            8,
            x,
            y,
            datetime(2024, 3, day, tzinfo=UTC),
            make_pixels(render_id).tobytes(),
        )
        for render_id, x, y, day in renderings
    ]
    columns = ["render_id", "z", "x", "y", "rendered_at", "rgb"]
    return spark.createDataFrame(
        pa.table([*map(pa.array, zip(*rows))], columns), IMAGE_TILES.schema
    )


def assert_store_matches_renderings(store: TileStore, renderings: list[tuple]) -> None:
    expected = stores.build_pyramid(
        {(8, x, y): make_pixels(render_id) for render_id, x, y, _ in renderings}
    )
    actual = {
        (t.z, t.x, t.y): stores.md5(pngs.read(t.png)) for t in store.read().collect()
    }
    assert actual == {tile: stores.md5(image) for tile, image in expected.items()}


def get_changed_keys(store: TileStore, version: int) -> set[tuple]:
    return {
        (key.z, key.x, key.y) for key in store.changed_keys(since=version).collect()
    }


@pytest.fixture
def store(spark, tmp_path) -> TileStore:
    return maintenance.bulk_load(
        spark, images(spark, INITIAL_RENDERINGS), str(tmp_path / "store"), COARSE_GRID
    )


def test_repeated_upsert_writes_no_tiles_or_rejected_rows(spark, store):
    updates_df = images(
        spark, [*INITIAL_RENDERINGS, (5, 10, 10, 6), (6, 12, 10, 1), (7, -1, 0, 1)]
    )
    initial_version = store.version()
    rejected_table = maintenance.get_rejected_images_table(store)
    maintenance.upsert_images(updates_df, store)
    assert get_changed_keys(store, initial_version) == {(8, 10, 10), (8, 12, 10)}
    versions = {table: table.version() for table in (store, rejected_table)}
    maintenance.upsert_images(updates_df, store)
    assert all(
        table.changed_keys(since=version).isEmpty()
        for table, version in versions.items()
    )
    assert [row.render_id for row in rejected_table.read().collect()] == [7]


def test_upsert_overwrites_on_equal_timestamp_and_ignores_older_renderings(
    spark, store
):
    maintenance.upsert_images(images(spark, [(0, 10, 10, 5), (9, 11, 10, 4)]), store)
    assert sorted(tile.render_id for tile in store.read().collect()) == [0, 2, 3, 4]


def test_refresh_parents_rebuilds_only_ancestors_of_changed_tiles(spark, store):
    maps.refresh_parents(store)
    updates = [(5, 10, 10, 6), (6, 13, 9, 6)]
    maintenance.upsert_images(images(spark, updates), store)
    store.delete(store.tiles(z=8, x=(700, 700)))
    store.compact()
    version_before = store.version()
    maps.refresh_parents(store)
    assert_store_matches_renderings(store, INITIAL_RENDERINGS[:3] + updates)
    changed_coords = [(10, 10), (13, 9), (700, 90)]
    ancestor_keys = {
        (8 - dz, x >> dz, y >> dz) for x, y in changed_coords for dz in range(1, 9)
    }
    assert get_changed_keys(store, version_before) == ancestor_keys
    maps.refresh_parents(store)
    assert store.version() == version_before + 1


def test_refresh_parents_rejects_unfinished_build(spark, store, tmp_path):
    unfinished_store = TileStore(spark, str(tmp_path / "begun"), COARSE_GRID)
    maps.store_base(store.read(), unfinished_store)
    with pytest.raises(ValueError, match="unfinished"):
        maps.refresh_parents(unfinished_store)


def test_cli_upsert_backfills_missed_parent_refresh(spark, store, tmp_path):
    updates = [(5, 41, 12, 6)]
    path = str(tmp_path / "images")
    images(spark, updates).write.parquet(path)
    cli.main(
        [
            "upsert",
            path,
            store.path,
            "--parents",
            "--granule-side=121",
            "--image-side=32",
        ]
    )
    assert_store_matches_renderings(store, INITIAL_RENDERINGS + updates)
