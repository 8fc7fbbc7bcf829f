"""Jobs that load, merge, roll back and repair a tile store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS
from hypsotile.grid import FULL_GRID, Grid
from hypsotile.layers import TERRAIN, Layer
from hypsotile.operators import puts as put_ops
from hypsotile.operators.pyramid import ancestors
from hypsotile.operators.tiles import with_checksum
from hypsotile.session import run_concurrently
from hypsotile.sources.tables import IMAGE_TILES, TILE_PUTS
from hypsotile.sources.tile_store import TileStore
from hypsotile.sources.versioned import VersionedTable


def create_store(spark: SparkSession, path: str, grid: Grid = FULL_GRID) -> TileStore:
    """Create an empty store at a path, replacing any existing store and its quarantine tables."""
    store = TileStore(spark, path, grid)
    for table in (
        get_rejected_puts_table(store),
        get_rejected_images_table(store),
        get_skipped_paths_table(store),
    ):
        if table.version():
            table.create()
    store.create()
    return store


def bulk_load(
    spark: SparkSession, images: DataFrame, path: str, grid: Grid
) -> TileStore:
    """Recreate a store and load the latest rendered image of each tile into it."""
    store = create_store(spark, path, grid)
    store.append(put_ops.images_as_tiles(images, grid))
    return store


def restore_from_log(puts: DataFrame, store: TileStore) -> None:
    """Overwrite a store with the latest put for each valid key in a write log."""
    store.create(put_ops.get_latest_puts(puts, store.grid))


def compact_log(puts: DataFrame, store: TileStore) -> None:
    """Like `restore_from_log`, but range-partition the files and quarantine invalid puts."""
    latest_puts = put_ops.get_latest_puts(puts, store.grid).repartitionByRange(*ADDRESS)
    run_concurrently(
        store.spark,
        lambda: store.create(latest_puts),
        lambda: get_rejected_puts_table(store).create(
            put_ops.filter_invalid_puts(puts, store.grid)
        ),
    )


def get_rejected_puts_table(store: TileStore) -> VersionedTable:
    """Return a store's quarantine table for puts with an invalid key."""
    return store.side_table("rejected_puts", TILE_PUTS.schema, ["put_id"])


def get_rejected_images_table(store: TileStore) -> VersionedTable:
    """Return a store's quarantine table for images with an invalid address or size."""
    return store.side_table(
        "rejected_images", f"{IMAGE_TILES.schema}, fault string", ["render_id"]
    )


def get_skipped_paths_table(store: TileStore) -> VersionedTable:
    """Return the table of staged paths that a store's build skipped because of invalid names."""
    return store.side_table("skipped", "path string", ["path"])


def upsert_images(images: DataFrame, store: TileStore) -> None:
    """Upsert the latest rendered image of each tile into a store, and quarantine invalid rows.

    An image replaces a stored tile unless the tile is newer. The images are shuffled once, and only
    inserts and updates are encoded and written, so a rerun writes no rows. Only the keys,
    timestamps and render ids of one zoom are read from the store. Parents are updated separately
    by `plans.maps.refresh_parents`.
    """
    grid = store.grid
    quarantine = get_rejected_images_table(store)
    updates = put_ops.images_as_tiles(images, grid, held=store.tiles(z=grid.base_zoom))
    invalid = images.withColumn("fault", put_ops.image_rejection_reason(grid)).filter(
        "fault is not null"
    )
    new_rejects = invalid.dropDuplicates(quarantine.key).join(
        quarantine.read(), quarantine.key, "left_anti"
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert(updates),
        lambda: quarantine.upsert(new_rejects),
    )


def roll_back(puts: DataFrame, store: TileStore, cutoff: datetime) -> None:
    """Undo all puts made at or after ``cutoff``, restoring each key from the log or deleting it."""
    affected_keys = (
        store.tiles().filter(F.col("put_at") >= cutoff).select("tile_key", *ADDRESS)
    )
    restored = put_ops.get_latest_puts(
        puts.filter(F.col("put_at") < cutoff), store.grid
    )
    changes = affected_keys.join(restored, affected_keys.columns, "left")
    store.upsert(changes.withColumn("deleted", F.isnull("put_id")))


def repair_pyramid(store: TileStore, layer: Layer = TERRAIN) -> None:
    """Rebuild a layer's parent tiles from its valid base tiles, writing only those that differ."""
    grid, tiles = store.grid, store.tiles(layer)
    rebuilt = ancestors(tiles.filter(F.col("z") == grid.base_zoom), grid, [layer])
    expected = with_checksum(
        rebuilt.filter("png is not null"), grid, "right_md5", keep_png=True
    )
    stored_parents = tiles.filter(F.col("z") < grid.base_zoom).select(*store.key, "png")
    compared = expected.join(
        with_checksum(stored_parents, grid, "stored_md5"), store.key, "full"
    )
    mismatched = compared.filter("(right_md5 = stored_md5) is not true")
    store.upsert(mismatched.withColumn("deleted", F.isnull("png")))
