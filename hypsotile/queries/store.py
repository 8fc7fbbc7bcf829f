"""Queries that load, audit, compact and export the tile store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS, parent_key, quadrant
from hypsotile.operators import audit, savings
from hypsotile.operators.puts import get_latest_images, filter_valid_puts
from hypsotile.plans import exports, maintenance
from hypsotile.queries.workspace import (
    GRID,
    Workspace,
    read_file_granules,
    read_logged_tiles,
    compute_tile_checksums,
    with_upsert_action,
)
from hypsotile.sources.landing import read_folder
from hypsotile.sources.tables import IMAGE_TILES, TILE_PUTS

ROLLBACK_TIMESTAMP = datetime(2024, 3, 15, tzinfo=UTC)

PNG_MD5 = "md5(png) as png_md5"


def tile_store_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the store from its log, overwrite it with the rendered images and list its tiles."""
    workspace = Workspace(spark, out_dir)
    images = IMAGE_TILES.read(spark, data_dir)
    maintenance.restore_from_log(TILE_PUTS.read(spark, data_dir), workspace.store())
    store = maintenance.bulk_load(spark, images, workspace.path("store"), GRID)
    tiles = compute_tile_checksums(
        store, "tile_key", "position_path", "octet_length(png) as png_bytes"
    )
    return tiles.select("tile_key", "position_path", "rgb_md5", "png_bytes")


def tile_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the store from its log, upsert the rendered images and return the action per key."""
    store = Workspace(spark, out_dir).store()
    maintenance.restore_from_log(TILE_PUTS.read(spark, data_dir), store)
    before = store.read()
    maintenance.upsert_images(IMAGE_TILES.read(spark, data_dir), store)
    after = compute_tile_checksums(store, "tile_key", "version", "put_at")
    return with_upsert_action(after, before, "tile_key").select(
        "tile_key", "action", "put_at", "rgb_md5"
    )


def tile_store_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the write log to one tile per key and report the bytes freed."""
    store = Workspace(spark, out_dir).store()
    puts = TILE_PUTS.read(spark, data_dir)
    maintenance.compact_log(puts, store)
    tiles = store.read().selectExpr(
        "*", PNG_MD5, "coalesce(octet_length(png), 0) as held_bytes"
    )
    return tiles.join(audit.count_versions(puts), "tile_key").select(
        "tile_key",
        *ADDRESS,
        parent_key().alias("parent_key"),
        quadrant().alias("quadrant"),
        "put_id",
        "png_md5",
        "n_versions",
        F.expr("total_bytes - held_bytes as freed_bytes"),
    )


def tile_store_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: datetime = ROLLBACK_TIMESTAMP,
) -> DataFrame:
    """Roll the store back to just before ``moment`` and return the action taken for each key."""
    store = Workspace(spark, out_dir).store()
    puts = TILE_PUTS.read(spark, data_dir)
    maintenance.restore_from_log(puts, store)
    maintenance.roll_back(puts, store, moment)
    undone_count = F.count_distinct(F.when(F.col("put_at") >= moment, F.col("put_id")))
    keys = filter_valid_puts(
        puts.groupBy("tile_key").agg(undone_count.alias("undone_puts")), GRID
    )
    tiles = store.read().selectExpr("tile_key", "put_id", PNG_MD5)
    action = F.when(F.isnull("put_id"), "deleted").when(
        F.col("undone_puts") > 0, "restored"
    )
    return keys.join(tiles, "tile_key", "left").select(
        "tile_key",
        action.otherwise("kept").alias("action"),
        "put_id",
        "png_md5",
        "undone_puts",
    )


def tile_put_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes with a malformed key, an incorrect position path or an invalid PNG."""
    return audit.find_put_errors(TILE_PUTS.read(spark, data_dir), GRID)


def pyramid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each parent tile as missing, childless, inconsistent with its children or valid."""
    return audit.audit_parent_tiles(read_logged_tiles(spark, data_dir), GRID)


def stale_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tiles that are missing, older than their source files or orphaned, to plan a refresh."""
    return audit.find_stale_tiles(
        read_file_granules(spark, data_dir), TILE_PUTS.read(spark, data_dir), GRID
    )


def tile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each rewrite changed a tile.

    Useful for selective cache invalidation and for detecting land that changed to sea.
    """
    return audit.compute_change_history(TILE_PUTS.read(spark, data_dir), GRID)


def approx_tile_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct images and colours per zoom to assess deduplication and palette savings."""
    return savings.estimate_tile_cardinality(read_logged_tiles(spark, data_dir), GRID)


def tile_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export deduplicated images and return each tile's image checksum and owner key."""
    workspace = Workspace(spark, out_dir)
    keys = exports.export_deduplicated_images(
        read_logged_tiles(spark, data_dir),
        GRID,
        workspace.path("images"),
        workspace.path("keys"),
    )
    return keys.select("tile_key", "rgb_md5", "n_sharing", "owner_key")


def indexed_colour_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the rendered images quantised to at most 16 colours each and report squared error."""
    store = Workspace(spark, out_dir).store(savings.INDEXED_COLUMNS)
    images = get_latest_images(IMAGE_TILES.read(spark, data_dir), GRID)
    store.create(savings.index_colours(images, GRID))
    tiles = store.read().select("x", "y", "colours_before", "squared_error", "png")
    return savings.with_indexed_pixels(tiles, GRID).selectExpr(
        "x",
        "y",
        "colours_before",
        "colours_after",
        "lower(hex(rgb)) as rgb_hex",
        "squared_error",
    )


def tile_export_xyz(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the store as a ``z/x/y.png`` tree for a web map and list the exported files."""
    folder = Workspace(spark, out_dir).path("tiles")
    exports.export_xyz(read_logged_tiles(spark, data_dir), folder)
    files = read_folder(spark, folder)
    return files.selectExpr(
        "path as file_path", "length as size_bytes", "md5(content) as png_md5"
    )


def tile_bundle_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the store as bundle files for static hosting and read back each indexed byte range."""
    workspace = Workspace(spark, out_dir)
    folder = workspace.path("bundles")
    index = exports.export_bundles(
        read_logged_tiles(spark, data_dir), folder, workspace.path("index")
    )
    ranges = exports.read_bundled(index, folder)
    return ranges.selectExpr("tile_key", "bundle", "byte_offset", "size_bytes", PNG_MD5)
