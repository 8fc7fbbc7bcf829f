"""Queries that build and update the terrain map."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS, ancestor_address
from hypsotile.operators.puts import images_as_tiles
from hypsotile.operators.tiles import checksum, map_pixels, with_checksum
from hypsotile.plans import maps
from hypsotile.plans.maintenance import repair_pyramid, restore_from_log
from hypsotile.queries.workspace import (
    GRID,
    Workspace,
    read_file_granules,
    compute_tile_checksums,
    read_surface_granules,
    with_upsert_action,
)
from hypsotile.session import configure_arrow_batch_size
from hypsotile.sources.tables import (
    HEIGHT_FILES,
    IMAGE_TILES,
    STAGED_GRANULES,
    TILE_PUTS,
)

DELIVERY_START = datetime(2024, 3, 25, tzinfo=UTC)


def build_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render staged granules to a tile store one zoom at a time, and return the tile checksums."""
    configure_arrow_batch_size(spark)
    store_path = Workspace(spark, out_dir).path("store")
    report = maps.build_map(spark, STAGED_GRANULES.path(data_dir), store_path, GRID)
    return compute_tile_checksums(report.store, "tile_key", *ADDRESS)


def build_map_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pause_after_zoom: int = 6,
) -> DataFrame:
    """Pause a map build, resume it from the store alone, and report which run wrote each tile."""
    workspace = Workspace(spark, out_dir)
    maps.build_by_zoom(
        read_surface_granules(spark, data_dir),
        workspace.store(),
        min_zoom=pause_after_zoom,
    )
    store = workspace.store()
    run_expr = f"if(version <= {store.version()}, 1, 2) as stored_by_run"
    maps.finish_pyramid(store)
    return compute_tile_checksums(store, "tile_key", "z", run_expr)


def pyramid_from_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a pyramid from pre-rendered base images, and return statistics per overview tile."""

    def compute_stats(pixels: np.ndarray) -> dict:
        channel_sums = pixels.reshape(-1, 3).sum(axis=0).tolist()
        return dict(
            zip(("r_sum", "g_sum", "b_sum"), channel_sums), rgb_md5=checksum(pixels)
        )

    store = Workspace(spark, out_dir).store()
    maps.store_base(images_as_tiles(IMAGE_TILES.read(spark, data_dir), GRID), store)
    maps.finish_pyramid(store)
    tiles = store.read()
    n_children = F.count("*").cast("int").alias("n_children")
    child_counts = (
        tiles.withColumns(ancestor_address()).groupBy(*ADDRESS).agg(n_children)
    )
    overview_tiles = tiles.filter(F.col("z") < GRID.base_zoom).select(*ADDRESS, "png")
    schema = "r_sum bigint, g_sum bigint, b_sum bigint, rgb_md5 string"
    return child_counts.join(
        map_pixels(overview_tiles, GRID, compute_stats, schema), ADDRESS
    )


def rerun_map_over_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered files' map into the log-restored store, and report the action per key."""
    store = Workspace(spark, out_dir).store()
    restore_from_log(TILE_PUTS.read(spark, data_dir), store)
    before = store.read()
    maps.upsert_map(read_surface_granules(spark, data_dir), store)
    after = compute_tile_checksums(store, "tile_key", "version")
    return with_upsert_action(after, before, "tile_key").select(
        "tile_key", "action", "rgb_md5"
    )


def update_map_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Build a map from files older than ``since``, then add the rest, rendering only affected tiles."""
    workspace = Workspace(spark, out_dir)
    granules = read_file_granules(spark, data_dir)
    staging = workspace.staging()
    store = workspace.store()
    staging.create(granules.filter(F.col("version_at") < since))
    maps.refresh_map(staging, store)
    before = store.read()
    maps.add_delivery(granules.filter(F.col("version_at") >= since), staging, store)
    action = (
        F.when(F.isnull("old_version"), "added")
        .when(F.expr("old_version = new_version"), "untouched")
        .when(F.expr("old_md5 = new_md5"), "same")
        .otherwise("changed")
    )
    tiles = _join_store_snapshots(before, store.read())
    return tiles.select(
        "tile_key", action.alias("action"), F.col("new_md5").alias("rgb_md5")
    )


def withdraw_files_from_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove files with an invalid size from a published map, and return the changed tiles."""
    workspace = Workspace(spark, out_dir)
    staging = workspace.staging()
    store = workspace.store()
    staging.create(read_file_granules(spark, data_dir))
    maps.refresh_map(staging, store)
    before = store.read()
    files = HEIGHT_FILES.read(spark, data_dir)
    maps.withdraw(
        files.filter(F.octet_length("content") != GRID.granule_bytes), staging, store
    )
    changed_tiles = _join_store_snapshots(before, store.read()).filter(
        "old_md5 is distinct from new_md5"
    )
    action_expr = "if(new_md5 is null, 'deleted', 'redrawn') as action"
    return changed_tiles.selectExpr("tile_key", action_expr, "old_md5", "new_md5")


def pyramid_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the log-restored store's overviews from base tiles, and report the action per key."""
    store = Workspace(spark, out_dir).store()
    restore_from_log(TILE_PUTS.read(spark, data_dir), store)
    is_overview = F.col("z") < GRID.base_zoom
    before = store.read().filter(is_overview)
    repair_pyramid(store)
    action = (
        F.when(F.isnull("old_version"), "added")
        .when(F.isnull("new_version"), "deleted")
        .when(F.expr("old_version = new_version"), "kept")
        .otherwise("rewritten")
    )
    tiles = _join_store_snapshots(before, store.read().filter(is_overview))
    return tiles.select(
        "tile_key", action.alias("action"), F.col("new_md5").alias("rgb_md5")
    )


def _join_store_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two snapshots on tile key, returning old and new versions and checksums."""
    old_tiles, new_tiles = (
        with_checksum(
            tiles.select("tile_key", "version", "png"), GRID
        ).withColumnsRenamed(
            {"version": f"{prefix}_version", "rgb_md5": f"{prefix}_md5"}
        )
        for prefix, tiles in (("old", before), ("new", after))
    )
    return old_tiles.join(new_tiles, "tile_key", "full")
