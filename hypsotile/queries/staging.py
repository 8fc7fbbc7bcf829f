"""Queries that load height files into staging or transform staged granules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS
from hypsotile.grid import FULL_GRID
from hypsotile.operators import granules, gridding, mosaics, voids
from hypsotile.operators.skew import get_latest_per_key
from hypsotile.operators.tasks import Output, Record, map_rows
from hypsotile.plans import exports, ingest
from hypsotile.queries.workspace import (
    GRID,
    Workspace,
    read_file_granules,
    staged_granules,
    read_surface_granules,
    with_upsert_action,
)
from hypsotile.sources.landing import read_folder
from hypsotile.sources.parquet import limit_reader_batch_size
from hypsotile.sources.tables import (
    FINE_HEIGHT_FILES,
    HEIGHT_FILES,
    STAGED_GRANULES,
    SURVEY_POINTS,
)

ELEV_MD5 = "md5(heights) as elev_md5"


def ingest_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the input files into the staging table and return the action taken for each path."""
    staging = Workspace(spark, out_dir).staging()
    staged = granules.pack_granules(staged_granules(spark, data_dir), GRID)
    staging.create(get_latest_per_key(staged, ["path"], ["version_at"]))
    before = staging.read()
    ingest.merge_granules(staging, read_file_granules(spark, data_dir))
    merged = with_upsert_action(
        staging.read().selectExpr("*", ELEV_MD5), before, "path"
    )
    return merged.select("path", "action", "version_at", "elev_md5")


def stage_rebalance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebalance the staged rows across files and return each path's totals and file number."""

    def compute_row_totals(row: Record) -> Output:
        yield dict(
            row._asdict(), n_rows=1, n_values=len(row.elev), value_sum=row.elev.sum()
        )

    staged = STAGED_GRANULES.read(spark, data_dir)
    rebalanced = ingest.rebalance(
        staged, Workspace(spark, out_dir).path("staging"), GRID
    )
    schema = "path string, n_rows int, n_values int, value_sum bigint, file_no int"
    totals = (F.sum(name).alias(name) for name in ("n_rows", "n_values", "value_sum"))
    by_path = map_rows(
        rebalanced.drop("staged_at"), compute_row_totals, schema
    ).groupBy("path")
    return by_path.agg(*totals, F.min("file_no").alias("file_no"))


def elevation_clamp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the files with heights shifted or capped to byte range and count the changed cells."""
    staging = Workspace(spark, out_dir).staging(granules.CLAMP_COLUMNS)
    staging.create(granules.clamp(read_file_granules(spark, data_dir), GRID))
    return staging.read().selectExpr(
        "path", "shifted_cells", "capped_cells", "min_value", "max_value", ELEV_MD5
    )


def granule_tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells each file contributes to each tile at every zoom, for tracing errors."""
    coverage = granules.explode_covering_tiles(
        read_file_granules(spark, data_dir), GRID
    )
    return coverage.select("path", *ADDRESS, "cells")


def tile_mosaic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mosaic the staged granules into base tiles and write the merged heights as a table."""
    merged = mosaics.height_tiles(staged_granules(spark, data_dir), GRID)
    tiles = Workspace(spark, out_dir).save_rasters(merged, "height_tiles", "heights")
    return tiles.selectExpr(
        "x", "y", "n_paths", "covered_cells", "max_elev", "elev_sum", ELEV_MD5
    )


def newest_value_mosaic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the latest file per square, filling void and truncated cells from older files."""
    staging = Workspace(spark, out_dir).staging(mosaics.NEWEST_COLUMNS)
    staging.create(mosaics.mosaic_by_latest(HEIGHT_FILES.read(spark, data_dir), GRID))
    return staging.read().selectExpr(
        "lat", "lng", "newest_path", "patched_cells", "void_cells", ELEV_MD5
    )


def fine_to_coarse_granules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downsample and stage the full-resolution files, then compare them with the coarse files."""
    staging = Workspace(spark, out_dir).staging()
    fine = granules.from_files_keep_unreadable(
        FINE_HEIGHT_FILES.read(spark, data_dir), FULL_GRID
    )
    with limit_reader_batch_size(spark, FULL_GRID.granule_bytes):
        staging.create(mosaics.downsample_granules(fine, FULL_GRID, GRID))
    downsampled = staging.read()
    diffs = mosaics.compare_squares(
        downsampled, read_surface_granules(spark, data_dir), GRID
    )
    return downsampled.selectExpr("lat", "lng", ELEV_MD5).join(
        diffs, granules.SQUARE, "left"
    )


def void_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each square with voids filled from their boundary cells and list the original voids."""
    staging = Workspace(spark, out_dir).staging(voids.FILL_COLUMNS)
    staging.create(
        voids.fill_granule_voids(read_surface_granules(spark, data_dir), GRID)
    )
    return voids.list_holes(staging.read(), GRID).withColumnRenamed(
        "step", "fill_round"
    )


def points_to_height_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid the survey points into height files for ingest, then read back and summarise them."""
    workspace = Workspace(spark, out_dir)
    gridded = workspace.staging("n_points bigint")
    folder = workspace.path("height_files")
    gridded.create(gridding.grid_points(SURVEY_POINTS.read(spark, data_dir), GRID))
    exports.export_height_files(gridded.read(), folder)
    files = granules.from_files(read_folder(spark, folder), GRID)
    file_stats = granules.with_value_range(
        files.selectExpr("path", ELEV_MD5, "heights"), GRID
    )
    return file_stats.join(
        gridded.read().select("path", "n_points"), "path"
    ).selectExpr("path as file_name", "n_points", "void_cells", "elev_md5")
