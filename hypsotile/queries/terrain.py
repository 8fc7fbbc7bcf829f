"""Terrain analysis queries: land cells, elevation bands, slopes, heights and viewsheds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions.keys import tile_key
from hypsotile.operators import statistics, terrain, viewsheds
from hypsotile.queries.workspace import (
    GRID,
    Workspace,
    staged_granules,
    read_surface_granules,
)

REGION_ZOOM = 4


def land_cell_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a table of staged land cells with coordinates and colours, for downstream joins."""
    cells = terrain.extract_land_cells(staged_granules(spark, data_dir), GRID)
    return Workspace(spark, out_dir).save(cells, "cells")


def tile_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells per base tile and elevation band."""
    tiles = terrain.compute_band_histograms(
        read_surface_granules(spark, data_dir), GRID
    )
    key = tile_key(GRID.base_zoom).alias("tile_key")
    return tiles.select(key, F.posexplode("counts").alias("band", "cells")).filter(
        "cells > 0"
    )


def band_area_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground area per band and degree of latitude, corrected for projection distortion."""
    return terrain.compute_band_areas(read_surface_granules(spark, data_dir), GRID)


def tile_height_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tile's land coverage and height range at every zoom.

    Useful for legends, search and culling.
    """
    return terrain.compute_height_summaries(
        read_surface_granules(spark, data_dir), GRID
    )


def slope_aspect_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute land slope statistics per base tile and aspect."""
    return terrain.compute_slope_stats(read_surface_granules(spark, data_dir), GRID)


def approx_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute land height quantiles per region, for scaling colour bands to the local terrain."""
    return statistics.compute_height_quantiles(
        read_surface_granules(spark, data_dir), GRID, REGION_ZOOM
    )


def band_sample_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of cells per band, for ground-truth checks."""
    return statistics.sample_bands(read_surface_granules(spark, data_dir), GRID)


def mast_viewsheds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write visible hilltop mast counts per land cell and return each mast's exclusive coverage."""
    tiles = viewsheds.compute_coverage_tiles(
        read_surface_granules(spark, data_dir), GRID
    )
    stored = Workspace(spark, out_dir).save_rasters(tiles, "coverage", "counts")
    return viewsheds.aggregate_coverage_by_mast(stored)
