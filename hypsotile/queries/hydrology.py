"""Hydrology and connectivity queries that traverse terrain paths of arbitrary length."""

from pyspark.sql import DataFrame, SparkSession

from hypsotile.operators import connectivity, distance, drainage
from hypsotile.queries.workspace import GRID, Workspace, read_surface_granules


def land_masses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connected land mass with its size, coastline and highest point."""
    return connectivity.land_masses(read_surface_granules(spark, data_dir), GRID)


def sea_level_flood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flood extents for sea level rise, distinguishing low land cut off from the sea."""
    return connectivity.compute_flood_extents(
        read_surface_granules(spark, data_dir), GRID
    )


def depression_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a surface with depressions filled to their spill level, and return lake statistics."""
    filled = connectivity.fill_depressions(read_surface_granules(spark, data_dir), GRID)
    return (
        Workspace(spark, out_dir)
        .save_rasters(filled, "filled", "heights")
        .drop("heights")
    )


def drainage_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group land cells into basins by the pit or sea cell they drain to along steepest descent."""
    return drainage.compute_basins(read_surface_granules(spark, data_dir), GRID)


def river_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a river layer of cells with a flow accumulation of at least 100 cells."""
    return drainage.rivers(read_surface_granules(spark, data_dir), GRID)


def distance_to_sea(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each land cell's distance to the sea, and return distance statistics per base tile."""
    tiles = distance.distance_tiles(read_surface_granules(spark, data_dir), GRID)
    return (
        Workspace(spark, out_dir)
        .save_rasters(tiles, "distances", "distances")
        .drop("distances")
    )


def peak_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topographically prominent peaks, excluding minor summits on a higher ridge."""
    return connectivity.find_prominent_peaks(
        read_surface_granules(spark, data_dir), GRID
    )
