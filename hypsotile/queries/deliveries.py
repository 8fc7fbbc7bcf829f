"""Data quality queries that check delivered height files before they are added to the map."""

from pyspark.sql import DataFrame, SparkSession

from hypsotile.operators import mosaics, quality, terrain
from hypsotile.operators.near_duplicates import find_similar_granules
from hypsotile.plans.ingest import validate_and_split_files
from hypsotile.queries.workspace import (
    GRID,
    Workspace,
    read_file_granules,
    staged_granules,
    read_surface_granules,
)
from hypsotile.sources.tables import HEIGHT_FILES


def granule_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, granules, squares and voids, and compute the height range excluding voids."""
    return quality.compute_file_stats(HEIGHT_FILES.read(spark, data_dir), GRID)


def validate_height_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split files into accepted and quarantine tables, and return each file's validation result."""
    files = HEIGHT_FILES.read(spark, data_dir)
    output_path = Workspace(spark, out_dir).path("files")
    return validate_and_split_files(files, GRID, output_path).select(
        "path", "n_bytes", "verdict"
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure height conflicts between files for the same square before merging masks them."""
    return quality.find_redelivery_conflicts(read_file_granules(spark, data_dir), GRID)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical files, including across squares, and the earliest copy in each group."""
    return quality.find_duplicate_files(HEIGHT_FILES.read(spark, data_dir))


def near_duplicate_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file pairs with near-identical land in different squares, indicating a misplaced file."""
    return find_similar_granules(read_file_granules(spark, data_dir), GRID)


def seam_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare adjacent squares along their shared edge to detect truncated or corrupt files."""
    return quality.find_seam_mismatches(read_surface_granules(spark, data_dir), GRID)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing squares that border land cells and should therefore be requested."""
    return quality.find_coverage_gaps(read_surface_granules(spark, data_dir), GRID)


def spike_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-cell outliers that would render as snow or sea, with a repaired height."""
    return terrain.find_spikes(read_surface_granules(spark, data_dir), GRID)


def elevation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise height changes from the older staged data to the delivered files per base tile."""
    staged = staged_granules(spark, data_dir)
    delivered = read_surface_granules(spark, data_dir)
    return mosaics.compute_height_changes(staged, delivered, GRID)
