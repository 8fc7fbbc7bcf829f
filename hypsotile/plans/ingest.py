"""Jobs that ingest height files into the staging table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.grid import FULL_GRID, Grid
from hypsotile.operators import granules, quality
from hypsotile.session import get_target_parallelism
from hypsotile.sources import landing
from hypsotile.sources.parquet import get_raster_write_options, save
from hypsotile.sources.staging import Staging

log = logging.getLogger(__name__)

STAGING_FILES = 434

_BYTES_PER_TASK = 1 << 30


def ingest(
    spark: SparkSession,
    landing_folder: str,
    staging_path: str,
    grid: Grid = FULL_GRID,
    clamp: bool = False,
    strict: bool = False,
) -> Staging:
    """Run a full load of a folder's height files into staging, and quarantine all other paths.

    The listing is sorted by square before any content is read. This is cheap and co-locates the
    copies of a square in the same files, so later jobs can merge them without a shuffle.

    Args:
        clamp: Clamp all heights to the range of a byte.
        strict: Reject files of the wrong size instead of padding or truncating them.
    """
    staging = Staging(spark, staging_path, grid)
    listing = _list_and_validate_files(spark, landing_folder, grid, strict)
    staging.create(_read_granules(listing, landing_folder, grid, clamp))
    _quarantine_unstaged_files(listing, staging)
    log.info("staged %s in %s", landing_folder, staging_path)
    return staging


def ingest_changes(
    landing_folder: str, staging: Staging, clamp: bool = False, strict: bool = False
) -> None:
    """Like `ingest`, but incremental: keep staged rows and read only new or updated files."""
    listing = _list_and_validate_files(
        staging.spark, landing_folder, staging.grid, strict
    )
    changed = _filter_new_or_updated(listing, staging, "modified_at")
    staging.upsert(_read_granules(changed, landing_folder, staging.grid, clamp))
    _quarantine_unstaged_files(listing, staging)


def merge_granules(staging: Staging, incoming: DataFrame) -> None:
    """Upsert the granules whose path is new or whose version is later than the staged one."""
    staging.upsert(_filter_new_or_updated(incoming, staging, "version_at"))


def validate_and_split_files(files: DataFrame, grid: Grid, path: str) -> DataFrame:
    """Split files into the partitions ``outcome=accepted`` and ``outcome=quarantined`` at a path.

    Both are written in one pass without a shuffle. Returns all files with their ``verdict``.
    """
    outcome = F.expr("if(verdict = 'ok', 'accepted', 'quarantined')")
    validated = quality.with_validation_result(files, grid).withColumn(
        "outcome", outcome
    )
    return save(
        validated,
        path,
        ["outcome"],
        get_raster_write_options("content", grid.granule_bytes),
    )


def rebalance(
    staged: DataFrame, path: str, grid: Grid = FULL_GRID, max_files: int = STAGING_FILES
) -> DataFrame:
    """Rewrite staged rows unchanged into at most ``max_files`` files, hash-partitioned by path.

    Returns the rows as read back, each with its ``file_no``.
    """
    repartitioned = staged.repartition(max_files, "path")
    file_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    written = save(
        repartitioned,
        path,
        options=get_raster_write_options("elev.list.element", grid.granule_bytes),
    )
    return written.withColumn("file_no", file_no)


def _list_and_validate_files(
    spark: SparkSession, folder: str, grid: Grid, strict: bool
) -> DataFrame:
    rejection_reason = F.when(F.isnull("lat"), "bad_name")
    if strict:
        rejection_reason = rejection_reason.when(
            F.col("length") != grid.granule_bytes, "wrong_size"
        )
    return granules.with_coordinates(landing.list_files(spark, folder)).withColumn(
        "fault", rejection_reason
    )


def _read_granules(
    listing: DataFrame, folder: str, grid: Grid, clamp: bool
) -> DataFrame:
    valid_files = listing.filter("fault is null")
    sort_keys = [*granules.SQUARE, "path"]
    total_bytes = valid_files.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        get_target_parallelism(listing.sparkSession), total_bytes // _BYTES_PER_TASK
    )
    sorted_files = valid_files.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    files = landing.with_contents(sorted_files, folder)
    decoded = granules.from_files(files, grid)
    return granules.clamp(decoded, grid) if clamp else decoded


def _filter_new_or_updated(
    incoming: DataFrame, staging: Staging, version_col: str
) -> DataFrame:
    staged = staging.read().selectExpr("path as held_path", "version_at as held_at")
    return incoming.join(
        staged, F.expr(f"path = held_path and {version_col} <= held_at"), "left_anti"
    )


def _quarantine_unstaged_files(listing: DataFrame, staging: Staging) -> None:
    unstaged = _filter_new_or_updated(listing, staging, "modified_at")
    staging.quarantine.create(
        unstaged.selectExpr("path", "nvl(fault, 'unreadable') as reason")
    )
