"""Streaming queries over incoming height files.

None uses a watermark, because late files must never be dropped. State is still bounded by the
number of squares on the globe and by one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hypsotile.functions.columns import utc_day
from hypsotile.grid import LONGITUDES, Grid
from hypsotile.layers import TERRAIN, Layer
from hypsotile.operators import granules
from hypsotile.operators.granules import SQUARE
from hypsotile.operators.mosaics import mosaic_by_max
from hypsotile.plans.maps import validate_store, refresh_map
from hypsotile.session import run_concurrently
from hypsotile.sources.staging import Staging
from hypsotile.sources.tile_store import TileStore
from hypsotile.sources.versioned import VersionedTable
from hypsotile.streaming.runner import MicroBatch, Runner

_DAILY_SCHEMA = (
    "day date, n_files bigint, n_rejected bigint, n_wrong_size bigint, n_squares bigint, "
    "total_bytes bigint"
)


def stage_files(files: DataFrame, staging: Staging, runner: Runner) -> StreamingQuery:
    """Append granules to staging and rejected files to the quarantine, exactly once."""

    def append_if_uncommitted(
        batch: MicroBatch, table: VersionedTable, df: DataFrame
    ) -> None:
        if not batch.is_in(table):
            table.append(df, batch.marks)

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            staging.spark,
            lambda: append_if_uncommitted(
                batch, staging, granules.from_files(batch.rows, staging.grid)
            ),
            lambda: append_if_uncommitted(
                batch, staging.quarantine, granules.get_rejected_files(batch.rows)
            ),
        )

    return runner.start(files, process_batch)


def keep_map_current(
    files: DataFrame,
    squares: Staging,
    store: TileStore,
    runner: Runner,
    layers: Sequence[Layer] = (TERRAIN,),
) -> StreamingQuery:
    """Merge each micro-batch into the ``squares`` table and re-render the affected tiles.

    The table stores one merged granule per square rather than every file, and is sorted by square.
    The number of rasters read per batch therefore does not grow with history or table size.
    """
    validate_store(squares, store, layers)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(squares):
            incoming_df = granules.from_files(batch.rows, squares.grid)
            existing_df = squares.read().filter(
                granules.is_in_squares(granules.collect_distinct_squares(incoming_df))
            )
            merged_df = mosaic_by_max(
                existing_df.drop("version").unionByName(incoming_df), squares.grid
            )
            squares.upsert(granules.sort_by_square(merged_df), batch.marks)
        refresh_map(squares, store, layers)

    return runner.start(files, process_batch)


def daily_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the sink table for `count_daily`."""
    return VersionedTable(spark, path, _DAILY_SCHEMA, ["day"])


def count_daily(
    files: DataFrame, grid: Grid, counts: VersionedTable, runner: Runner
) -> StreamingQuery:
    """Maintain counts of files, rejected files, squares and bytes per UTC modification date."""
    size_bytes = F.octet_length("content")
    is_granule = F.isnotnull("lat") & size_bytes.isNotNull()
    square_id = F.when(is_granule, F.col("lat") * len(LONGITUDES) + F.col("lng"))
    daily_counts_df = (
        granules.with_coordinates(files)
        .groupBy(utc_day("modified_at").alias("day"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(~is_granule).alias("n_rejected"),
            F.count_if(is_granule & (size_bytes != grid.granule_bytes)).alias(
                "n_wrong_size"
            ),
            F.size(F.collect_set(square_id)).alias("n_squares"),
            F.zeroifnull(F.sum(size_bytes)).alias("total_bytes"),
        )
    )
    return _start_upsert_stream(daily_counts_df, counts, runner)


def seen_squares_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the sink table for `track_squares`."""
    return VersionedTable(spark, path, "lat int, lng int, seen_at timestamp", SQUARE)


def track_squares(
    files: DataFrame, grid: Grid, seen: VersionedTable, runner: Runner
) -> StreamingQuery:
    """Maintain the earliest granule timestamp per square, as input to `compute_tile_readiness`."""
    incoming_df = granules.from_files(files, grid)
    return _start_upsert_stream(
        incoming_df.groupBy(*SQUARE).agg(F.min("version_at").alias("seen_at")),
        seen,
        runner,
    )


def compute_tile_readiness(seen: DataFrame, grid: Grid) -> DataFrame:
    """Return each base tile's required and seen square counts, and when it became complete.

    Only tiles that overlap at least one seen square are included.
    """
    tiles_df = (
        granules.cover(seen, grid)
        .groupBy("x", "y")
        .agg(
            F.count("*").cast("int").alias("squares_seen"),
            F.max("seen_at").alias("last_at"),
        )
    )
    required_counts_df = (
        granules.explode_overlapping_squares(tiles_df, grid)
        .groupBy(*tiles_df.columns)
        .count()
    )
    return required_counts_df.selectExpr(
        "x",
        "y",
        "int(count) as squares_needed",
        "squares_seen",
        "if(squares_seen = count, last_at, null) as ready_at",
    )


def _start_upsert_stream(
    aggregated_df: DataFrame, table: VersionedTable, runner: Runner
) -> StreamingQuery:
    """Upsert the changed rows of an aggregation. Rows hold totals, so replays are idempotent."""

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows)

    return runner.start(aggregated_df, process_batch, output_mode="update")
