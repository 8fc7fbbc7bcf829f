"""Sessionization of a live position feed into contiguous track sessions (stretches)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hypsotile.functions.cells import position_to_cell, is_valid_position
from hypsotile.functions.columns import div
from hypsotile.grid import Grid
from hypsotile.operators.granules import collect_distinct_squares, is_in_squares
from hypsotile.operators.points import look_up_covered_points
from hypsotile.operators.tracks import (
    SESSION_SCHEMA,
    merge_sessions,
    aggregate_partial_sessions,
)
from hypsotile.session import materialize
from hypsotile.sources.versioned import VersionedTable
from hypsotile.streaming.runner import MicroBatch, Runner

_TRACK_BUCKETS = 4096


class StretchTable(VersionedTable):
    """The sink table for `track_stretches`. An upsert replaces all sessions of a track.

    Rows are sorted by their track's ``bucket`` to enable data skipping when reading a few tracks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, f"{SESSION_SCHEMA}, bucket int", ["bucket", "track_id"]
        )

    def of_tracks(self, tracks_df: DataFrame | None = None) -> DataFrame:
        """Read the sessions for each ``track_id`` in ``tracks_df``, or for all tracks if None."""
        sessions_df = self.read()
        if tracks_df is not None:
            buckets = [
                row.bucket
                for row in tracks_df.select(_track_bucket()).distinct().collect()
            ]
            track_ids_df = tracks_df.select("track_id").distinct()
            in_list = ", ".join(map(str, buckets)) or "null"
            sessions_df = sessions_df.filter(f"bucket in ({in_list})").join(
                track_ids_df, "track_id", "left_semi"
            )
        return sessions_df.drop("bucket", "version")

    def _complete(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", _track_bucket()).sortWithinPartitions(
            *self.key
        )

    def _cluster(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*self.key, "started_at")


def track_stretches(
    points: DataFrame,
    granules: DataFrame,
    grid: Grid,
    stretches: StretchTable,
    runner: Runner,
) -> StreamingQuery:
    """Look up each new point's height and merge the point into its track's sessions.

    Session windows would require a watermark and send all points of a hot track to one task. This
    approach accepts arbitrarily late points, which may bridge two sessions, and merges only partial
    aggregates. The trade-off is that every point ID stays in the on-disk state store. Each batch
    filters ``granules`` to the squares containing its points, which is cheap for merged squares
    staged in `sort_by_square` order.
    """

    def process_batch(batch: MicroBatch) -> None:
        # Consume the batch even on a replay: Spark commits its state only after it has been read.
        new_points_df = materialize(batch.rows)
        if batch.is_in(stretches):
            return
        square_x, square_y = (
            div(index, grid.granule_side) for index in position_to_cell(grid).values()
        )
        squares_df = new_points_df.select(
            (90 - square_y).alias("lat"), (square_x - 180).alias("lng")
        )
        matching_granules_df = granules.filter(
            is_in_squares(collect_distinct_squares(squares_df))
        )
        partial_sessions_df = aggregate_partial_sessions(
            look_up_covered_points(new_points_df, matching_granules_df, grid)
        )
        merged_df = merge_sessions(
            stretches.of_tracks(new_points_df).unionByName(partial_sessions_df)
        )
        stretches.upsert(merged_df, batch.marks)

    valid_df = points.filter(is_valid_position()).select(
        "point_id", "track_id", "recorded_at", "lat", "lng"
    )
    return runner.start(valid_df.dropDuplicates(["point_id"]), process_batch)


def _track_bucket() -> Column:
    return F.pmod(F.hash("track_id"), F.lit(_TRACK_BUCKETS)).alias("bucket")
