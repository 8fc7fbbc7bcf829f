"""Track profiles and sessions. A skewed track may hold most points, so none is collected whole."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypsotile.functions.cells import great_circle_km
from hypsotile.operators.skew import with_range_slices

SESSION_GAP = timedelta(minutes=30)
SESSION_SCHEMA = (
    "track_id bigint, started_at timestamp, ended_at timestamp, n_points bigint, "
    "min_elev int, max_elev int"
)

_ORDER = ["recorded_at", "point_id"]
_POSITION_COLUMNS = ["lat", "lng", "elev"]


def compute_profiles(mapped_points: DataFrame) -> DataFrame:
    """Compute the distance, ascent, descent and maximum elevation of each track.

    Legs are summed within balanced range slices, then the legs between slices are added.
    """
    points = mapped_points.select(
        "track_id", *_ORDER, F.struct(*_POSITION_COLUMNS).alias("here")
    )
    slice_window = Window.partitionBy("track_id", "slice").orderBy(*_ORDER)
    legs = with_range_slices(points, "track_id", *_ORDER).withColumns(
        {
            "before": F.lag("here").over(slice_window),
            "next_id": F.lead("point_id").over(slice_window),
        }
    )
    slice_totals = legs.groupBy("track_id", "slice").agg(
        F.count("*").alias("n_points"),
        *(
            F.sum(value).alias(name)
            for name, value in _compute_leg_metrics("before", "here").items()
        ),
        F.max("here.elev").alias("max_elev"),
        _select_position(F.isnull("before")).alias("head"),
        _select_position(F.isnull("next_id")).alias("tail"),
    )
    track_window = Window.partitionBy("track_id").orderBy("slice")
    boundary_metrics = _compute_leg_metrics("before", "head")
    return (
        slice_totals.withColumn("before", F.lag("tail").over(track_window))
        .groupBy("track_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            *(
                F.sum(F.col(name) + metric).alias(name)
                for name, metric in boundary_metrics.items()
            ),
            F.max("max_elev").alias("max_elev"),
        )
    )


def aggregate_partial_sessions(
    mapped_points: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate each track's points in tumbling windows too short to contain a session gap."""
    time_window = F.window("recorded_at", f"{int(gap.total_seconds())} seconds").alias(
        "slot"
    )
    partial_sessions = mapped_points.groupBy("track_id", time_window).agg(
        F.min("recorded_at").alias("started_at"),
        F.max("recorded_at").alias("ended_at"),
        F.count("*").alias("n_points"),
        F.min("elev").alias("min_elev"),
        F.max("elev").alias("max_elev"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge a track's partial sessions that overlap or are at most ``gap`` apart."""
    track_window = Window.partitionBy("track_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        track_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "opens", F.col("started_at") > previous_end + gap
    )
    numbered = flagged.withColumn("stretch", F.count_if("opens").over(track_window))
    sessions = numbered.groupBy("track_id", "stretch").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_points").alias("n_points"),
        F.min("min_elev").alias("min_elev"),
        F.max("max_elev").alias("max_elev"),
    )
    return sessions.drop("stretch")


def _select_position(condition: Column) -> Column:
    """Select ``here`` from a group's one matching row, aggregating per field to avoid a sort."""
    return F.struct(
        *(
            F.max(F.when(condition, F.col("here")[name])).alias(name)
            for name in _POSITION_COLUMNS
        )
    )


def _compute_leg_metrics(start: str, end: str) -> dict[str, Column]:
    """Return the distance, ascent and descent between two points, all zero if ``start`` is null."""
    elev_change = F.col(end)["elev"] - F.col(start)["elev"]
    zero = F.lit(0)
    return {
        "distance_km": F.coalesce(great_circle_km(F.col(start), F.col(end)), zero),
        "ascent": F.greatest(elev_change, zero),
        "descent": F.greatest(-elev_change, zero),
    }
