"""Land cover classification and elevation correction, trained on ground survey points.

Both models take points enriched with their neighbours' elevations, and a boolean ``held_out``
column that excludes a point's label or measurement from training.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypsotile.functions.columns import is_finite
from hypsotile.grid import MAX_GROUND_HEIGHT
from hypsotile.operators.points import NEIGHBOUR_COLUMNS
from hypsotile.sources.parquet import materialize_as_table

# A cell further than this from the median of its neighbours is treated as a spike or a void.
_FAULT_METRES = 300
# Sample count at which a bin has the same weight as its parent bin. Also the minimum needed to
# estimate the bias of a height bin.
_MIN_SUPPORT = 5
# Bin width doubles at each level, until a single bin covers all heights.
_LEVELS = 8
# Errors are quantized to this many significant bits, with this minimum step in metres.
# This bounds the size of their histograms, however large the errors are.
_ERROR_BITS, _FINEST_STEP = 15, 1 / 16


def predict_cover(points: DataFrame) -> DataFrame:
    """Add ``predicted_cover``: the most likely label given height, slope and latitude.

    The features are binned at several resolutions, and the most frequent label of each bin is a
    candidate. A label's relative frequency in a bin is smoothed towards that in the parent bin,
    more strongly for sparse bins. Labels are only counted, so their cardinality is not limited.
    """
    slope = F.hypot(
        F.col("elev_e") - F.col("elev_w"), F.col("elev_n") - F.col("elev_s")
    )
    bins = {
        "height_bin": F.ceil(F.sqrt(_corrected_height())),
        "slope_bin": F.floor(F.log2(1 + slope) / 2),
        "latitude_bin": F.floor(F.abs("lat") / 3),
    }
    points = materialize_as_table(points.withColumns(bins).drop(*NEIGHBOUR_COLUMNS))

    def explode_bin_levels(df: DataFrame) -> DataFrame:
        levels_df = df.withColumn("level", F.explode(F.lit(list(range(_LEVELS)))))
        return levels_df.withColumn(
            "cell", F.array(*(F.expr(f"{name} >> level") for name in bins))
        )

    label_counts_df = (
        points.filter("not held_out and cover is not null")
        .groupBy(*bins, "cover")
        .count()
    )
    level_counts_df = (
        explode_bin_levels(label_counts_df)
        .groupBy("level", "cell", "cover")
        .agg(F.sum("count").alias("votes"))
    )
    top_labels_df = level_counts_df.groupBy("level", "cell").agg(
        F.expr("min_by(cover, struct(-votes, cover)) as winner"),
        F.sum("votes").alias("total"),
    )
    candidates_df = (
        explode_bin_levels(points.select(*bins).distinct())
        .join(top_labels_df, ["level", "cell"])
        .withColumn("winners", F.collect_set("winner").over(Window.partitionBy(*bins)))
        .withColumn("cover", F.explode("winners"))
        .join(level_counts_df, ["level", "cell", "cover"], "left")
    )
    scores_df = candidates_df.groupBy(*bins, "cover").agg(
        _blended_share().alias("share")
    )
    best_label = F.expr("min_by(cover, struct(-share, cover)) as predicted_cover")
    predictions_df = scores_df.groupBy(*bins).agg(best_label)
    # Safe to broadcast: there are fewer than 25,000 bins.
    return points.join(F.broadcast(predictions_df), list(bins), "left")


def correct_heights(points: DataFrame) -> DataFrame:
    """Add ``corrected_elev``: the elevation plus its learned bias.

    The bias is a piecewise linear function through the median error of each height bin. Medians
    are robust to the gross outliers in both sources. If the model does not reduce the median
    absolute error on the training set, the original elevation is used instead.
    """
    points = materialize_as_table(
        points.withColumn("ground", _corrected_height()).drop(*NEIGHBOUR_COLUMNS)
    )
    train_df = points.filter(~F.col("held_out") & is_finite("measured_elev"))
    measured_elev = F.col("measured_elev")
    ground_elev = F.col("ground")
    height_bin = F.ceil(F.sqrt(ground_elev) / 3)
    bin_starts = _supported_ranges(train_df.groupBy(height_bin).count().collect())
    knots_df = train_df.groupBy(
        F.array(*(height_bin >= start for start in bin_starts))
    ).agg(
        F.median(ground_elev).alias("ground"),
        F.median(_quantize_error(measured_elev - ground_elev, F.rint)).alias("bias"),
    )
    corrected_elev = ground_elev + _interpolate(
        ground_elev, sorted(knots_df.select("ground", "bias").collect())
    )

    # Round model errors up and baseline errors down, so quantization cannot favour the model.
    model_error = _quantize_error(F.abs(measured_elev - corrected_elev), F.ceil).alias(
        "after"
    )
    baseline_error = _quantize_error(
        F.abs(measured_elev - F.col("elev")), F.floor
    ).alias("before")
    comparison_df = train_df.select(model_error, baseline_error).selectExpr(
        "percentile_disc(0.5) within group (order by after desc)"
        " < percentile_disc(0.5) within group (order by before) as better"
    )
    output_elev = corrected_elev if comparison_df.first().better else F.col("elev")
    return points.withColumn("corrected_elev", output_elev.cast("double"))


def _corrected_height() -> Column:
    """Return a point's height, or the median of its neighbours if the cell is an outlier."""
    median = F.sort_array(F.array(*NEIGHBOUR_COLUMNS))[len(NEIGHBOUR_COLUMNS) // 2]
    is_outlier = F.abs(F.col("elev") - median) > _FAULT_METRES
    return F.least(
        F.when(is_outlier, median).otherwise(F.col("elev")), F.lit(MAX_GROUND_HEIGHT)
    )


def _blended_share() -> Column:
    """Aggregate a label's ``votes`` into a smoothed frequency, from the coarsest bin to the finest.

    Bins that contain the same points are counted once.
    """
    bin_counts = F.struct("total", F.zeroifnull("votes").alias("votes"))

    def smooth(prior: Column, counts: Column) -> Column:
        return (counts["votes"] + _MIN_SUPPORT * prior) / (
            counts["total"] + _MIN_SUPPORT
        )

    return F.aggregate(
        F.sort_array(F.collect_set(bin_counts), asc=False), F.lit(0.0), smooth
    )


def _supported_ranges(bin_counts: list[tuple[int, int]]) -> list[int]:
    """Merge sparse height bins into their neighbours and return the start of each merged range."""
    starts, support = [], _MIN_SUPPORT
    for height_bin, count in sorted(bin_counts):
        if support >= _MIN_SUPPORT:
            starts.append(height_bin)
            support = 0
        support += count
    return starts if support >= _MIN_SUPPORT else starts[:-1]


def _quantize_error(error: Column, round_fn: Callable[[Column], Column]) -> Column:
    raw_step = F.pow(2, F.ceil(F.log2(1 + F.abs(error))) - _ERROR_BITS)
    step = F.greatest(raw_step, F.lit(_FINEST_STEP))
    return round_fn(error / step) * step


def _interpolate(x: Column, knots: list[tuple[float, float]]) -> Column:
    """Interpolate linearly between knots, clamping at both ends. Return 0 if there are no knots."""
    if not knots:
        return F.lit(0.0)
    interpolated = F.when(x <= knots[0][0], knots[0][1])
    for (x0, y0), (x1, y1) in pairwise(knots):
        interpolated = interpolated.when(
            x <= x1, y0 + (x - x0) * ((y1 - y0) / (x1 - x0))
        )
    return interpolated.otherwise(knots[-1][1])
