"""Machine learning queries that fit elevation bands, terrain clusters and predictive models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.models import ground, terrain_types, void_heights
from hypsotile.operators.points import look_up_covered_points
from hypsotile.operators.statistics import compute_height_classes
from hypsotile.queries.workspace import GRID, read_surface_granules
from hypsotile.sources.tables import SURVEY_POINTS

# Hold out entire tracks to prevent data leakage between neighbouring points on the same track.
HOLD_OUT_EVERY = 5


def learned_band_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five elevation bands to the terrain as an alternative to the fixed bands."""
    return compute_height_classes(read_surface_granules(spark, data_dir), GRID)


def terrain_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster base tiles into terrain types such as open sea, coast, plain and high mountains."""
    return terrain_types.cluster_tiles(read_surface_granules(spark, data_dir), GRID)


def ground_cover_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ground cover for each mapped point using a model trained on survey labels."""
    predictions = ground.predict_cover(_load_points(spark, data_dir, "cover"))
    return predictions.select("point_id", "held_out", "elev", "predicted_cover")


def height_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each mapped point's height for the bias estimated from ground measurements."""
    corrected_points = ground.correct_heights(
        _load_points(spark, data_dir, "measured_elev")
    )
    return corrected_points.select("point_id", "held_out", "elev", "corrected_elev")


def void_height_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict single-cell void heights, with test cells to measure the gain over plain averaging."""
    return void_heights.predict_voids(read_surface_granules(spark, data_dir), GRID)


def _load_points(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    is_held_out = (F.col("track_id") % HOLD_OUT_EVERY == 0).alias("held_out")
    points = SURVEY_POINTS.read(spark, data_dir).select(
        "point_id", "lat", "lng", is_held_out, target
    )
    return look_up_covered_points(
        points, read_surface_granules(spark, data_dir), GRID, around=True
    )
