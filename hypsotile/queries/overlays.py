"""Queries that overlay points, tracks and user-defined areas on the terrain and its map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions.cells import cell_to_tile
from hypsotile.functions.keys import tile_key
from hypsotile.operators import areas, points, tracks
from hypsotile.operators.puts import images_as_tiles
from hypsotile.operators.pyramid import with_ancestors
from hypsotile.plans import exports
from hypsotile.queries.workspace import (
    GRID,
    Workspace,
    read_logged_tiles,
    read_surface_granules,
)
from hypsotile.sources.tables import IMAGE_TILES, MAP_AREAS, SURVEY_POINTS


def point_elevation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the tile address, cell elevation and interpolated elevation of each survey point."""
    survey_points = SURVEY_POINTS.read(spark, data_dir)
    granules = read_surface_granules(spark, data_dir)
    elevations = points.look_up_elevations(
        survey_points, granules, GRID, around=True
    ).withColumns(cell_to_tile(GRID))
    status = F.when(F.isnull("gx"), "bad_position").when(F.isnull("elev"), "uncovered")
    return elevations.select(
        "point_id",
        status.otherwise("ok").alias("status"),
        F.when(F.isnotnull("gx"), tile_key(GRID.base_zoom)).alias("tile_key"),
        "cx",
        "cy",
        "elev",
        points.interpolate_elevation(GRID).alias("smooth_elev"),
    )


def survey_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map's vertical accuracy per elevation band against ground measurements."""
    survey_points = SURVEY_POINTS.read(spark, data_dir)
    return points.compute_accuracy_by_band(
        survey_points, read_surface_granules(spark, data_dir), GRID
    )


def track_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, ascent and descent of each track over the terrain."""
    survey_points = SURVEY_POINTS.read(spark, data_dir)
    return tracks.compute_profiles(
        points.look_up_covered_points(
            survey_points, read_surface_granules(spark, data_dir), GRID
        )
    )


def area_elevation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute land coverage and elevation statistics for each user-defined polygon."""
    return areas.height_stats(
        MAP_AREAS.read(spark, data_dir), read_surface_granules(spark, data_dir), GRID
    )


def area_tile_packs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an offline pack per area. Missing tiles fall back to their nearest stored ancestor."""
    packs_dir = Workspace(spark, out_dir).path("packs")
    tiles = read_logged_tiles(spark, data_dir)
    return exports.export_packs(MAP_AREAS.read(spark, data_dir), tiles, GRID, packs_dir)


def area_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a preview image of each area from the rendered tiles and their ancestors."""
    tiles = with_ancestors(
        images_as_tiles(IMAGE_TILES.read(spark, data_dir), GRID), GRID
    )
    snapshots_dir = Workspace(spark, out_dir).path("snapshots")
    return exports.export_snapshots(
        MAP_AREAS.read(spark, data_dir), tiles, GRID, snapshots_dir
    )
