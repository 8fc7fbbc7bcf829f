"""Queries that publish the terrain in alternative styles, projections and formats."""

from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS
from hypsotile.layers import GRADIENT, HEIGHTS, HILLSHADE
from hypsotile.operators import contours, meshes, terrain
from hypsotile.operators.granules import anchor_south_west
from hypsotile.operators.mercator import render_mercator_map
from hypsotile.operators.pyramid import render_map
from hypsotile.operators.savings import prune_uniform_tiles
from hypsotile.operators.tiles import checksum, map_pixels
from hypsotile.plans.maps import upsert_map
from hypsotile.queries.workspace import (
    GRID,
    Workspace,
    staged_granules,
    compute_tile_checksums,
    read_surface_granules,
)
from hypsotile.sources.palettes import iter_palette_layers
from hypsotile.sources.tables import PALETTES

_LAYERS_PER_PASS = 64


def gradient_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a map with colours interpolated within each elevation band."""
    store = Workspace(spark, out_dir).store()
    upsert_map(read_surface_granules(spark, data_dir), store, [GRADIENT])
    return compute_tile_checksums(store, "tile_key", "z")


def south_west_anchor_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a map that treats file names as south-west corners, matching other geographic layers."""
    store = Workspace(spark, out_dir).store()
    upsert_map(anchor_south_west(staged_granules(spark, data_dir)), store)
    return compute_tile_checksums(store, "tile_key", "z")


def restyle_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one layer per palette, rendering each batch of palettes in one pass over the heights."""
    store = Workspace(spark, out_dir).store()
    granules = staged_granules(spark, data_dir)
    store.create()
    for layers in batched(
        iter_palette_layers(PALETTES.read(spark, data_dir)), _LAYERS_PER_PASS
    ):
        store.append(render_map(granules, GRID, layers))
    return compute_tile_checksums(store, "layer as palette", "tile_key")


def height_encoded_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a tile pyramid with RGB-encoded heights for client-side terrain shading."""

    def compute_stats(pixels: np.ndarray) -> dict:
        heights = HEIGHTS.heights(pixels)
        return dict(
            max_elev=heights.max(), elev_sum=heights.sum(), rgb_md5=checksum(pixels)
        )

    store = Workspace(spark, out_dir).store()
    upsert_map(read_surface_granules(spark, data_dir), store, [HEIGHTS])
    schema = "max_elev int, elev_sum bigint, rgb_md5 string"
    return map_pixels(
        store.read().select("tile_key", "png"), GRID, compute_stats, schema
    )


def hillshade_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a hillshade pyramid without seams at file or tile boundaries."""

    def compute_stats(pixels: np.ndarray) -> dict:
        return dict(shade_sum=int(pixels[:, :, 0].sum()), rgb_md5=checksum(pixels))

    store = Workspace(spark, out_dir).store()
    upsert_map(read_surface_granules(spark, data_dir), store, [HILLSHADE])
    tiles = store.read().select("tile_key", "png")
    return map_pixels(tiles, GRID, compute_stats, "shade_sum bigint, rgb_md5 string")


def web_mercator_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write terrain tiles reprojected to the Web Mercator grid used by standard web maps."""
    store = Workspace(spark, out_dir).store()
    store.create(render_mercator_map(read_surface_granules(spark, data_dir), GRID))
    return compute_tile_checksums(store, *ADDRESS)


def prune_flat_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sparse map, pruning single-colour tiles that clients can derive from an ancestor."""
    store = Workspace(spark, out_dir).store("flat boolean, dropped_below bigint")
    store.create(
        prune_uniform_tiles(
            render_map(read_surface_granules(spark, data_dir), GRID), GRID
        )
    )
    return compute_tile_checksums(store, "tile_key", "flat", "dropped_below")


def contour_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write coastline and band boundary segments, and aggregate them by base tile and level."""
    extracted_segments = contours.extract_segments(
        read_surface_granules(spark, data_dir), GRID
    )
    segments = Workspace(spark, out_dir).save(extracted_segments, "segments")
    length = F.expr("hypot(end_gx - start_gx, end_gy - start_gy)")
    return segments.groupBy("x", "y", "level").agg(
        F.count("*").cast("int").alias("n_segments"),
        F.sum(length).alias("total_length"),
    )


def contour_vector_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write merged contours, simplified per zoom, as vector tiles, and return tile statistics."""
    vector_tiles = contours.vector_tiles(read_surface_granules(spark, data_dir), GRID)
    tiles = Workspace(spark, out_dir).save(
        vector_tiles.sortWithinPartitions(*ADDRESS), "vector_tiles"
    )
    return tiles.selectExpr(
        *ADDRESS,
        "n_lines",
        "n_points",
        "octet_length(mvt) as size_bytes",
        "md5(mvt) as mvt_md5",
    )


def terrain_mesh_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a pyramid of adaptive triangle meshes, and return their sizes and height errors."""
    mesh_tiles = meshes.build_mesh_tiles(read_surface_granules(spark, data_dir), GRID)
    tiles = Workspace(spark, out_dir).save(
        mesh_tiles.sortWithinPartitions(*ADDRESS), "meshes"
    )
    return tiles.selectExpr(
        *ADDRESS,
        "size(elev) as n_vertices",
        "int(size(triangles) div 3) as n_triangles",
        "int(array_min(elev)) as min_elev",
        "int(array_max(elev)) as max_elev",
        "max_error",
        "allowed_error",
    )


def summit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a label layer with the three highest summits per tile at every zoom level."""
    return terrain.find_summits(read_surface_granules(spark, data_dir), GRID)
