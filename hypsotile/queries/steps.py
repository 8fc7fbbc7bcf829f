"""Queries that expose each ingest and render step as a table, for debugging."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.functions import keys
from hypsotile.functions.cells import cell_to_tile
from hypsotile.functions.heights import (
    CHANNELS,
    band_colour,
    elevation_band,
    blended_colour,
)
from hypsotile.layers import TERRAIN
from hypsotile.operators import granules, puts
from hypsotile.operators.pyramid import ancestors, render_map
from hypsotile.operators.statistics import compute_height_histogram
from hypsotile.operators.surface import Surface
from hypsotile.operators.tasks import Columns, Output
from hypsotile.operators.tiles import render_base_tiles, with_checksum
from hypsotile.queries.staging import ELEV_MD5
from hypsotile.queries.workspace import (
    GRID,
    Workspace,
    read_file_granules,
    staged_granules,
    compute_tile_checksums,
    read_surface_granules,
)
from hypsotile.rasters.block import Block
from hypsotile.session import configure_arrow_batch_size
from hypsotile.sources.staging import read_staged
from hypsotile.sources.tables import (
    HEIGHT_FILES,
    IMAGE_TILES,
    STAGED_GRANULES,
    TILE_PUTS,
)


def granule_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse latitude and longitude from each file name, returning nulls for invalid names."""
    return granules.with_coordinates(HEIGHT_FILES.read(spark, data_dir)).select(
        "path", "lat", "lng"
    )


def granule_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file and return its checksum, height range and void count."""
    decoded = read_file_granules(spark, data_dir).selectExpr(
        "path", ELEV_MD5, "heights"
    )
    return granules.with_value_range(decoded, GRID)


def stage_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the decoded files to a staging table and list its contents."""
    staging = Workspace(spark, out_dir).staging()
    staging.create(read_file_granules(spark, data_dir))
    return staging.read().selectExpr("path", "lat", "lng", "version_at", ELEV_MD5)


def stage_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged versions of each path, as read by the render job."""
    configure_arrow_batch_size(spark)
    staged = granules.filter_valid_names(
        read_staged(spark, STAGED_GRANULES.path(data_dir), GRID)
    )
    return (
        granules.pack_granules(staged, GRID)
        .selectExpr("path", "version_at", ELEV_MD5)
        .distinct()
    )


def cell_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the staged values to global grid coordinates and aggregate them by grid row."""
    cells = granules.explode_cells(staged_granules(spark, data_dir), GRID)
    return cells.groupBy("gy").agg(
        F.count("*").alias("n_values"),
        F.min("gx").alias("min_gx"),
        F.max("gx").alias("max_gx"),
        F.sum("elev").alias("value_sum"),
    )


def tile_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the staged values to base tiles and return their count and bounding box per tile."""
    cells = granules.explode_cells(staged_granules(spark, data_dir), GRID).withColumns(
        cell_to_tile(GRID)
    )
    return cells.groupBy("x", "y").agg(
        F.count("*").alias("n_values"),
        F.min("cx").alias("min_cx"),
        F.max("cx").alias("max_cx"),
        F.min("cy").alias("min_cy"),
        F.max("cy").alias("max_cy"),
    )


def granule_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four, six or nine base tiles that each file intersects."""
    return granules.cover(read_file_granules(spark, data_dir), GRID).select(
        "path", "x", "y"
    )


def granule_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file by base tile and return each fragment's offset, size and checksum."""
    fragments = granules.split_into_tiles(read_file_granules(spark, data_dir), GRID)
    height = "int(octet_length(heights) div (2 * width)) as height"
    return fragments.selectExpr(
        "path", "x", "y", "left cx", "top cy", "width", height, ELEV_MD5
    )


def elevation_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values per elevation band, treating voids and negative values as sea."""
    cells = granules.explode_cells(staged_granules(spark, data_dir), GRID)
    bands = cells.groupBy(elevation_band("elev").alias("band")).agg(
        F.count("*").alias("n_values"),
        F.min("elev").alias("min_elev"),
        F.max("elev").alias("max_elev"),
    )
    return bands.withColumn("is_sea", F.col("band") == 0)


def elevation_colorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a legend with the cell count and band colour of each distinct land height."""
    return _build_legend(spark, data_dir).withColumns(band_colour("band"))


def elevation_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a legend with the cell count and blended colour of each distinct land height."""
    return _build_legend(spark, data_dir).withColumns(blended_colour("elev", "band"))


def tile_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour and downsample the staged base tiles, returning one row per pixel."""

    def resample_tile(tile: Block) -> Output:
        py, px = np.divmod(np.arange(GRID.image_side**2), GRID.image_side)
        channels = TERRAIN.draw(tile, GRID).reshape(-1, 3).T
        yield Columns(zip(CHANNELS, channels), x=tile.x, y=tile.y, px=px, py=py)

    schema = "x int, y int, px int, py int, r int, g int, b int"
    return Surface(staged_granules(spark, data_dir), GRID).map_tiles(
        resample_tile, schema
    )


def tile_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the base tiles and return the checksum of each image."""
    tiles = render_base_tiles(read_surface_granules(spark, data_dir), GRID)
    return with_checksum(tiles.drop("layer"), GRID)


def pyramid_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parent tiles of the rendered images and return their checksums."""
    base = puts.images_as_tiles(IMAGE_TILES.read(spark, data_dir), GRID)
    return with_checksum(
        ancestors(base, GRID, min_zoom=GRID.base_zoom - 1).drop("layer"), GRID
    )


def pyramid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the full pyramid from the input files and return checksums without storing tiles."""
    return with_checksum(
        render_map(read_surface_granules(spark, data_dir), GRID).drop("layer"), GRID
    )


def tile_encode_png(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each rendered image as a PNG and return its size and decoded pixel checksum."""
    tiles = puts.images_as_tiles(IMAGE_TILES.read(spark, data_dir), GRID)
    return with_checksum(
        tiles.selectExpr("x", "y", "octet_length(png) as png_bytes", "png"), GRID
    )


def tile_store_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rendered images to a new store and list its contents."""
    store = Workspace(spark, out_dir).store()
    store.create(puts.images_as_tiles(IMAGE_TILES.read(spark, data_dir), GRID))
    return compute_tile_checksums(store, "tile_key", "position_path", "put_at")


def tile_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct key in the write log into tile coordinates, or nulls if invalid."""
    logged_keys = TILE_PUTS.read(spark, data_dir).select("tile_key").distinct()
    return logged_keys.withColumns(keys.parse_tile_key("tile_key", GRID))


def tile_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent key and quadrant within the parent for each valid key in the write log."""
    valid_keys = tile_key(spark, data_dir).filter("z is not null")
    parent = keys.parent_key().alias("parent_key")
    quadrant = keys.quadrant().alias("quadrant")
    return valid_keys.select("tile_key", parent, quadrant)


def _build_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    histogram = compute_height_histogram(read_surface_granules(spark, data_dir), GRID)
    return histogram.withColumn("band", elevation_band("elev"))
