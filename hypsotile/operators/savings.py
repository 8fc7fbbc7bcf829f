"""Reduce tile store size through deduplication, uniform tile pruning and indexed colour."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS, ancestor_address
from hypsotile.grid import Grid
from hypsotile.operators.pyramid import explode_ancestors
from hypsotile.operators.skew import broadcast_if_small, with_group_summary
from hypsotile.operators.tasks import Output, Record, map_rows, spread
from hypsotile.operators.tiles import checksum, map_pixels
from hypsotile.rasters import png
from hypsotile.rasters.images import pack_rgb, quantize_colours
from hypsotile.session import materialize

INDEXED_COLOURS = 16
INDEXED_COLUMNS = "colours_before int, squared_error bigint"

# 2 ** 14 HyperLogLog registers give a relative error of about 0.8 percent.
_SKETCH_BITS = 14


def find_canonical_tiles(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Identify duplicate tiles by hashing their pixels.

    Each valid tile gets its ``image_id``, the number of tiles sharing that image, and the key of
    the canonical tile, which is the one with the lowest address.
    """

    def hash_pixels(pixels: np.ndarray) -> dict:
        return dict(
            image_id=hashlib.sha256(pixels.tobytes()).hexdigest(),
            rgb_md5=checksum(pixels),
        )

    rows = tiles.select("tile_key", *ADDRESS, "png")
    hashes = map_pixels(rows, grid, hash_pixels, "image_id string, rgb_md5 string")
    return with_group_summary(
        materialize(hashes.filter("image_id is not null")),
        ["image_id"],
        "tile_key",
        F.count("*").alias("n_sharing"),
        F.min_by("tile_key", F.struct(*ADDRESS)).alias("owner_key"),
    )


def estimate_tile_cardinality(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Count valid tiles per zoom level and estimate their distinct images and colours."""

    def summarise_image(pixels: np.ndarray) -> dict:
        return dict(image=checksum(pixels), colours=np.unique(pack_rgb(pixels)))

    summaries = map_pixels(
        tiles.select("z", "png"),
        grid,
        summarise_image,
        "image string, colours array<int>",
    )
    colours = summaries.select(
        "z", "image", F.posexplode("colours").alias("place", "colour")
    )
    image = F.when(F.col("place") == 0, F.col("image"))
    return colours.groupBy("z").agg(
        F.count(image).alias("n_tiles"),
        F.hll_sketch_estimate(F.hll_sketch_agg(image, _SKETCH_BITS)).alias("n_images"),
        F.hll_sketch_estimate(F.hll_sketch_agg("colour", _SKETCH_BITS)).alias(
            "n_colours"
        ),
    )


def prune_uniform_tiles(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Drop tiles of a single-layer map whose parent's entire subtree is one colour.

    Remaining tiles gain ``flat`` and ``dropped_below``, the number of pruned descendants.
    """

    def get_colour_range(pixels: np.ndarray) -> dict:
        packed = pack_rgb(pixels)
        return dict(low=packed.min(), high=packed.max())

    ranges = materialize(
        map_pixels(tiles, grid, get_colour_range, "low int, high int", keep_png=True)
    )
    subtrees = (
        explode_ancestors(ranges)
        .groupBy(*ADDRESS)
        .agg(
            (F.min("low") == F.max("high")).alias("flat"),
            (F.count("*") - 1).alias("below"),
        )
    )
    uniform = subtrees.filter("flat").select(
        F.struct(*ADDRESS).alias("flat_tile"), "below"
    )
    uniform = broadcast_if_small(uniform, grid.tile_count)
    parent = F.struct(
        *(value.alias(name) for name, value in ancestor_address().items())
    )
    retained = ranges.join(uniform, parent == F.col("flat_tile"), "left_anti")
    return retained.join(
        uniform, F.struct(*ADDRESS) == F.col("flat_tile"), "left"
    ).select(
        *tiles.columns,
        F.isnotnull("flat_tile").alias("flat"),
        F.zeroifnull("below").alias("dropped_below"),
    )


def index_colours(images: DataFrame, grid: Grid) -> DataFrame:
    """Replace ``rgb`` with an indexed ``png`` and report quantization loss in `INDEXED_COLUMNS`."""

    def quantize_image(image: Record) -> Output:
        pixels = np.frombuffer(image.rgb, np.uint8).reshape(grid.image_side, -1, 3)
        indexes, colours = quantize_colours(pixels, INDEXED_COLOURS)
        yield dict(
            image._asdict(),
            png=png.encode_indexed(indexes, colours),
            colours_before=len(np.unique(pack_rgb(pixels))),
            squared_error=((colours[indexes].astype(np.int64) - pixels) ** 2).sum(),
        )

    schema = f"z int, x int, y int, png binary, {INDEXED_COLUMNS}"
    return map_rows(
        spread(images.select(*ADDRESS, "rgb"), ["x", "y"]), quantize_image, schema
    )


def with_indexed_pixels(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Replace a ``png`` from `index_colours` with its ``rgb`` pixels and ``colours_after``."""

    def decode(tile: Record) -> Output:
        pixels = png.decode_indexed(tile.png, grid.image_side)
        colour_count = len(np.unique(pack_rgb(pixels)))
        yield dict(tile._asdict(), rgb=pixels.tobytes(), colours_after=colour_count)

    schema = f"{tiles.drop('png').schema.toDDL()}, rgb binary, colours_after int"
    return map_rows(tiles, decode, schema)
