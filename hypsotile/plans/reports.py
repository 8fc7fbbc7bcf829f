"""Reports on a landing folder and on the outputs of the ingest and render jobs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hypsotile.functions.keys import ADDRESS
from hypsotile.operators.tiles import checksum, map_pixels
from hypsotile.palette import SEA_COLOUR
from hypsotile.rasters.images import pack_rgb
from hypsotile.sources.landing import read_folder
from hypsotile.sources.staging import Staging
from hypsotile.sources.tile_store import TileStore


def describe_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and checksum of every file under a folder."""
    files = read_folder(spark, folder)
    return files.selectExpr(
        "path", "file_name", "length", "md5(content) as content_md5"
    )


def describe_staging(staging: Staging) -> DataFrame:
    """List staged paths with their square and checksum, and rejected paths with the reason."""
    staged = staging.read().selectExpr(
        "path", "'staged' as status", "lat", "lng", "md5(heights) as elev_md5"
    )
    rejected = staging.quarantine.read().selectExpr("path", "reason as status")
    return staged.unionByName(rejected, allowMissingColumns=True)


def describe_map(store: TileStore) -> DataFrame:
    """Return the pure sea pixel count and checksum of each stored terrain tile."""

    def compute_tile_stats(pixels: np.ndarray) -> dict:
        is_sea = pack_rgb(pixels) == pack_rgb(np.array(SEA_COLOUR))
        return dict(sea_pixels=np.count_nonzero(is_sea), rgb_md5=checksum(pixels))

    tiles = store.tiles().select("tile_key", *ADDRESS, "png")
    return map_pixels(
        tiles, store.grid, compute_tile_stats, "sea_pixels int, rgb_md5 string"
    )
