"""Render terrain tiles in the Web Mercator projection."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from hypsotile.grid import Grid
from hypsotile.layers import TERRAIN, HypsometricTint
from hypsotile.operators.granules import FRAGMENT_SCHEMA
from hypsotile.operators.lanes import Lanes, Place, make_max_height_combiner
from hypsotile.operators.pyramid import with_ancestors
from hypsotile.operators.surface import BLOCK_KEYS, FRAGMENT_OFFSET_COLUMNS, map_merged
from hypsotile.operators.tasks import Output, Record
from hypsotile.operators.tiles import TILE_SCHEMA
from hypsotile.rasters import png
from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import iter_overlapping_blocks, cut


def render_mercator_map(
    granules: DataFrame, grid: Grid, layer: HypsometricTint = TERRAIN
) -> DataFrame:
    """Render a Web Mercator tile pyramid, using nearest-neighbour resampling at the finest zoom.

    At zoom 0 the Mercator world is one tile wide instead of two, so the finest zoom is
    ``grid.base_zoom + 1``. Granules are resampled map-side, and only the samples are shuffled.
    """
    zoom = grid.base_zoom + 1

    def get_pixel_window(lat: int, lng: int) -> tuple[int, int, np.ndarray, np.ndarray]:
        """Return a square's top-left world pixel and the granule rows and columns to sample."""
        gx, gy = _map_pixels_to_cells(grid, zoom)
        west, north = grid.gx(lng), grid.gy(lat)
        left, right = np.searchsorted(gx, [west, west + grid.granule_side]).tolist()
        top, bottom = np.searchsorted(gy, [north, north + grid.granule_side]).tolist()
        return left, top, gy[top:bottom] - north, gx[left:right] - west

    def resample_granule(lat: int, lng: int, values: np.ndarray) -> Output:
        left, top, rows, columns = get_pixel_window(lat, lng)
        return cut(values[np.ix_(rows, columns)], left, top, grid.image_side)

    def iter_overlapping_tiles(lat: int, lng: int) -> Iterator[Place]:
        left, top, rows, columns = get_pixel_window(lat, lng)
        return iter_overlapping_blocks(
            (len(rows), len(columns)), left, top, grid.image_side
        )

    def render_tile(fragments: Iterator[Record]) -> Output:
        tile = Block.merge(fragments, grid.image_side)
        image = png.encode(layer.colour(tile.heights))
        yield dict(layer=layer.name, z=zoom, x=tile.x, y=tile.y, png=image)

    samples = map_merged(granules, grid, resample_granule, FRAGMENT_SCHEMA)
    lanes = Lanes.of_squares(granules).reaching(iter_overlapping_tiles)
    base_tiles = lanes.map_groups(
        samples,
        BLOCK_KEYS,
        make_max_height_combiner(*FRAGMENT_OFFSET_COLUMNS),
        render_tile,
        TILE_SCHEMA,
    )
    return with_ancestors(base_tiles, grid, [layer], zoom)


@lru_cache
def _map_pixels_to_cells(grid: Grid, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index ``gx`` for each world pixel column and ``gy`` for each row."""
    world_pixels = grid.image_side << zoom
    centres = (np.arange(world_pixels) + 0.5) / world_pixels
    lats = np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * centres))))
    return grid.gx(360 * centres - 180).astype(int), grid.gy(lats).astype(int)
