"""Render base tiles and convert between PNGs and raw pixels.

Tiles are passed between stages as PNGs, which are much smaller than raw pixels.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from hypsotile.grid import Grid
from hypsotile.layers import TERRAIN, Layer, max_halo
from hypsotile.operators.surface import Surface
from hypsotile.operators.tasks import Output, Record, map_partitions, map_rows
from hypsotile.rasters import png
from hypsotile.rasters.block import Block

TILE_COLUMNS = ["layer", "z", "x", "y", "png"]
TILE_SCHEMA = "layer string, z int, x int, y int, png binary"

_DECODE_BATCH_BYTES = 2 << 20


def render_base_tiles(
    granules: DataFrame,
    grid: Grid,
    layers: Sequence[Layer] = (TERRAIN,),
    only: DataFrame | None = None,
) -> DataFrame:
    """Render all layers of every base tile that overlaps a granule, shuffling heights once.

    ``only`` is an optional DataFrame of distinct ``x``, ``y`` keys selecting the tiles to render.
    """

    def render_tile(tile: Block) -> Output:
        for layer in layers:
            image = png.encode(layer.draw(tile, grid))
            yield dict(
                layer=layer.name, z=grid.base_zoom, x=tile.x, y=tile.y, png=image
            )

    side = None if only is None else grid.tile_side
    return Surface(granules, grid, side, max_halo(layers), only).map_tiles(
        render_tile, TILE_SCHEMA
    )


def encode_images(images: DataFrame, grid: Grid) -> DataFrame:
    """Replace raw ``rgb`` pixels with an encoded ``png``."""

    def encode(row: Record) -> Output:
        fields = row._asdict()
        pixels = np.frombuffer(fields.pop("rgb"), np.uint8).reshape(
            grid.image_side, -1, 3
        )
        yield dict(fields, png=png.encode(pixels))

    return map_rows(images, encode, f"{images.drop('rgb').schema.toDDL()}, png binary")


def decoded(
    rows: Iterable[Record], grid: Grid
) -> Iterator[tuple[Record, np.ndarray | None]]:
    """Within a task, yield each row with its decoded ``png`` pixels, or None if it is invalid."""
    for batch in batched(rows, max(8, _DECODE_BATCH_BYTES // grid.image_bytes)):
        yield from zip(
            batch, png.decode_batch([row.png for row in batch], grid.image_side)
        )


def map_pixels(
    tiles: DataFrame,
    grid: Grid,
    function: Callable[[np.ndarray], dict],
    schema: str,
    keep_png: bool = False,
) -> DataFrame:
    """Replace ``png`` with columns computed from its pixels, or nulls if the PNG is invalid."""

    def derive_columns(rows: Iterator[Record]) -> Output:
        for row, pixels in decoded(rows, grid):
            yield row._asdict() if pixels is None else row._asdict() | function(pixels)

    passthrough = tiles if keep_png else tiles.drop("png")
    return map_partitions(
        tiles, derive_columns, f"{passthrough.schema.toDDL()}, {schema}"
    )


def with_pixels(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Replace ``png`` with its raw ``rgb`` pixels, or null if the PNG is invalid."""
    return map_pixels(
        tiles, grid, lambda pixels: {"rgb": pixels.tobytes()}, "rgb binary"
    )


def with_checksum(
    tiles: DataFrame, grid: Grid, output_col: str = "rgb_md5", keep_png: bool = False
) -> DataFrame:
    """Replace ``png`` with the checksum of its pixels, or null if the PNG is invalid."""
    schema = f"{output_col} string"
    return map_pixels(
        tiles, grid, lambda pixels: {output_col: checksum(pixels)}, schema, keep_png
    )


def checksum(pixels: np.ndarray) -> str:
    """Return the MD5 of the raw pixels. Unlike a hash of the PNG, it is encoder-independent."""
    return hashlib.md5(pixels.tobytes(), usedforsecurity=False).hexdigest()
