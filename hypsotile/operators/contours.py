"""Coastlines and elevation band contours, as individual segments or a vector tile pyramid."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from hypsotile.grid import Grid
from hypsotile.operators.pyramid import build_pyramid
from hypsotile.operators.surface import Surface
from hypsotile.operators.tasks import Columns, Output, Record
from hypsotile.palette import BANDS
from hypsotile.rasters import vector_tile
from hypsotile.rasters.block import Block
from hypsotile.rasters.lines import Lines, join, simplify, trace_contours

# Maximum line displacement per zoom level, as a fraction of tile size: half a pixel at 256 pixels.
SIMPLIFY_TOLERANCE = 1 / 512

_TILE_SCHEMA = (
    "z int, x int, y int, n_lines int, n_points int, mvt binary, "
    "levels array<bigint>, sizes array<bigint>, points binary"
)


def extract_segments(
    granules: DataFrame, grid: Grid, levels: Sequence[int] = BANDS.tops
) -> DataFrame:
    """Return one row per contour segment with its base tile, level and endpoints in cell units."""

    def extract_tile_segments(tile: Block) -> Output:
        segments = trace_contours(tile, levels)
        endpoints = segments.points.view(float).reshape(-1, 4).T
        endpoint_columns = zip(("start_gx", "start_gy", "end_gx", "end_gy"), endpoints)
        yield Columns(endpoint_columns, x=tile.x, y=tile.y, level=segments.levels)

    schema = "x int, y int, level int, start_gx double, start_gy double, end_gx double, end_gy double"
    return Surface(granules, grid, halo=1).map_tiles(extract_tile_segments, schema)


def vector_tiles(
    granules: DataFrame, grid: Grid, levels: Sequence[int] = BANDS.tops
) -> DataFrame:
    """Build an ``mvt`` for every tile that contains a contour, at every zoom level.

    Each parent merges and re-simplifies its children's lines, so tile size does not grow with the
    area covered. Endpoints on a tile boundary are preserved, so lines align exactly across
    adjacent tiles.
    """

    def build_tile(z: int, x: int, y: int, segments: Lines) -> Output:
        span = grid.span(z)
        lines = simplify(join(segments), SIMPLIFY_TOLERANCE * span)
        if len(lines.sizes):
            counts = dict(n_lines=len(lines.sizes), n_points=len(lines.points))
            mvt = vector_tile.encode(lines, complex(x, y) * span, span)
            packed = lines._replace(points=lines.points.tobytes())
            yield dict(packed._asdict() | counts, z=z, x=x, y=y, mvt=mvt)

    def build_base_tile(tile: Block) -> Output:
        return build_tile(grid.base_zoom, tile.x, tile.y, trace_contours(tile, levels))

    def build_zoom_levels(rows: list[Record], zooms: range) -> Output:
        tiles = [
            record._asdict() for record in sorted(rows, key=lambda row: (row.y, row.x))
        ]
        yield from tiles
        for z in zooms:
            lines_by_parent = defaultdict(list)
            for tile in tiles:
                lines = Lines(
                    tile["levels"],
                    tile["sizes"],
                    np.frombuffer(tile["points"], complex),
                )
                lines_by_parent[tile["x"] // 2, tile["y"] // 2].append(lines)
            outputs = (
                build_tile(z, x, y, Lines.concatenate(parts))
                for (x, y), parts in lines_by_parent.items()
            )
            tiles = [tile for output in outputs for tile in output]
            yield from tiles

    base = Surface(granules, grid, halo=1, cpu_bound=True).map_tiles(
        build_base_tile, _TILE_SCHEMA
    )
    return build_pyramid(base, build_zoom_levels, _TILE_SCHEMA, grid.base_zoom).drop(
        *Lines._fields
    )
