"""Build tile pyramids, downsampling each zoom from the rounded pixels of the next finer zoom."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.keys import ADDRESS, ancestor_address
from hypsotile.grid import Grid
from hypsotile.layers import TERRAIN, Layer, max_halo
from hypsotile.operators.granules import cover
from hypsotile.operators.skew import broadcast_if_small
from hypsotile.operators.surface import Surface, default_block_zoom
from hypsotile.operators.tasks import (
    Output,
    Record,
    RowsFunction,
    map_partition_groups,
    spread,
)
from hypsotile.operators.tiles import (
    TILE_COLUMNS,
    TILE_SCHEMA,
    decoded,
    render_base_tiles,
)
from hypsotile.rasters import png
from hypsotile.rasters.block import Block

# Each shuffle builds four zooms from groups of 4 ** 4 = 256 tiles (50 MB of full-size pixels).
ZOOMS_PER_SHUFFLE = 4
# Completed tiles pass through in blocks of 2 ** 6 per side, each roughly the size of one file.
_MAX_PASSTHROUGH_ZOOMS = 6
# Tiles with wanted = false are only used to build their parents and are excluded from the output.
_FLAGGED_TILE_SCHEMA = f"{TILE_SCHEMA}, wanted boolean"

Level = dict[tuple[int, int], np.ndarray | None]


def render_map(
    granules: DataFrame, grid: Grid, layers: Sequence[Layer] = (TERRAIN,)
) -> DataFrame:
    """Render the granules as map tiles at every zoom.

    The task that renders a block of base tiles also builds the ancestors contained in that block.
    """
    block_zoom = default_block_zoom(grid)

    def render_block(block: Block) -> Output:
        tiles = list(block.tiles(grid.tile_side))
        for layer in layers:
            level = {(tile.x, tile.y): layer.draw(tile, grid) for tile in tiles}
            yield from _encode_level(level, layer, grid.base_zoom)
            for z in reversed(range(block_zoom, grid.base_zoom)):
                level = build_parent_images(level, layer, grid)
                yield from _encode_level(level, layer, z)

    surface = Surface(granules, grid, halo=max_halo(layers))
    return _build_image_pyramid(
        surface.map(render_block, _FLAGGED_TILE_SCHEMA), grid, layers, block_zoom, 0
    )


def with_ancestors(
    tiles: DataFrame,
    grid: Grid,
    layers: Sequence[Layer] = (TERRAIN,),
    zoom: int | None = None,
    min_zoom: int = 0,
) -> DataFrame:
    """Return the tiles at ``zoom`` (default: base zoom) and their ancestors down to ``min_zoom``.

    A tile with a null or invalid ``png`` is treated as missing. A parent whose children are all
    missing gets a null ``png``.
    """
    return _build_image_pyramid(
        _with_wanted_flag(tiles, wanted=True), grid, layers, zoom, min_zoom
    )


def ancestors(
    tiles: DataFrame,
    grid: Grid,
    layers: Sequence[Layer] = (TERRAIN,),
    zoom: int | None = None,
    min_zoom: int = 0,
) -> DataFrame:
    """Like `with_ancestors`, but exclude the input tiles."""
    return _build_image_pyramid(
        _with_wanted_flag(tiles, wanted=False), grid, layers, zoom, min_zoom
    )


def rerender_changed_tiles(
    changed_squares: DataFrame,
    granules: DataFrame,
    stored_tiles: DataFrame,
    grid: Grid,
    layers: Sequence[Layer],
) -> DataFrame:
    """Re-render only the tiles affected by the changed squares. Deleted tiles get a null ``png``.

    Base tiles are rendered from the granules. Ancestors read their unchanged children from the
    stored tiles, so existing land is never overwritten with sea.
    """
    coverage = cover(changed_squares, grid, max_halo(layers)).withColumn(
        "z", F.lit(grid.base_zoom)
    )
    addresses = coverage.select(*ADDRESS).distinct()
    tombstones = addresses.withColumn(
        "layer", F.explode(F.lit([layer.name for layer in layers]))
    )
    rendered = render_base_tiles(granules, grid, layers, only=addresses)
    base_tiles = _with_wanted_flag(
        rendered.unionByName(tombstones, allowMissingColumns=True), wanted=True
    )
    siblings = _with_wanted_flag(
        _filter_by_addresses(
            _find_siblings(coverage), stored_tiles, 4 * grid.tile_count
        ),
        wanted=False,
    )
    return _build_image_pyramid(
        base_tiles.union(siblings), grid, layers, grid.base_zoom, 0
    )


def rerender_ancestors(
    changed_tiles: DataFrame,
    n_changed: int,
    stored_tiles: DataFrame,
    grid: Grid,
    layer: Layer = TERRAIN,
) -> DataFrame:
    """Re-render only the ancestors of ``n_changed`` base tiles. Deleted ones get a null ``png``.

    Of the layer's stored tiles, only the changed tiles and the siblings at each zoom are shuffled.
    """
    addresses = changed_tiles.select(*ADDRESS)
    max_rows = 4 * grid.base_zoom * n_changed
    children = _filter_by_addresses(
        addresses.union(_find_siblings(addresses)), stored_tiles, max_rows
    )
    tombstones = addresses.withColumn("layer", F.lit(layer.name))
    return ancestors(
        children.unionByName(tombstones, allowMissingColumns=True), grid, [layer]
    )


def _with_wanted_flag(tiles: DataFrame, wanted: bool) -> DataFrame:
    return tiles.selectExpr(*TILE_COLUMNS, f"{wanted} as wanted")


def _build_image_pyramid(
    tiles: DataFrame,
    grid: Grid,
    layers: Sequence[Layer],
    zoom: int | None,
    min_zoom: int,
) -> DataFrame:
    layers_by_name = {layer.name: layer for layer in layers}

    def build_subtree(rows: list[Record], zooms: range) -> Output:
        layer = layers_by_name[rows[0].layer]
        # Deduplicate by address, preferring a rendered tile over a tombstone (null png).
        nulls_first = sorted(rows, key=lambda row: row.png is not None)
        rows_by_address = {(row.z, row.x, row.y): row for row in nulls_first}
        levels: dict[int, Level] = defaultdict(dict)
        for row, pixels in decoded(rows_by_address.values(), grid):
            levels[row.z][row.x, row.y] = pixels
            if row.wanted:
                yield row._asdict()
        for z in zooms:
            parents = build_parent_images(levels.pop(z + 1), layer, grid)
            levels[z] |= parents
            yield from _encode_level(parents, layer, z)

    zoom = grid.base_zoom if zoom is None else zoom
    pyramid = build_pyramid(
        tiles, build_subtree, _FLAGGED_TILE_SCHEMA, zoom, min_zoom, ["layer"]
    )
    return pyramid.filter("wanted").drop("wanted")


def _encode_level(level: Level, layer: Layer, z: int) -> Output:
    for (x, y), pixels in level.items():
        image = None if pixels is None else png.encode(pixels)
        yield dict(layer=layer.name, z=z, x=x, y=y, png=image, wanted=True)


def build_pyramid(
    tiles: DataFrame,
    build_subtree: Callable[[list[Record], range], Output],
    schema: str,
    zoom: int,
    min_zoom: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add zooms ``zoom - 1`` down to ``min_zoom`` to tiles of any type.

    Each shuffle groups tiles by a common ancestor, and ``build_subtree(rows, zooms)`` yields those
    tiles and every zoom up to that ancestor. Completed tiles pass through in spatial groups. This
    keeps the query plan linear, avoids recomputation and leaves the result spatially clustered for
    the writer.
    """
    group_keys = [*keys, "takes_part", "root_z", "root_x", "root_y"]
    for leaf_zoom in range(zoom, min_zoom, -ZOOMS_PER_SHUFFLE):
        root_zoom = max(leaf_zoom - ZOOMS_PER_SHUFFLE, min_zoom)
        in_range_sql = f"z > {root_zoom} and z <= {leaf_zoom}"
        depth_sql = f"if({in_range_sql}, z - {root_zoom}, {_MAX_PASSTHROUGH_ZOOMS})"
        keyed_tiles = tiles.selectExpr(
            "*",
            f"{in_range_sql} as takes_part",
            f"z - {depth_sql} as root_z",
            f"x >> {depth_sql} as root_x",
            f"y >> {depth_sql} as root_y",
        )
        # The last shuffle does little work, so it is sized by bytes to write fewer, larger files.
        keyed_tiles = (
            spread(keyed_tiles, group_keys)
            if root_zoom
            else keyed_tiles.repartition(*group_keys)
        )
        add_ancestors = _make_ancestor_builder(
            build_subtree, range(leaf_zoom - 1, root_zoom - 1, -1)
        )
        tiles = map_partition_groups(keyed_tiles, group_keys, add_ancestors, schema)
    return tiles


def _make_ancestor_builder(
    build_subtree: Callable[[list[Record], range], Output], zooms: range
) -> RowsFunction:
    def add_ancestors(rows: Iterator[Record]) -> Output:
        first = next(rows)
        if first.takes_part:
            return build_subtree([first, *rows], zooms)
        return (row._asdict() for row in chain([first], rows))

    return add_ancestors


def build_parent_images(children: Level, layer: Layer, grid: Grid) -> Level:
    """Downsample one zoom's tiles into parents in memory. Missing children use ``layer.fill``."""
    half_side = grid.image_side // 2
    blank = np.full((grid.image_side, grid.image_side, 3), layer.fill, np.uint8)
    parents: Level = {}
    for (x, y), pixels in children.items():
        parent = parents.setdefault((x // 2, y // 2))
        if pixels is None:
            continue
        if parent is None:
            parent = parents[x // 2, y // 2] = blank.copy()
        top, left = y % 2 * half_side, x % 2 * half_side
        parent[top : top + half_side, left : left + half_side] = layer.halve(pixels)
    return parents


def explode_ancestors(tiles: DataFrame) -> DataFrame:
    """Emit each row at its own address and every ancestor's, with the zoom offset in ``levels``."""
    exploded = tiles.withColumn("levels", F.explode(F.sequence(F.lit(0), "z")))
    return exploded.withColumns(ancestor_address("levels"))


def _find_siblings(changed_tiles: DataFrame) -> DataFrame:
    """Return the unchanged addresses that share a parent with a changed tile or its ancestors."""
    ancestry = explode_ancestors(changed_tiles.select(*ADDRESS)).filter("z > 0")
    candidates = ancestry.withColumn("step", F.explode(F.lit([0, 1, 2, 3]))).selectExpr(
        "z", "x ^ (step & 1) as x", "y ^ (step >> 1) as y", "step = 0 as redrawn"
    )
    siblings = (
        candidates.groupBy(*ADDRESS)
        .agg(F.max("redrawn").alias("redrawn"))
        .filter("not redrawn")
    )
    return siblings.select(*ADDRESS)


def _filter_by_addresses(
    addresses: DataFrame, stored_tiles: DataFrame, max_rows: int
) -> DataFrame:
    return stored_tiles.join(
        broadcast_if_small(addresses, max_rows), ADDRESS, "left_semi"
    )
