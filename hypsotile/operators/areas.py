"""Spatial joins of user-drawn polygons with the elevation surface and map tiles.

Areas are equi-joined to rasters on the blocks or tiles that their bounding boxes overlap. Popular
locations put many areas on the same block, so these joins are salted to handle the skew.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.cells import (
    explode_block_range,
    position_to_cell,
    is_valid_position,
    tile_span_at_zoom,
)
from hypsotile.functions.columns import ColumnLike, div
from hypsotile.functions.keys import ADDRESS, tile_key
from hypsotile.grid import MAX_HEIGHT, Grid
from hypsotile.layers import TERRAIN, Layer
from hypsotile.operators.granules import cover
from hypsotile.operators.pyramid import explode_ancestors
from hypsotile.operators.skew import add_salts, broadcast_if_small, salted_join
from hypsotile.operators.surface import (
    BLOCK_KEYS,
    Surface,
    map_cogrouped_blocks,
    default_block_side,
)
from hypsotile.operators.tasks import Output, Record, map_groups, spread
from hypsotile.operators.tiles import checksum, decoded
from hypsotile.rasters import png
from hypsotile.rasters.block import Block
from hypsotile.rasters.polygons import find_interior_spans

AREAS_PER_SALT = 1000
SNAPSHOT_PIXELS = 256

_EDGES = ("west", "north", "east", "south")


def with_bounding_box(areas: DataFrame, grid: Grid) -> DataFrame:
    """Keep areas with at least three vertices, all valid, and add their bounding box in cells."""
    all_vertices_valid = F.forall(
        "outline", lambda vertex: is_valid_position(vertex["lat"], vertex["lng"])
    )
    north_west = position_to_cell(
        grid, F.array_max("outline.lat"), F.array_min("outline.lng")
    )
    south_east = position_to_cell(
        grid, F.array_min("outline.lat"), F.array_max("outline.lng")
    )
    bbox = dict(zip(_EDGES, (*north_west.values(), *south_east.values())))
    return areas.filter((F.size("outline") >= 3) & all_vertices_valid).withColumns(bbox)


def outlines_per_block(bboxes: DataFrame, grid: Grid, side: int) -> DataFrame:
    """Explode the output of `with_bounding_box` into one row per area and overlapping block.

    ``lats`` and ``lngs`` hold only the vertices needed for that block. They enclose the same cells
    of the block as the full outline.
    """
    west, north = F.col("x") * side, F.col("y") * side
    row_outline = _trim_outline(
        "lat", grid.centre_lat(north + side), grid.centre_lat(north - 1)
    )
    column_outline = _trim_outline(
        "lng", grid.centre_lng(west - 1), grid.centre_lng(west + side)
    )
    return (
        bboxes.withColumn("y", explode_block_range("north", "south", side))
        .withColumn("outline", row_outline)
        .withColumn("x", explode_block_range("west", "east", side))
        .withColumn("outline", column_outline)
        .selectExpr(
            "area_id", *BLOCK_KEYS, "outline.lat as lats", "outline.lng as lngs"
        )
    )


def height_stats(areas: DataFrame, granules: DataFrame, grid: Grid) -> DataFrame:
    """Compute zonal statistics for each valid area, using the even-odd rule.

    Returns the covered and land cell counts and the minimum, maximum and mean land elevation.
    """

    def compute_block_stats(block: Block, block_areas: Iterator[Record]) -> Output:
        lats = grid.centre_lat(block.north + np.arange(block.side))
        lngs = grid.centre_lng(block.west + np.arange(block.side))
        heights = np.append(block.heights, np.int16(0))
        land_heights = np.where(heights > 0, heights, MAX_HEIGHT)
        cell_metrics = dict(
            covered_cells=block.covered, land_cells=heights > 0, elev_sum=heights
        )
        prefix_sums = {
            name: np.append(0, values.cumsum()) for name, values in cell_metrics.items()
        }
        for area in block_areas:
            if (spans := find_interior_spans(area.lats, area.lngs, lats, lngs)).size:
                yield dict(
                    {
                        name: np.diff(prefix_sum[spans]).sum()
                        for name, prefix_sum in prefix_sums.items()
                    },
                    area_id=area.area_id,
                    min_elev=np.minimum.reduceat(land_heights, spans.ravel())[
                        ::2
                    ].min(),
                    max_elev=np.maximum.reduceat(heights, spans.ravel())[::2].max(),
                )

    side = default_block_side(grid)
    valid_areas_df = with_bounding_box(areas, grid)
    covered_blocks_df = cover(granules, grid, side=side).select(*BLOCK_KEYS).distinct()
    covered_blocks_df = broadcast_if_small(covered_blocks_df, grid.block_count(side))
    area_blocks_df = outlines_per_block(valid_areas_df, grid, side).join(
        covered_blocks_df, BLOCK_KEYS, "left_semi"
    )
    surface = Surface(granules, grid)
    area_blocks_df, fragments_df = add_salts(
        area_blocks_df, surface.fragments, BLOCK_KEYS, "area_id", AREAS_PER_SALT
    )
    schema = (
        "area_id bigint, covered_cells bigint, land_cells bigint, elev_sum bigint, "
        "min_elev int, max_elev int"
    )
    partial_stats_df = map_cogrouped_blocks(
        fragments_df,
        side,
        area_blocks_df,
        compute_block_stats,
        schema,
        surface.lanes,
        [*BLOCK_KEYS, "salt"],
    )
    zero_counts_df = valid_areas_df.selectExpr(
        "area_id", "0L as covered_cells", "0L as land_cells"
    )
    has_land = F.sum("land_cells") > 0
    return (
        partial_stats_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("area_id")
        .agg(
            F.sum("covered_cells").alias("covered_cells"),
            F.sum("land_cells").alias("land_cells"),
            F.when(has_land, F.min("min_elev")).alias("min_elev"),
            F.when(has_land, F.max("max_elev")).alias("max_elev"),
            F.when(has_land, F.sum("elev_sum") / F.sum("land_cells")).alias(
                "mean_elev"
            ),
        )
    )


def served_tiles(areas: DataFrame, stored_tiles: DataFrame, grid: Grid) -> DataFrame:
    """Resolve each tile in an area's bounding box and zoom range to the stored tile that serves it.

    A tile that is not stored falls back to its nearest stored ancestor.
    """
    bboxes_df = spread(with_bounding_box(areas, grid), ["area_id"])
    all_zooms_df = bboxes_df.withColumn("z", F.explode(_zoom_levels(grid)))
    area_zooms_df = all_zooms_df.filter(
        "z between coalesce(min_zoom, z) and coalesce(max_zoom, z)"
    )
    area_tiles_df = _explode_blocks(area_zooms_df, tile_span_at_zoom("z", grid)).select(
        "area_id", *ADDRESS
    )

    # Deduplicate so that each tile is resolved once, however many areas request it.
    distinct_tiles_df = (
        area_tiles_df.select(*ADDRESS).distinct().withColumn("wanted_key", tile_key())
    )
    tile_sizes_df = stored_tiles.select(
        *ADDRESS, F.octet_length("png").cast("bigint").alias("size_bytes")
    )
    nearest_stored_df = (
        explode_ancestors(distinct_tiles_df)
        .join(
            broadcast_if_small(tile_sizes_df.filter(_is_on_map(grid)), grid.tile_count),
            ADDRESS,
        )
        .groupBy(F.col("wanted_key").alias("tile_key"))
        .agg(
            F.max(F.struct("z", tile_key().alias("served_key"), "size_bytes")).alias(
                "best"
            )
        )
        .select("tile_key", "best.served_key", "best.size_bytes")
    )
    tile_keys_df = area_tiles_df.select("area_id", tile_key().alias("tile_key"))
    served_df = tile_keys_df.join(
        broadcast_if_small(nearest_stored_df, grid.tile_count), "tile_key", "left"
    )
    return served_df.select("area_id", "tile_key", "served_key", "size_bytes")


def snapshots(
    areas: DataFrame,
    tiles: DataFrame,
    grid: Grid,
    layer: Layer = TERRAIN,
    max_pixels: int = SNAPSHOT_PIXELS,
) -> DataFrame:
    """Render each area's bounding box at the highest zoom level that fits within ``max_pixels``."""
    side = grid.image_side

    def edge_to_pixel(edge: str, zoom: ColumnLike) -> Column:
        return div(F.col(edge).cast("bigint") * side, tile_span_at_zoom(zoom, grid))

    def fits_at_zoom(zoom: Column) -> Column:
        west, north, east, south = (edge_to_pixel(edge, zoom) for edge in _EDGES)
        return (F.greatest(east - west, south - north) < max_pixels) | (zoom == 0)

    def stitch_tiles(rows: Iterator[Record]) -> Output:
        decoded_tiles = list(decoded(rows, grid))
        area = decoded_tiles[0][0]
        first_x, left = divmod(area.west, side)
        first_y, top = divmod(area.north, side)
        shape = (
            area.south // side - first_y + 1,
            side,
            area.east // side - first_x + 1,
            side,
            3,
        )
        canvas = np.full(shape, layer.fill, np.uint8)
        for tile, pixels in decoded_tiles:
            if pixels is not None:
                canvas[tile.y - first_y, :, tile.x - first_x] = pixels
        width = area.east - area.west + 1
        height = area.south - area.north + 1
        image = canvas.reshape(shape[0] * side, -1, 3)[
            top : top + height, left : left + width
        ]
        metadata = dict(area_id=area.area_id, z=area.z, width=width, height=height)
        yield dict(metadata, rgb_md5=checksum(image), png=png.encode(image))

    area_zooms_df = with_bounding_box(areas, grid).withColumn(
        "z", F.array_max(F.filter(_zoom_levels(grid), fits_at_zoom))
    )
    pixel_bboxes_df = area_zooms_df.select(
        "area_id", "z", *(edge_to_pixel(edge, "z").alias(edge) for edge in _EDGES)
    )
    images_df = tiles.select(*ADDRESS, "png")
    area_tiles_df = _explode_blocks(pixel_bboxes_df, side)
    area_images_df = salted_join(
        area_tiles_df, images_df, ADDRESS, "area_id", "left", AREAS_PER_SALT
    )
    schema = "area_id bigint, z int, width int, height int, rgb_md5 string, png binary"
    return map_groups(area_images_df, ["area_id"], stitch_tiles, schema)


def _explode_blocks(bboxes: DataFrame, side: ColumnLike) -> DataFrame:
    """Explode each row into one row per block (``x``, ``y``) that its bounding box overlaps."""
    with_x_df = bboxes.withColumn("x", explode_block_range("west", "east", side))
    return with_x_df.withColumn("y", explode_block_range("north", "south", side))


def _trim_outline(axis: str, low: Column, high: Column) -> Column:
    """Reduce each run of outline vertices below ``low`` or above ``high`` to its endpoints."""

    def is_needed(_: Column, index: Column) -> Column:
        prev_coord, coord, next_coord = (
            F.get("outline", index + offset)[axis] for offset in (-1, 0, 1)
        )
        all_below = (prev_coord < low) & (coord < low) & (next_coord < low)
        all_above = (prev_coord > high) & (coord > high) & (next_coord > high)
        return ~(all_below | all_above).eqNullSafe(True)

    return F.filter("outline", is_needed)


def _zoom_levels(grid: Grid) -> Column:
    return F.sequence(F.lit(0), F.lit(grid.base_zoom))


def _is_on_map(grid: Grid) -> Column:
    span = tile_span_at_zoom("z", grid)
    return (F.col("x") <= div(grid.width, span)) & (
        F.col("y") <= div(grid.height, span)
    )
