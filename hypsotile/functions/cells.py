"""Column expressions that map coordinates to grid cells and cells to tiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hypsotile.functions.columns import ColumnLike, column, div
from hypsotile.grid import EARTH_RADIUS_KM, Grid


def is_valid_position(lat: ColumnLike = "lat", lng: ColumnLike = "lng") -> Column:
    """Return whether the coordinates are in range. Null and NaN yield false, never null."""
    in_range = column(lat).between(-90, 90) & column(lng).between(-180, 180)
    return in_range.eqNullSafe(True)


def position_to_cell(
    grid: Grid, lat: ColumnLike = "lat", lng: ColumnLike = "lng"
) -> dict[str, Column]:
    """Return ``gx`` and ``gy`` of the cell containing a position, or nulls if it is invalid."""
    is_valid = is_valid_position(lat, lng)
    return {
        "gx": F.floor(F.when(is_valid, grid.gx(column(lng)))).cast("int"),
        "gy": F.floor(F.when(is_valid, grid.gy(column(lat)))).cast("int"),
    }


def cell_to_tile(
    grid: Grid, gx: ColumnLike = "gx", gy: ColumnLike = "gy"
) -> dict[str, Column]:
    """Return a cell's base tile ``x``, ``y`` and its offset ``cx``, ``cy`` within that tile."""
    gx = column(gx)
    gy = column(gy)
    side = grid.tile_side
    return {"x": div(gx, side), "y": div(gy, side), "cx": gx % side, "cy": gy % side}


def explode_block_range(
    first: ColumnLike, last: ColumnLike, block_size: ColumnLike
) -> Column:
    """Explode the inclusive range ``first`` to ``last`` into one row per block it overlaps."""
    return F.explode(F.sequence(div(first, block_size), div(last, block_size)))


def tile_span_at_zoom(zoom: ColumnLike, grid: Grid) -> Column:
    """Return a tile's side length in cells, for a zoom level that may vary per row."""
    return F.call_function(
        "shiftleft", F.lit(grid.tile_side), grid.base_zoom - column(zoom)
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two ``lat``/``lng`` structs, null if either is null."""
    lat_term = F.sin(F.radians(end["lat"] - start["lat"]) / 2) ** 2
    lng_term = F.sin(F.radians(end["lng"] - start["lng"]) / 2) ** 2
    half_chord = F.sqrt(
        lat_term
        + F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"])) * lng_term
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
