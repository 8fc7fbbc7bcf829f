"""Parse and format elevation file names like ``N44W001.hgt``, which identify one-degree squares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hypsotile.functions.columns import ColumnLike, column
from hypsotile.grid import LATITUDES, LONGITUDES

_NAME_LENGTH = 11
# Anchor with \z because $ would also accept a trailing newline.
_NAME_PATTERN = r"(?i)[NS][0-9]{2}[EW][0-9]{3}\.hgt\z"


def is_valid_square(lat: ColumnLike, lng: ColumnLike) -> Column:
    """Return whether integer coordinates identify a square on the grid."""
    lat_in_range = column(lat).between(LATITUDES[0], LATITUDES[-1])
    return lat_in_range & column(lng).between(LONGITUDES[0], LONGITUDES[-1])


def parse_square_coords(path: ColumnLike) -> dict[str, Column]:
    """Parse ``lat`` and ``lng`` from a path's suffix, ignoring case. Both are null if invalid."""
    name = F.substring(column(path), -_NAME_LENGTH, _NAME_LENGTH)
    signed_name = F.translate(name, "NnEeSsWw", "++++----")
    lat = F.substring(signed_name, 1, 3).try_cast("int")
    lng = F.substring(signed_name, 4, 4).try_cast("int")
    is_valid = name.rlike(_NAME_PATTERN) & is_valid_square(lat, lng)
    return {"lat": F.when(is_valid, lat), "lng": F.when(is_valid, lng)}


def format_file_name(lat: ColumnLike = "lat", lng: ColumnLike = "lng") -> Column:
    """Return the canonical file name of a square."""
    lat, lng = column(lat), column(lng)
    north_south = F.when(lat < 0, "S").otherwise("N")
    east_west = F.when(lng < 0, "W").otherwise("E")
    return F.format_string(
        "%s%02d%s%03d.hgt", north_south, F.abs(lat), east_west, F.abs(lng)
    )
