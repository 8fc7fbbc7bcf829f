"""Column expressions for ``z/x/y`` tile keys and ancestor tile addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hypsotile.functions.columns import ColumnLike, column, shift_right
from hypsotile.grid import Grid

ADDRESS = ["z", "x", "y"]

_KEY_PATTERN = r"\A(0|[1-9][0-9]*)/(0|[1-9][0-9]*)/(0|[1-9][0-9]*)\z"


def tile_key(z: ColumnLike = "z", x: ColumnLike = "x", y: ColumnLike = "y") -> Column:
    """Format a tile address as a decimal ``z/x/y`` key without zero padding."""
    return F.concat_ws("/", column(z), column(x), column(y))


def is_valid_tile_index(index: ColumnLike, grid: Grid) -> Column:
    """Check that x or y is non-negative and has no more digits than the grid's last tile column."""
    max_digits = len(str(grid.width // grid.tile_side))
    return column(index).between(0, 10**max_digits - 1)


def parse_tile_key(key: ColumnLike, grid: Grid) -> dict[str, Column]:
    """Parse a key into ``z``, ``x`` and ``y``.

    All are null if the key is out of range or does not exactly match the `tile_key` format.
    """
    z, x, y = (
        F.regexp_extract(column(key), _KEY_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    is_valid = (
        (z <= grid.base_zoom)
        & is_valid_tile_index(x, grid)
        & is_valid_tile_index(y, grid)
    )
    return {
        "z": F.when(is_valid, z),
        "x": F.when(is_valid, x),
        "y": F.when(is_valid, y),
    }


def ancestor_address(levels: ColumnLike = 1) -> dict[str, Column]:
    """Return ``z``, ``x`` and ``y`` of the ancestor tile ``levels`` levels up the pyramid."""
    return {
        "z": F.col("z") - column(levels),
        "x": shift_right("x", levels),
        "y": shift_right("y", levels),
    }


def parent_key() -> Column:
    """Return the parent tile's key, or null at zoom 0."""
    return F.when(F.col("z") > 0, tile_key(**ancestor_address()))


def quadrant() -> Column:
    """Return the tile's quadrant within its parent: 0 NW, 1 NE, 2 SW, 3 SE, or null at zoom 0."""
    return F.when(F.col("z") > 0, F.col("x") % 2 + 2 * (F.col("y") % 2))
