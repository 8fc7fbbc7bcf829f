"""Column expressions that normalize packed grids and map elevations to bands and colours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hypsotile.functions.columns import ColumnLike, column, div
from hypsotile.grid import Grid
from hypsotile.palette import BANDS, BLEND_CEILING, Palette

CHANNELS = ("r", "g", "b")


def normalize_granule_bytes(
    content: ColumnLike, grid: Grid, padding: int = 0
) -> Column:
    """Pad or truncate file content to exactly one grid of big-endian 16-bit elevations.

    A trailing odd byte and extra values are dropped; missing values are filled with ``padding``.
    """
    content = column(content)
    even_length = F.octet_length(content).bitwiseAND(-2)
    pad_bytes = F.lit(padding.to_bytes(2, signed=True))
    return F.rpad(F.substring(content, 1, even_length), grid.granule_bytes, pad_bytes)


def elevation_band(elev: ColumnLike, palette: Palette = BANDS) -> Column:
    """Return the zero-based band index of an elevation."""
    elev = column(elev)
    return sum(
        ((elev > upper_bound).cast("int") for upper_bound in palette.tops), F.lit(0)
    )


def packed_colour(band: ColumnLike, palette: Palette = BANDS) -> Column:
    """Return a band's colour packed as 65536 * r + 256 * g + b."""
    return F.lit([r << 16 | g << 8 | b for r, g, b in palette.colours])[column(band)]


def band_colour(band: ColumnLike, palette: Palette = BANDS) -> dict[str, Column]:
    """Return the ``r``, ``g`` and ``b`` channels of a band's colour."""
    channel_values = zip(*palette.colours)
    return {
        name: F.lit(list(values))[column(band)]
        for name, values in zip(CHANNELS, channel_values)
    }


def blended_colour(
    elev: ColumnLike, band: ColumnLike, palette: Palette = BANDS
) -> dict[str, Column]:
    """Interpolate ``r``, ``g`` and ``b`` by elevation between the previous band and this one."""
    band = column(band)
    prev_band = F.greatest(band - 1, F.lit(0))
    bounds = F.lit([*palette.tops, BLEND_CEILING])
    lower = bounds[prev_band]
    upper = bounds[prev_band + 1]
    clamped = F.least(column(elev), F.lit(BLEND_CEILING))
    low_rgb = band_colour(prev_band, palette)
    high_rgb = band_colour(band, palette)
    return {
        name: div(
            low_rgb[name] * (upper - clamped) + high_rgb[name] * (clamped - lower),
            upper - lower,
        )
        for name in CHANNELS
    }
