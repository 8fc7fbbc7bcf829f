"""Load colour palettes from a table."""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.heights import CHANNELS
from hypsotile.layers import HypsometricTint
from hypsotile.palette import Palette


def iter_palette_layers(steps_df: DataFrame) -> Iterator[HypsometricTint]:
    """Lazily yield one layer per ``palette`` from rows of ``min_elev``, ``r``, ``g`` and ``b``.

    The lowest step also applies to all elevations below it. Channels are clamped to 0-255.
    """
    channels = (F.greatest(F.least(name, F.lit(255)), F.lit(0)) for name in CHANNELS)
    colours_df = steps_df.select(
        "palette", "min_elev", F.array(*channels).alias("colour")
    )
    sorted_df = colours_df.repartition("palette").sortWithinPartitions(
        "palette", "min_elev"
    )
    for name, group in groupby(sorted_df.toLocalIterator(), attrgetter("palette")):
        colours = {step.min_elev: tuple(step.colour) for step in group}
        upper_bounds = tuple(min_elev - 1 for min_elev in colours)[1:]
        yield HypsometricTint(name, Palette(upper_bounds, tuple(colours.values())))
