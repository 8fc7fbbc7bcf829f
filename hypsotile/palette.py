"""Altitude bands and the colours used to render them."""

from dataclasses import dataclass

import numpy as np

from hypsotile.grid import MAX_HEIGHT

Colour = tuple[int, int, int]

# Height at which the gradient of the open-ended top band reaches that band's colour.
BLEND_CEILING = 9000


@dataclass(frozen=True)
class Palette:
    """Bands of consecutive heights, each with a colour.

    Attributes:
        tops: Inclusive upper bounds of all bands but the open-ended last one, in ascending order.
        colours: One colour per band.
    """

    tops: tuple[int, ...]
    colours: tuple[Colour, ...]

    def __post_init__(self) -> None:
        if len(self.colours) != len(self.tops) + 1:
            raise ValueError("a palette needs one more colour than band tops")
        if list(self.tops) != sorted(set(self.tops)):
            raise ValueError("band tops must rise")

    def band_table(self) -> np.ndarray:
        """Return a lookup table from height, starting at 0, to band index."""
        return np.searchsorted(self.tops, np.arange(MAX_HEIGHT + 1))

    def flat_colours(self) -> np.ndarray:
        """Return a lookup table from height, starting at 0, to band colour."""
        return np.array(self.colours, np.uint8)[self.band_table()]

    def blended_colours(self) -> np.ndarray:
        """Like `flat_colours`, but interpolate each band from the colour of the band below."""
        table = self.flat_colours()
        edges = (*self.tops, BLEND_CEILING)
        for bottom, top, bottom_rgb, top_rgb in zip(
            edges, edges[1:], self.colours, self.colours[1:]
        ):
            heights = np.arange(max(bottom + 1, 0), top + 1)
            weighted_sum = np.outer(top - heights, bottom_rgb) + np.outer(
                heights - bottom, top_rgb
            )
            table[heights] = weighted_sum // (top - bottom)
        return table


SEA_COLOUR = (0, 75, 255)

# The standard terrain bands: sea, grass, swamp, rock, cappuccino and snow.
BANDS = Palette(
    tops=(0, 200, 600, 2000, 3500),
    colours=(
        SEA_COLOUR,
        (0, 179, 0),
        (119, 119, 60),
        (115, 77, 38),
        (204, 153, 102),
        (242, 242, 242),
    ),
)
