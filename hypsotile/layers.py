"""Map layers that render elevations to pixels and downsample them for the parent zoom level."""

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np

from hypsotile.grid import Grid
from hypsotile.palette import BANDS, Colour, Palette
from hypsotile.rasters import images
from hypsotile.rasters.block import Block


@dataclass(frozen=True)
class Layer(ABC):
    """A named terrain rendering style. One tile store can hold many layers."""

    name: str
    # Number of cells beyond the tile border that rendering requires.
    halo: ClassVar[int] = 0

    @property
    @abstractmethod
    def fill(self) -> Colour:
        """The fill colour for missing tiles."""

    @abstractmethod
    def draw(self, tile: Block, grid: Grid) -> np.ndarray:
        """Render a base tile to RGB pixels."""

    def halve(self, pixels: np.ndarray) -> np.ndarray:
        """Downsample a tile by a factor of two, to one quadrant of its parent."""
        return images.halve(pixels)


@dataclass(frozen=True)
class HypsometricTint(Layer):
    """Elevation tint, applied before downsampling so that colours are averaged, not elevations."""

    palette: Palette = BANDS
    blend: bool = False

    @property
    def fill(self) -> Colour:
        return self.palette.colours[bisect_left(self.palette.tops, 0)]

    def draw(self, tile: Block, grid: Grid) -> np.ndarray:
        return images.downsample(self.colour(tile.core()), grid.image_side)

    def colour(self, heights: np.ndarray) -> np.ndarray:
        """Look up the colour of each elevation."""
        return self._colours.take(heights, axis=0)

    @cached_property
    def _colours(self) -> np.ndarray:
        return (
            self.palette.blended_colours()
            if self.blend
            else self.palette.flat_colours()
        )


@dataclass(frozen=True)
class Hillshade(Layer):
    """Greyscale shaded relief, lit from the north-west at an altitude of 45 degrees."""

    halo: ClassVar[int] = 1

    @property
    def fill(self) -> Colour:
        return (180, 180, 180)

    def draw(self, tile: Block, grid: Grid) -> np.ndarray:
        dz_dx, dz_dy = (rise / (2 * grid.cell_metres) for rise in tile.rises())
        shade = (
            255
            * (0.5 * dz_dx - 0.5 * dz_dy + 0.5**0.5)
            / np.sqrt(1 + dz_dx**2 + dz_dy**2)
        )
        grey = (np.maximum(shade, 0) + 0.5).astype(np.uint8)
        return images.downsample(grey[:, :, None], grid.image_side).repeat(3, axis=2)


@dataclass(frozen=True)
class EncodedHeights(Layer):
    """Elevations encoded in RGB pixels as 256 * r + g - 32768 metres.

    Downsampling averages the elevations, not the encoded bytes.
    """

    _OFFSET: ClassVar[int] = 32768

    @property
    def fill(self) -> Colour:
        return (self._OFFSET >> 8, 0, 0)

    def draw(self, tile: Block, grid: Grid) -> np.ndarray:
        return self._encode(
            images.downsample(tile.core()[:, :, None], grid.image_side)[:, :, 0]
        )

    def halve(self, pixels: np.ndarray) -> np.ndarray:
        return self._encode(images.halve(self.heights(pixels)))

    def heights(self, pixels: np.ndarray) -> np.ndarray:
        """Decode a tile's pixels to elevations."""
        return 256 * pixels[:, :, 0].astype(np.int32) + pixels[:, :, 1] - self._OFFSET

    def _encode(self, heights: np.ndarray) -> np.ndarray:
        high_byte, low_byte = np.divmod(heights.astype(np.int32) + self._OFFSET, 256)
        return np.stack([high_byte, low_byte, np.zeros_like(low_byte)], axis=2).astype(
            np.uint8
        )


def max_halo(layers: Iterable[Layer]) -> int:
    """Return the halo needed to render all the given layers from the same tiles."""
    return max(layer.halo for layer in layers)


TERRAIN = HypsometricTint("terrain")
GRADIENT = HypsometricTint("gradient", blend=True)
HILLSHADE = Hillshade("hillshade")
HEIGHTS = EncodedHeights("heights")

STANDARD_LAYERS = {
    layer.name: layer for layer in (TERRAIN, GRADIENT, HILLSHADE, HEIGHTS)
}
