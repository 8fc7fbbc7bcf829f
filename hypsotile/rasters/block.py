"""One square piece of the merged surface, as a task sees it."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import Any

import numpy as np

from hypsotile.grid import VOID
from hypsotile.rasters.heights import NEIGHBOURS, unpack


@dataclass(frozen=True)
class Block:
    """A core of ``side`` by ``side`` cells inside a halo of its neighbours' cells.

    With the side of a base tile, ``x`` and ``y`` are that tile's address.

    Attributes:
        values: The greatest value delivered for each cell, a void where there is none.
        covered: Whether a granule lies on each cell.
    """

    x: int
    y: int
    side: int
    halo: int
    values: np.ndarray
    covered: np.ndarray

    @classmethod
    def merge(cls, fragments: Iterable[Any], side: int, halo: int = 0) -> "Block":
        """Fold one or more fragments of the same block together, keeping the greatest values."""
        values = np.full((side + 2 * halo,) * 2, VOID, np.int16)
        covered = np.zeros(values.shape, bool)
        for fragment in fragments:
            piece = unpack(fragment.heights, fragment.width)
            top, left = fragment.top, fragment.left
            place = np.s_[top : top + len(piece), left : left + fragment.width]
            np.maximum(values[place], piece, out=values[place])
            covered[place] = True
        return cls(fragment.x, fragment.y, side, halo, values, covered)

    @property
    def west(self) -> int:
        """``gx`` of the core's first column."""
        return self.x * self.side

    @property
    def north(self) -> int:
        """``gy`` of the core's first row."""
        return self.y * self.side

    @cached_property
    def heights(self) -> np.ndarray:
        """Heights above the sea. Voids, negative values and uncovered cells are 0."""
        return np.maximum(self.values, 0)

    @property
    def exists(self) -> bool:
        """Whether a granule lies on the core, and not only on the halo."""
        return bool(self.core(self.covered).any())

    def core(
        self, raster: np.ndarray | None = None, dy: int = 0, dx: int = 0
    ) -> np.ndarray:
        """The core of a raster, by default the heights, optionally shifted into the halo."""
        raster = self.heights if raster is None else raster
        top, left = self.halo + dy, self.halo + dx
        return raster[top : top + self.side, left : left + self.side]

    def neighbours(self, steps: Sequence[tuple[int, int]] = NEIGHBOURS) -> np.ndarray:
        """The heights next to each core cell, one plane per step."""
        return np.stack([self.core(dy=dy, dx=dx) for dy, dx in steps])

    def rises(self) -> tuple[np.ndarray, np.ndarray]:
        """For each core cell, its eastern minus western and northern minus southern neighbour."""
        return self.core(dx=1) - self.core(dx=-1), self.core(dy=-1) - self.core(dy=1)

    def tiles(self, side: int) -> Iterator["Block"]:
        """The smaller blocks of ``side`` cells that a granule lies on, each with the same halo."""
        count = self.side // side
        extent = side + 2 * self.halo
        for row, column in product(range(count), repeat=2):
            top, left = row * side, column * side
            place = np.s_[top : top + extent, left : left + extent]
            x = self.x * count + column
            y = self.y * count + row
            tile = Block(x, y, side, self.halo, self.values[place], self.covered[place])
            if tile.exists:
                yield tile

    def crop(self, core_raster: np.ndarray, tile: "Block") -> np.ndarray:
        """The part of a raster over this block's core that lies under one of its `tiles`."""
        top = tile.north - self.north
        left = tile.west - self.west
        return core_raster[top : top + tile.side, left : left + tile.side]

    def cells(self, mask: np.ndarray) -> dict[str, np.ndarray]:
        """``gx``, ``gy`` and ``elev`` of the core cells under a mask, row by row."""
        rows, columns = np.nonzero(mask)
        return {
            "gx": self.west + columns,
            "gy": self.north + rows,
            "elev": self.core()[mask],
        }
