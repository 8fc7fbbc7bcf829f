"""Encode cells as graph nodes. A node ID is an integer that sorts by ``gy`` and then ``gx``.

The bits above the coordinates hold an optional tag, which becomes the primary sort key.
"""

from typing import NamedTuple

import numpy as np

# Sentinel node representing all sea cells.
SEA_NODE = -1

_BITS = 24
_MASK = (1 << _BITS) - 1


def encode_nodes(
    gx: np.ndarray, gy: np.ndarray, tag: np.ndarray | int = 0
) -> np.ndarray:
    """Encode cell coordinates as node IDs. Cells just outside the global grid are supported."""
    return (np.int64(tag) << _BITS | np.int64(gy) + 1) << _BITS | np.int64(gx) + 1


def decode_coordinates(nodes: np.ndarray) -> dict[str, np.ndarray]:
    """Extract ``gx`` and ``gy`` from node IDs."""
    return {"gx": (nodes & _MASK) - 1, "gy": (nodes >> _BITS & _MASK) - 1}


def decode_tags(nodes: np.ndarray) -> np.ndarray:
    """Extract the tags from node IDs."""
    return nodes >> 2 * _BITS


class Box(NamedTuple):
    """A square bounding box of cells, with inclusive column and row bounds."""

    west: int
    north: int
    east: int
    south: int

    @classmethod
    def of_block(cls, x: int, y: int, side: int, overlap: int = 0) -> "Box":
        """Return a block's bounding box, extended by ``overlap`` cells to the west and north."""
        west, north = x * side, y * side
        return cls(west - overlap, north - overlap, west + side - 1, north + side - 1)

    def depth(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's signed distance to the border in cells: 0 on it, negative outside."""
        gx, gy = decode_coordinates(nodes).values()
        x_distance = np.minimum(gx - self.west, self.east - gx)
        return np.minimum(x_distance, np.minimum(gy - self.north, self.south - gy))
