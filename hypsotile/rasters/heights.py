"""Serialize height grids for storage in tables and split them along block boundaries."""

from collections.abc import Iterator
from itertools import product

import numpy as np

# Tables and files use the same encoding: big-endian int16, row-major from the north-west corner.
_PACKED_DTYPE = np.dtype(">i2")

# (dy, dx) offsets of a cell's neighbours, ordered north to south, then west to east.
NEIGHBOURS = ((-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1))
SIDE_NEIGHBOURS = ((-1, 0), (0, -1), (0, 1), (1, 0))


def pack(heights: np.ndarray) -> bytes:
    """Serialize a height grid to bytes."""
    return heights.astype(_PACKED_DTYPE).tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """Deserialize a packed grid into an array of the given width."""
    return np.frombuffer(packed, _PACKED_DTYPE).astype(np.int16).reshape(-1, width)


def to_granule_array(heights: bytes | np.ndarray, side: int) -> np.ndarray:
    """Build a granule grid from packed bytes, or from a flat array padded or truncated to fit."""
    if isinstance(heights, bytes):
        return unpack(heights, side)
    values = np.zeros(side * side, np.int16)
    values[: len(heights)] = heights[: values.size]
    return values.reshape(side, side)


def clamp_to_byte(values: np.ndarray) -> np.ndarray:
    """Read negative values as unsigned bytes by adding 256 once, then cap all values at 255."""
    return np.minimum(values, 255) + (values < 0) * np.int16(256)


def cut(
    grid: np.ndarray, west: int, north: int, side: int, halo: int = 0
) -> Iterator[dict]:
    """Split a grid with origin (west, north) into one fragment per overlapping block.

    Blocks are ``side`` cells wide, padded by ``halo`` cells on every side. A fragment's
    ``top`` and ``left`` are its offsets within the padded block.
    """
    column_overlaps = list(_iter_axis_overlaps(west, grid.shape[1], side, halo))
    for y, top, row_slice in _iter_axis_overlaps(north, grid.shape[0], side, halo):
        for x, left, column_slice in column_overlaps:
            fragment = grid[row_slice, column_slice]
            yield dict(
                x=x,
                y=y,
                top=top,
                left=left,
                width=fragment.shape[1],
                heights=pack(fragment),
            )


def iter_overlapping_blocks(
    shape: tuple[int, int], west: int, north: int, side: int, halo: int = 0
) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(x, y)`` block keys that `cut` produces for a grid of this shape."""
    columns = _iter_axis_overlaps(west, shape[1], side, halo)
    rows = _iter_axis_overlaps(north, shape[0], side, halo)
    return product([x for x, _, _ in columns], [y for y, _, _ in rows])


def _iter_axis_overlaps(
    start: int, length: int, side: int, halo: int
) -> Iterator[tuple[int, int, slice]]:
    """Yield (block index, offset in block, source slice) for each overlapping block on one axis."""
    for block in range((start - halo) // side, (start + length - 1 + halo) // side + 1):
        origin = block * side - halo
        overlap_start = max(start, origin)
        overlap_end = min(start + length, origin + side + 2 * halo)
        if overlap_start < overlap_end:
            yield block, overlap_start - origin, slice(
                overlap_start - start, overlap_end - start
            )
