"""Trace, merge and simplify contour lines within one tile.

Points are complex numbers, with cell (gx, gy) located at ``gx + gy * 1j``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hypsotile.rasters.block import Block

# The corners of a 2x2 block of cells, clockwise from the north-west.
_CORNER_STEPS = ((0, 0), (0, 1), (1, 1), (1, 0))
_CORNERS = np.array([complex(dx, dy) for dy, dx in _CORNER_STEPS])


class Lines(NamedTuple):
    """Polylines stored as a level and point count per line, plus one flat array of points."""

    levels: np.ndarray
    sizes: np.ndarray
    points: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence["Lines"]) -> "Lines":
        """Concatenate one or more collections of lines."""
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def firsts(self) -> np.ndarray:
        """The index of each line's first point."""
        return self.sizes.cumsum() - self.sizes

    @property
    def lasts(self) -> np.ndarray:
        """The index of each line's last point."""
        return self.sizes.cumsum() - 1

    def keep_points(self, mask: np.ndarray) -> "Lines":
        """Filter points by a boolean mask, retaining every line."""
        sizes = np.diff(mask.cumsum()[self.lasts], prepend=0)
        return Lines(self.levels, sizes, self.points[mask])

    def keep_lines(self, mask: np.ndarray) -> "Lines":
        """Filter lines by a boolean mask."""
        return Lines(
            self.levels[mask], self.sizes[mask], self.points[mask.repeat(self.sizes)]
        )


def trace_contours(tile: Block, levels: Sequence[int]) -> Lines:
    """Trace segments 0.5 m above each level by marching squares, with high ground on the left.

    The tile needs a halo. Each crossing is interpolated from the lower of its two cells, so
    adjoining segments have bit-identical endpoints, even across tiles.
    """
    corners = tile.neighbours(_CORNER_STEPS)
    is_covered = np.all(
        [tile.core(tile.covered, *offset) for offset in _CORNER_STEPS], axis=0
    )
    thresholds = np.array(levels)[:, None, None]
    has_crossing = (
        is_covered
        & (corners.min(axis=0) <= thresholds)
        & (corners.max(axis=0) > thresholds)
    )
    level_indexes, rows, columns = np.nonzero(has_crossing)
    heights = corners[:, rows, columns]
    level = thresholds.ravel()[level_indexes]
    is_above = heights > level

    # Going clockwise, each segment connects a rising edge to the next falling edge.
    low, square = np.nonzero(~is_above & np.roll(is_above, -1, axis=0))
    opposite_above = is_above[(low + 2) % 4, square]
    last_high = (
        low + 1 + opposite_above + (opposite_above & is_above[(low + 3) % 4, square])
    )
    origins = (tile.west + columns + 1j * (tile.north + rows))[square]

    def interpolate_crossing(lower: np.ndarray, higher: np.ndarray) -> np.ndarray:
        low_height = heights[lower, square]
        high_height = heights[higher, square]
        fraction = (level[square] + 0.5 - low_height) / (high_height - low_height)
        return (
            origins + _CORNERS[lower] + fraction * (_CORNERS[higher] - _CORNERS[lower])
        )

    endpoints = [
        interpolate_crossing(low, (low + 1) % 4),
        interpolate_crossing((last_high + 1) % 4, last_high % 4),
    ]
    return Lines(
        level[square], np.full(len(square), 2), np.stack(endpoints, axis=1).ravel()
    )


def join(lines: Lines) -> Lines:
    """Merge lines of the same level wherever one starts at another's endpoint."""
    levels = lines.levels.tolist()
    index_by_start = dict(
        zip(zip(levels, lines.points[lines.firsts].tolist()), range(len(levels)))
    )
    successors = [
        index_by_start.get(end)
        for end in zip(levels, lines.points[lines.lasts].tolist())
    ]
    successor_set = set(successors)
    order = []
    heads = []
    unvisited = set(range(len(levels)))
    # Traverse open chains from their heads first; any remaining lines form closed rings.
    for current in sorted(unvisited, key=successor_set.__contains__):
        if current in unvisited:
            heads.append(len(order))
        while current in unvisited:
            unvisited.remove(current)
            order.append(current)
            current = successors[current]
    if not order:
        return lines
    counts = lines.sizes[order] - 1
    counts[heads] += 1
    indexes = np.arange(counts.sum()) + (
        lines.lasts[order] + 1 - counts.cumsum()
    ).repeat(counts)
    return Lines(
        lines.levels[order][heads],
        np.add.reduceat(counts, heads),
        lines.points[indexes],
    )


def simplify(lines: Lines, tolerance: float) -> Lines:
    """Apply vectorized Douglas-Peucker, preserving endpoints and dropping degenerate rings."""
    points = lines.points
    keep_mask = np.zeros(len(points), bool)
    keep_mask[lines.firsts] = keep_mask[lines.lasts] = True
    while not keep_mask.all():
        anchors = np.flatnonzero(keep_mask)
        span = keep_mask.cumsum() - 1
        distances = distance_to_segment(
            points, points[anchors[span]], points[anchors[span + ~keep_mask]]
        )
        is_split_point = (distances > tolerance) & (
            distances == np.maximum.reduceat(distances, anchors)[span]
        )
        if not is_split_point.any():
            break
        keep_mask |= is_split_point
    simplified = lines.keep_points(keep_mask)
    return simplified.keep_lines(
        (simplified.sizes > 3) | (points[lines.firsts] != points[lines.lasts])
    )


def distance_to_segment(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to its corresponding segment."""
    directions = ends - starts
    offsets = points - starts
    projections = np.divide(
        offsets, directions, out=np.zeros_like(offsets), where=directions != 0
    ).real
    return abs(offsets - projections.clip(0, 1) * directions)
