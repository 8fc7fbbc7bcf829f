"""Scanline rasterization of a polygon over one block of cells."""

import numpy as np


def find_interior_spans(
    vertex_lats: np.ndarray,
    vertex_lngs: np.ndarray,
    row_lats: np.ndarray,
    column_lngs: np.ndarray,
) -> np.ndarray:
    """Find the spans of cells whose centres are inside a polygon, using the even-odd rule.

    Each span is a half-open [start, end) range of row-major cell indexes. An edge crosses
    a row if exactly one of its endpoints is strictly north of it.
    """
    current = np.arange(len(vertex_lats))
    previous = current - 1
    # Orient edges south to north so that rounding does not depend on the winding order.
    south = np.where(vertex_lats[current] < vertex_lats[previous], current, previous)
    north = current + previous - south
    rows_above = np.searchsorted(-row_lats, -vertex_lats, side="right")
    counts = rows_above[south] - rows_above[north]

    south = south.repeat(counts)
    north = north.repeat(counts)
    rows = rows_above[south] + np.arange(len(south)) - counts.cumsum().repeat(counts)
    lat_offset = row_lats[rows] - vertex_lats[south]
    delta_lng = vertex_lngs[north] - vertex_lngs[south]
    delta_lat = vertex_lats[north] - vertex_lats[south]
    columns = np.searchsorted(
        column_lngs, vertex_lngs[south] + lat_offset * delta_lng / delta_lat
    )
    spans = np.sort(rows * len(column_lngs) + columns).reshape(-1, 2)
    return spans[spans[:, 0] < spans[:, 1]]
