"""Interpolate scattered elevation measurements into granules so survey data can be mapped."""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.functions.cells import (
    explode_block_range,
    position_to_cell,
    is_valid_position,
)
from hypsotile.functions.names import is_valid_square
from hypsotile.grid import MAX_GROUND_HEIGHT, MIN_GROUND_HEIGHT, VOID, Grid
from hypsotile.operators.granules import SQUARE
from hypsotile.operators.mosaics import as_granules
from hypsotile.operators.tasks import Output, Record, map_rows, spread
from hypsotile.rasters.heights import pack


def grid_points(points: DataFrame, grid: Grid, radius: int = 5) -> DataFrame:
    """Build one granule per square within range of any point, with the point count as ``n_points``.

    A point contributes to cells less than ``radius`` from its own, including across squares, with
    weight ``radius**2 - distance**2``. Each cell gets the weighted mean, or is void if no point is
    in range. Measurements and means are rounded half up to whole metres. Duplicate points are
    counted once, and points with an invalid position or an out-of-range elevation are dropped.

    Points are pre-aggregated per cell, so the work per square is bounded by its size regardless of
    point density.
    """
    side, halo = grid.granule_side, radius - 1
    if not 0 <= halo <= side:
        raise ValueError(f"radius must lie in 1..{side + 1}, not {radius}")
    width = side + 2 * halo

    def interpolate(square: Record) -> Output:
        cell_totals = np.zeros((2, width * width), np.int64)
        indices, *sums = square.cells.reshape(-1, 3).T
        cell_totals[:, indices] = sums
        total, weight = _weighted_sums(cell_totals.reshape(2, width, width), radius)
        means = (2 * total + weight) // np.maximum(2 * weight, 1)
        yield dict(square._asdict(), heights=pack(np.where(weight > 0, means, VOID)))

    flat_index = (F.col("row") + halo) * width + F.col("column") + halo
    square_cells = spread(
        _explode_to_squares_in_radius(_sum_points_by_cell(points, grid), side, radius),
        SQUARE,
    )
    squares = square_cells.groupBy(*SQUARE).agg(
        F.sum("n_points").alias("n_points"),
        F.flatten(F.collect_list(F.array(flat_index, "metres", "n_points"))).alias(
            "cells"
        ),
    )
    schema = "lat int, lng int, n_points bigint, heights binary"
    return as_granules(map_rows(squares, interpolate, schema))


def _sum_points_by_cell(points: DataFrame, grid: Grid) -> DataFrame:
    elev = F.col("measured_elev")
    valid_points = points.filter(
        is_valid_position()
        & (elev >= MIN_GROUND_HEIGHT)
        & (elev < MAX_GROUND_HEIGHT + 1)
    )
    # Avoid floor(elev + 0.5), which incorrectly rounds up the largest double below 0.5.
    metres = F.floor(elev) + (elev - F.floor(elev) >= 0.5).cast("int")
    binned_points = valid_points.withColumns(
        {**position_to_cell(grid), "metres": metres}
    )
    cells = (
        binned_points.select("point_id", "gx", "gy", "metres")
        .distinct()
        .groupBy("gx", "gy")
    )
    return cells.agg(F.sum("metres").alias("metres"), F.count("*").alias("n_points"))


def _explode_to_squares_in_radius(
    cells: DataFrame, side: int, radius: int
) -> DataFrame:
    """Explode each cell into one row per square in range, with its local ``row`` and ``column``."""

    def distance_to_square(name: str) -> Column:
        return F.greatest(-F.col(name), F.col(name) - (side - 1), F.lit(0))

    for cell_col, offset_col, square_col in (
        ("gx", "column", "lng"),
        ("gy", "row", "lat"),
    ):
        # Shift the origin by one square to keep indices non-negative.
        shifted = F.col(cell_col) + side
        square_index = explode_block_range(
            shifted - (radius - 1), shifted + radius - 1, side
        )
        cells = cells.withColumn(square_col, square_index)
        cells = cells.withColumn(offset_col, shifted - F.col(square_col) * side)
    candidates = cells.withColumns(
        {"lat": 91 - F.col("lat"), "lng": F.col("lng") - 181}
    )
    in_radius = (
        distance_to_square("row") ** 2 + distance_to_square("column") ** 2 < radius**2
    )
    return candidates.filter(is_valid_square(*SQUARE) & in_radius)


def _weighted_sums(planes: np.ndarray, radius: int) -> np.ndarray:
    """Convolve each plane with the weight kernel, dropping the halo of ``radius - 1`` cells."""
    halo = radius - 1
    side = planes.shape[-1] - 2 * halo
    sums = np.zeros((len(planes), side, side), np.int64)
    for top, left in product(range(2 * halo + 1), repeat=2):
        if (weight := radius**2 - (top - halo) ** 2 - (left - halo) ** 2) > 0:
            sums += weight * planes[:, top : top + side, left : left + side]
    return sums
