"""Build small granule DataFrames from arrays."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hypsotile.grid import Grid
from hypsotile.operators import granules
from tests.support import sample_world

# As in the production grid, granule and tile sides are coprime and pixels cover fractional cells.
TINY_GRID = Grid(granule_side=13, image_side=4)

Square = tuple[int, int, np.ndarray]


def format_granule_name(lat: int, lng: int) -> str:
    return f"{'NS'[lat < 0]}{abs(lat):02d}{'EW'[lng < 0]}{abs(lng):03d}.hgt"


def split_into_squares(
    heights: np.ndarray, lat: int, lng: int, grid: Grid = TINY_GRID
) -> list[Square]:
    """Split a height array into granule-sized squares, with the north-west one at (lat, lng)."""
    side = grid.granule_side
    return [
        (
            lat - top // side,
            lng + left // side,
            heights[top : top + side, left : left + side],
        )
        for top in range(0, heights.shape[0], side)
        for left in range(0, heights.shape[1], side)
    ]


def make_file_rows(
    squares: Iterable[Square], folder: str = "lot", modification_time: float = 1
) -> list[tuple]:
    return [
        sample_world.make_file_row(
            f"{folder}-{index}/{format_granule_name(lat, lng)}",
            modification_time,
            values,
        )
        for index, (lat, lng, values) in enumerate(squares)
    ]


def create_granules_df(
    spark: SparkSession,
    squares: Iterable[Square],
    grid: Grid = TINY_GRID,
    folder: str = "lot",
) -> DataFrame:
    files_df = spark.createDataFrame(
        sample_world.make_table("height_files", make_file_rows(squares, folder))
    )
    return granules.from_files(files_df, grid)
