"""Predict a cell's height from its eight neighbours, to fill single-cell voids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.grid import MAX_GROUND_HEIGHT, VOID, Grid
from hypsotile.operators.surface import Surface
from hypsotile.operators.tasks import Columns, Output, Record, map_rows
from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import NEIGHBOURS
from hypsotile.session import materialize

_NUM_FEATURES = len(NEIGHBOURS)
_SCHEMA = (
    "moments array<double>, gx array<bigint>, gy array<bigint>, elev array<smallint>, "
    "around array<smallint>"
)


def is_test_cell(gx: np.ndarray, gy: np.ndarray) -> np.ndarray:
    """Return a mask of evenly spaced cells that are held out from training for evaluation."""
    return (gx + 10 * gy) % 101 == 0


def predict_voids(granules: DataFrame, grid: Grid) -> DataFrame:
    """Predict heights for voids and test cells whose neighbours all have valid land heights.

    The model is linear in the neighbours' deviations from their mean. A single pass over the
    surface computes the normal equations and extracts the cells to predict.
    """

    def extract_features(block: Block) -> Output:
        is_valid = (block.heights > 0) & (block.heights <= MAX_GROUND_HEIGHT)
        has_valid_neighbours = np.all(
            [block.core(is_valid, dy, dx) for dy, dx in NEIGHBOURS], axis=0
        )
        offsets = np.arange(block.side)
        is_test = is_test_cell(block.west + offsets, block.north + offsets[:, None])
        is_void = block.core(block.covered & (block.values == VOID))
        predict_mask = has_valid_neighbours & (is_void | block.core(is_valid) & is_test)
        train_mask = has_valid_neighbours & block.core(is_valid) & ~is_test
        neighbours = block.neighbours()
        moments = _moments(neighbours[:, train_mask], block.core()[train_mask])
        yield dict(
            block.cells(predict_mask),
            around=neighbours[:, predict_mask].ravel(),
            moments=moments.ravel(),
        )

    blocks_df = materialize(
        Surface(granules, grid, halo=1).map(extract_features, _SCHEMA)
    )
    moment_sums_df = blocks_df.select(F.posexplode("moments")).groupBy("pos").sum("col")
    moments = np.zeros((_NUM_FEATURES, _NUM_FEATURES + 1))
    for index, total in moment_sums_df.collect():
        moments.flat[index] = total
    # Ridge regularization shrinks towards the neighbour mean, the fallback without training data.
    weights = np.linalg.solve(moments[:, :-1] + np.eye(_NUM_FEATURES), moments[:, -1])

    def predict(block: Record) -> Output:
        neighbours = block.around.reshape(_NUM_FEATURES, -1)
        cleaned = _replace_outliers(neighbours)
        cleaned_mean = cleaned.mean(axis=0)
        model_elev = cleaned_mean + weights @ (cleaned - cleaned_mean)
        neighbour_mean = neighbours.mean(axis=0)
        predicted_elev = model_elev if weights.any() else neighbour_mean
        yield Columns(
            block._asdict(),
            neighbour_mean=neighbour_mean,
            predicted_elev=predicted_elev,
        )

    schema = "gx int, gy int, elev int, neighbour_mean double, predicted_elev double"
    return map_rows(blocks_df.drop("moments"), predict, schema).selectExpr(
        "gx",
        "gy",
        "if(elev = 0, 'void', 'test') as kind",
        "nullif(elev, 0) as elev",
        "neighbour_mean",
        "predicted_elev",
    )


def _moments(neighbours: np.ndarray, heights: np.ndarray) -> np.ndarray:
    """Compute the normal equations, normalizing each sample so that no outlier can dominate."""
    deviations = np.vstack([neighbours, heights]) - neighbours.mean(axis=0)
    scaled = deviations[:-1] / (
        _NUM_FEATURES + np.einsum("ij,ij->j", deviations, deviations)
    )
    return scaled @ deviations.T


def _replace_outliers(neighbours: np.ndarray) -> np.ndarray:
    """Replace each outlier with the opposite neighbour's height reflected about the median.

    Falls back to the median if the opposite neighbour is also an outlier.
    """
    sorted_heights = np.sort(neighbours, axis=0).astype(float)
    median = sorted_heights[3:5].mean(axis=0)
    iqr = sorted_heights[5] - sorted_heights[2]
    is_outlier = abs(neighbours - median) > 20 + 6 * iqr
    replacements = np.where(is_outlier[::-1], median, 2 * median - neighbours[::-1])
    return np.where(is_outlier, replacements, neighbours)
