"""Land height distribution statistics: histograms, quantiles, class breaks and samples."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypsotile.functions.heights import elevation_band
from hypsotile.grid import MAX_GROUND_HEIGHT, MAX_HEIGHT, Grid
from hypsotile.operators.surface import BLOCK_KEYS, Surface, default_block_side
from hypsotile.operators.tasks import Columns, Output, Record, map_partitions
from hypsotile.palette import BANDS, Palette
from hypsotile.rasters.block import Block
from hypsotile.rasters.clustering import find_optimal_breaks
from hypsotile.rasters.hashing import splitmix64
from hypsotile.rasters.nodes import encode_nodes


def compute_height_quantiles(
    granules: DataFrame,
    grid: Grid,
    zoom: int,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute land height quantiles for each tile at a zoom level.

    Heights are 16-bit integers, so an exact per-tile histogram is as compact as a quantile sketch.
    """
    span = grid.span(zoom)
    side = min(span, default_block_side(grid))

    def count_heights(block: Block) -> Output:
        counts = np.bincount(block.heights[block.heights > 0])
        heights = np.flatnonzero(counts)
        tile_coords = dict(x=block.west // span, y=block.north // span)
        yield Columns(tile_coords, elev=heights, cells=counts[heights])

    partials = Surface(granules, grid, side).map(
        count_heights, "x int, y int, elev int, cells int"
    )
    histogram = partials.groupBy(*BLOCK_KEYS, "elev").agg(F.sum("cells").alias("cells"))
    tile_window = Window.partitionBy(*BLOCK_KEYS)
    total = F.sum("cells")
    cumulative = histogram.withColumns(
        {
            "up_to": total.over(tile_window.orderBy("elev")),
            "land_cells": total.over(tile_window),
        }
    )
    return (
        cumulative.withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(
            "percent * land_cells between 100 * (up_to - cells) + 1 and 100 * up_to"
        )
        .select(*BLOCK_KEYS, "percent", "land_cells", "elev")
    )


def compute_height_histogram(granules: DataFrame, grid: Grid) -> DataFrame:
    """Count the land ``cells`` at each ``elev``, returning at most 32,767 rows."""

    def count_heights(blocks: Iterator[Block]) -> Output:
        counts = np.zeros(MAX_HEIGHT + 1, np.int64)
        for block in blocks:
            block_counts = np.bincount(block.heights[block.heights > 0])
            counts[: len(block_counts)] += block_counts
        heights = np.flatnonzero(counts)
        yield Columns(elev=heights, cells=counts[heights])

    partials = Surface(granules, grid).scan(count_heights, "elev int, cells bigint")
    return partials.groupBy("elev").agg(F.sum("cells").alias("cells"))


def compute_height_classes(
    granules: DataFrame, grid: Grid, class_count: int = 5
) -> DataFrame:
    """Split valid ground heights into classes that minimise the within-class sum of squares.

    Spark aggregates the cells into a histogram of at most 8,999 rows, which is solved exactly.
    """

    def compute_classes(rows: Iterator[Record]) -> Output:
        heights, counts = np.array(sorted(rows), np.int64).reshape(-1, 2).T
        if len(heights):
            starts = find_optimal_breaks(heights, counts, class_count)
            sizes = np.add.reduceat(counts, starts)
            yield Columns(
                class_no=np.arange(len(starts)) + 1,
                min_elev=heights[starts],
                max_elev=np.maximum.reduceat(heights, starts),
                cells=sizes,
                mean_elev=np.add.reduceat(heights * counts, starts) / sizes,
            )

    histogram = compute_height_histogram(granules, grid).filter(
        F.col("elev") <= MAX_GROUND_HEIGHT
    )
    schema = "class_no int, min_elev int, max_elev int, cells bigint, mean_elev double"
    return map_partitions(histogram.repartition(1), compute_classes, schema)


def sample_bands(
    granules: DataFrame,
    grid: Grid,
    size: int = 500,
    seed: int = 0,
    palette: Palette = BANDS,
) -> DataFrame:
    """Uniformly sample up to ``size`` land cells per band, each with its sampling ``weight``.

    Uses bottom-k sampling on a hash of the cell coordinates. Each task keeps only its local
    bottom k, and the sample does not depend on partitioning.
    """

    def sample_partition(blocks: Iterator[Block]) -> Output:
        band_table = palette.band_table()
        samplers = defaultdict(lambda: _BottomKSampler(size))
        for block in blocks:
            cells = block.cells(block.heights > 0)
            hashes = splitmix64(
                splitmix64(encode_nodes(cells["gx"], cells["gy"])) + np.uint64(seed)
            )
            hashed_cells = {"lot": hashes.view(np.int64), **cells}
            bands = band_table.take(cells["elev"])
            for band in np.flatnonzero(np.bincount(bands)):
                samplers[band].enter(hashed_cells, bands == band)
        return (sampler.result() for sampler in samplers.values())

    schema = "lot bigint, gx int, gy int, elev int, cells bigint"
    partition_samples = Surface(granules, grid).scan(sample_partition, schema)
    candidates = partition_samples.withColumn("band", elevation_band("elev", palette))
    band_window = Window.partitionBy("band")
    cell_count = F.sum("cells").over(band_window)
    ranked = candidates.withColumns(
        {
            "place": F.row_number().over(band_window.orderBy("lot")),
            "weight": cell_count / F.least(cell_count, F.lit(size)),
        }
    )
    return ranked.filter(F.col("place") <= size).select(
        "gx", "gy", "elev", "band", "weight"
    )


class _BottomKSampler:
    """Tracks the cells with the smallest hashes and the number of cells seen within a task."""

    def __init__(self, size: int) -> None:
        self._size = size
        self._entered = 0
        self._cutoff = np.iinfo(np.int64).max
        self._winners: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(0, np.int64)
        )

    def enter(self, cells: dict[str, np.ndarray], mask: np.ndarray) -> None:
        self._entered += np.count_nonzero(mask)
        candidates = np.flatnonzero(mask & (cells["lot"] <= self._cutoff))
        merged = {
            name: np.append(self._winners[name], cells[name][candidates])
            for name in cells
        }
        bottom_k = np.argsort(merged["lot"])[: self._size]
        self._winners = {name: values[bottom_k] for name, values in merged.items()}
        if len(bottom_k) == self._size:
            self._cutoff = self._winners["lot"][-1]

    def result(self) -> Columns:
        """Return the sample. ``cells`` holds the total seen in the first row and 0 elsewhere."""
        counts = np.zeros_like(self._winners["lot"])
        counts[0] = self._entered
        return Columns(self._winners, cells=counts)
