"""Mosaic granules by maximum height and retile the resulting surface into square blocks.

Rasters are scanned once and shuffled once. Before the shuffle, each task merges its granules for
a one-degree square and crops the result to the blocks it overlaps, so padding and duplicates are
not shuffled. After it, a task merges each block's fragments incrementally and passes the block to
the caller's function. Blocks overlapping a hot square are pre-aggregated across several `Lanes`.
A halo lets neighbourhood operations cross block edges without a second shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame

from hypsotile.grid import Grid
from hypsotile.operators.granules import FRAGMENT_SCHEMA, SQUARE
from hypsotile.operators.lanes import Lanes, Place, make_max_height_combiner
from hypsotile.operators.skew import broadcast_if_small
from hypsotile.operators.tasks import (
    Output,
    Record,
    RowsFunction,
    map_partitions,
    map_partition_groups,
)
from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import iter_overlapping_blocks, cut, to_granule_array
from hypsotile.session import get_target_parallelism, get_shuffle_partitions

BLOCK_KEYS = ["x", "y"]
WIDE_BLOCK_CELLS = 512
# Within a block, fragments from the same square have the same offsets.
FRAGMENT_OFFSET_COLUMNS = ("top", "left")


class Surface:
    """A mosaic of granule heights, split into blocks ``side`` cells wide with a ``halo``.

    Args:
        side: Defaults to `default_block_side`, so a block holds a whole number of base tiles.
        only: A DataFrame of distinct ``x``, ``y`` keys selecting the blocks to process.
        cpu_bound: Whether blocks are expensive enough to repartition over all cores (see `spread`).
    """

    def __init__(
        self,
        granules: DataFrame,
        grid: Grid,
        side: int | None = None,
        halo: int = 0,
        only: DataFrame | None = None,
        cpu_bound: bool = False,
    ) -> None:
        side = side or default_block_side(grid)

        def crop(lat: int, lng: int, values: np.ndarray) -> Output:
            return cut(values, grid.gx(lng), grid.gy(lat), side, halo)

        def iter_block_keys(lat: int, lng: int) -> Iterable[Place]:
            return iter_overlapping_blocks(
                (grid.granule_side,) * 2, grid.gx(lng), grid.gy(lat), side, halo
            )

        self.side = side
        self.halo = halo
        self._cpu_bound = cpu_bound
        self._tile_side = grid.tile_side
        self.lanes = Lanes.of_squares(granules).reaching(iter_block_keys)
        self.fragments = map_merged(granules, grid, crop, FRAGMENT_SCHEMA)
        if only is not None:
            selected_keys = broadcast_if_small(
                only.select(*BLOCK_KEYS), grid.block_count(side)
            )
            self.fragments = self.fragments.join(selected_keys, BLOCK_KEYS, "left_semi")

    def map(self, function: Callable[[Block], Output], schema: str) -> DataFrame:
        """Apply a function to every block that overlaps a granule."""

        def process_blocks(blocks: Iterator[Block]) -> Output:
            return (
                item for block in blocks if block.exists for item in function(block)
            )

        return self.scan(process_blocks, schema)

    def map_tiles(self, function: Callable[[Block], Output], schema: str) -> DataFrame:
        """Apply a function to every base tile that overlaps a granule."""
        side = self._tile_side

        def process_block(block: Block) -> Output:
            return (item for tile in block.tiles(side) for item in function(tile))

        return self.map(process_block, schema)

    def scan(
        self, function: Callable[[Iterator[Block]], Output], schema: str
    ) -> DataFrame:
        """Apply a function to each partition's blocks, including those with only halo coverage."""
        side, halo = self.side, self.halo

        def process_partition(rows: Iterator[Record]) -> Output:
            groups = groupby(rows, attrgetter(*BLOCK_KEYS))
            return function(Block.merge(group, side, halo) for _, group in groups)

        sorted_dfs = (df.sortWithinPartitions(*BLOCK_KEYS) for df in self.gathered)
        return reduce(
            DataFrame.union,
            (map_partitions(df, process_partition, schema) for df in sorted_dfs),
        )

    def map_with(
        self,
        notes: DataFrame,
        function: Callable[[Block, Record], Output],
        schema: str,
        how: str = "inner",
    ) -> DataFrame:
        """Like `map`, but also pass the matching row from ``notes`` (at most one per block).

        If ``notes`` derives from this surface, Spark reuses the existing shuffle output. With
        ``how="left"``, unmatched blocks get nulls.
        """
        side, halo = self.side, self.halo

        def process_group(rows: Iterator[Record]) -> Output:
            first = next(rows)
            if (block := Block.merge(chain([first], rows), side, halo)).exists:
                yield from function(block, first)

        notes, keys = self.lanes.joinable(notes, BLOCK_KEYS), self.lanes.exchange_keys(
            BLOCK_KEYS
        )
        joined_dfs = (df.join(notes.hint("merge"), keys, how) for df in self.gathered)
        return reduce(
            DataFrame.union,
            (
                map_partition_groups(df, BLOCK_KEYS, process_group, schema)
                for df in joined_dfs
            ),
        )

    @cached_property
    def gathered(self) -> list[DataFrame]:
        """Fragments partitioned by block: one DataFrame for regular blocks, one for any hot ones."""
        spark = self.fragments.sparkSession
        # With fewer partitions than the shuffle default, the join in map_with would shuffle again.
        use_all_cores = self._cpu_bound and get_target_parallelism(
            spark
        ) >= get_shuffle_partitions(spark)
        combiner = make_max_height_combiner(*FRAGMENT_OFFSET_COLUMNS)
        return self.lanes.gather(
            self.fragments, BLOCK_KEYS, combiner, cpu_bound=use_all_cores
        )


def default_block_zoom(grid: Grid) -> int:
    """Return the zoom level whose tiles are large enough to amortize per-block overhead."""
    candidate_zooms = (
        z for z in range(grid.base_zoom) if grid.span(z) <= WIDE_BLOCK_CELLS
    )
    return min(candidate_zooms, default=grid.base_zoom)


def default_block_side(grid: Grid) -> int:
    """Return the side length in cells of a tile at `default_block_zoom`."""
    return grid.span(default_block_zoom(grid))


def square_of_block(block: Block) -> dict[str, int]:
    """Return the ``lat`` and ``lng`` of a one-degree block."""
    return {"lat": 90 - block.y, "lng": block.x - 180}


def map_cogrouped_blocks(
    fragments: DataFrame,
    side: int,
    probe_rows: DataFrame,
    function: Callable[[Block, Iterator[Record]], Output],
    schema: str,
    lanes: Lanes,
    keys: Sequence[str] = BLOCK_KEYS,
) -> DataFrame:
    """Cogroup blocks with ``probe_rows`` by key and apply a function to each block with matches.

    The block is merged first, then its matching rows are streamed to the function. If those rows
    are also fragments, ``lanes`` should cover both surfaces.
    """

    def process_group(rows: Iterator[Record]) -> Output:
        block = None
        for is_probe, group in groupby(rows, attrgetter("visiting")):
            if not is_probe:
                block = Block.merge(group, side)
            elif block:
                yield from function(block, group)

    # The flag is null for fragments, so they sort before the probe rows.
    flagged = probe_rows.selectExpr("*", "true as visiting")
    combined = fragments.unionByName(flagged, allowMissingColumns=True)
    combiner = make_max_height_combiner("visiting", *FRAGMENT_OFFSET_COLUMNS)
    return lanes.map_groups(
        combined, keys, combiner, process_group, schema, order=["visiting"]
    )


def map_merged(
    granules: DataFrame,
    grid: Grid,
    function: Callable[[int, int, np.ndarray], Output],
    schema: str,
) -> DataFrame:
    """Apply ``function(lat, lng, values)`` to each square's cell-wise maximum within a partition.

    A square can appear in several partitions, so downstream code must merge by maximum again.
    Rows with null heights are skipped.
    """

    def merge(rows: Iterator[Record]) -> tuple[int, int, np.ndarray]:
        first = next(rows)
        values = to_granule_array(first.heights, grid.granule_side)
        for row in rows:
            np.maximum(
                values, to_granule_array(row.heights, grid.granule_side), out=values
            )
        return first.lat, first.lng, values

    rasters = granules.select(*SQUARE, "heights").filter("heights is not null")
    return map_partition_groups(
        rasters, SQUARE, lambda rows: function(*merge(rows)), schema
    )


def reduce_by_square(
    rows: DataFrame,
    combine: RowsFunction,
    finalize: RowsFunction,
    schema: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Pre-aggregate each square's rows map-side with ``combine``, then reduce with ``finalize``.

    ``combine`` must preserve the input schema. Both receive a square's rows in the given order.
    """
    partials = map_partition_groups(rows, SQUARE, combine, rows.schema.toDDL(), order)
    return Lanes.of_squares(rows).map_groups(
        partials, SQUARE, combine, finalize, schema, order
    )
