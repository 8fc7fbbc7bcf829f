"""Drainage basins and rivers derived from steepest-descent flow routing."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.grid import Grid
from hypsotile.operators import seams
from hypsotile.operators.tasks import Columns, Output
from hypsotile.rasters import flow
from hypsotile.rasters.block import Block
from hypsotile.rasters.nodes import Box, decode_coordinates, decode_tags

_FLOW = seams.SeamProblem(
    flow.NETWORK_ROW_WIDTH, overlap=0, condense=flow.condense, settle=flow.inflows
)


def compute_basins(granules: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per outlet (pit or sea cell) with its catchment size and longest flow path."""

    def extract_outlets(flows: flow.Flows, is_block_land: np.ndarray) -> Output:
        is_sea = decode_tags(flows.nodes) == 1
        is_outlet = is_sea | is_block_land & (flows.following == flows.nodes)
        totals = dict(
            sea=is_sea[is_outlet],
            cells=flows.cells[is_outlet],
            longest=flows.longest[is_outlet],
        )
        yield Columns(decode_coordinates(flows.nodes[is_outlet]) | totals)

    schema = "gx int, gy int, sea boolean, cells bigint, longest int"
    kind = F.when(F.col("sea"), "sea").otherwise("pit").alias("kind")
    # Aggregate across blocks: a sea cell at a block boundary can receive flow from both sides.
    return (
        _map_flows(granules, grid, extract_outlets, schema)
        .groupBy("gx", "gy", kind)
        .agg(
            F.sum("cells").alias("land_cells"), F.max("longest").alias("longest_steps")
        )
    )


def rivers(granules: DataFrame, grid: Grid, min_upstream: int = 100) -> DataFrame:
    """Return land cells draining at least ``min_upstream`` cells, each with its downstream cell."""

    def extract_river_cells(flows: flow.Flows, is_block_land: np.ndarray) -> Output:
        is_river = is_block_land & (flows.cells >= min_upstream)
        to_gx, to_gy = decode_coordinates(flows.following[is_river]).values()
        cells = decode_coordinates(flows.nodes[is_river])
        yield Columns(
            cells, upstream_cells=flows.cells[is_river], to_gx=to_gx, to_gy=to_gy
        )

    schema = "gx int, gy int, upstream_cells bigint, to_gx int, to_gy int"
    has_downstream = F.expr("to_gx != gx or to_gy != gy")
    downstream_columns = {
        name: F.when(has_downstream, F.col(name)) for name in ("to_gx", "to_gy")
    }
    return _map_flows(granules, grid, extract_river_cells, schema).withColumns(
        downstream_columns
    )


def _map_flows(
    granules: DataFrame,
    grid: Grid,
    func: Callable[[flow.Flows, np.ndarray], Output],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's final flows and a mask of the land nodes inside the block."""

    def finalize_block(block: Block, inflows: np.ndarray) -> Output:
        flows = flow.run(np.vstack([flow.steepest_descent(block), inflows]))
        in_block = Box.of_block(block.x, block.y, block.side).depth(flows.nodes) >= 0
        return func(flows, in_block & (decode_tags(flows.nodes) == 0))

    return seams.solve(
        granules, grid, _FLOW, flow.steepest_descent, finalize_block, schema
    )
