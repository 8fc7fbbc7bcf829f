"""Steepest-descent (D8) flow routing for one block or one group of blocks.

A network is an array of (node, target, steps, cells, longest) rows. Each row links its node to
``target`` at a distance of ``steps``, where 0 means no outgoing link. ``cells`` is the number of
upstream cells whose flow enters at the node, and ``longest`` is their longest path in steps.
"""

from typing import NamedTuple

import numpy as np

from hypsotile.rasters.block import Block
from hypsotile.rasters.heights import NEIGHBOURS, SIDE_NEIGHBOURS
from hypsotile.rasters.nodes import Box, encode_nodes, decode_tags

NETWORK_ROW_WIDTH = 5

_DY, _DX = np.array(NEIGHBOURS).T
_SIDE_INDEXES = [NEIGHBOURS.index(offset) for offset in SIDE_NEIGHBOURS]
_CORNER_INDEXES = [
    index for index, offset in enumerate(NEIGHBOURS) if offset not in SIDE_NEIGHBOURS
]


class Flows(NamedTuple):
    """The downstream node, outlet and accumulated flow of each node, sorted by node."""

    nodes: np.ndarray
    following: np.ndarray
    ends: np.ndarray
    steps_to_end: np.ndarray
    cells: np.ndarray
    longest: np.ndarray


def steepest_descent(block: Block) -> np.ndarray:
    """Build the flow network of a block's land cells. Sea targets are tagged with 1."""
    land_mask = block.core() > 0
    gx, gy, heights = block.cells(land_mask).values()
    # Pack the neighbour index into the low bits of its height as a tie-breaker.
    shifted = block.heights.astype(np.int32) << 3
    side_min, corner_min = (
        np.minimum.reduce([block.core(shifted, *NEIGHBOURS[i]) + i for i in indexes])[
            land_mask
        ]
        for indexes in (_SIDE_INDEXES, _CORNER_INDEXES)
    )
    steepest = np.where(
        heights - (corner_min >> 3) > 2**0.5 * (heights - (side_min >> 3)),
        corner_min,
        side_min,
    )
    has_outflow = steepest >> 3 < heights
    nodes = encode_nodes(gx, gy)
    targets = encode_nodes(
        gx + _DX.take(steepest & 7), gy + _DY.take(steepest & 7), steepest >> 3 == 0
    )
    return _build_network(
        nodes, np.where(has_outflow, targets, nodes), has_outflow, 1, 0
    )


def run(network: np.ndarray) -> Flows:
    """Accumulate flow to the outlets by pointer jumping, doubling the jump length on each pass."""
    nodes = _sorted_unique(network[:, :2])
    has_link = network[:, 2] > 0
    src = nodes.searchsorted(network[:, 0])
    dst = nodes.searchsorted(network[has_link, 1])
    downstream = np.arange(len(nodes))
    steps, cell_counts, max_lengths = np.zeros((3, len(nodes)), np.int64)
    downstream[src[has_link]], steps[src[has_link]] = dst, network[has_link, 2]
    np.add.at(cell_counts, src, network[:, 3])
    np.maximum.at(max_lengths, src, network[:, 4])

    # ``active`` holds the nodes that are at least one full jump away from their outlet.
    outlets, active = downstream.copy(), src[has_link]
    while len(active):
        targets = outlets[active]
        outflow = cell_counts[active]
        np.maximum.at(
            max_lengths, targets, (max_lengths[active] + steps[active]) * (outflow > 0)
        )
        np.add.at(cell_counts, targets, outflow)
        steps[active] += steps[targets]
        outlets[active] = outlets[targets]
        is_active = np.zeros(len(nodes), bool)
        is_active[active] = True
        active = active[is_active[targets]]
    return Flows(
        nodes, nodes[downstream], nodes[outlets], steps, cell_counts, max_lengths
    )


def condense(network: np.ndarray, box: Box) -> np.ndarray:
    """Reduce a network to its outflows to land outside the box and the border links to them."""
    flows = run(network)
    boundary_indexes = np.flatnonzero(box.depth(flows.nodes) <= 0)
    boundary = Flows(*(column[boundary_indexes] for column in flows))
    is_outside = box.depth(boundary.nodes) < 0
    exits_to_land = (box.depth(boundary.ends) < 0) & (decode_tags(boundary.ends) == 0)
    outflow = boundary.cells * is_outside, boundary.longest * is_outside
    return _build_network(
        boundary.nodes, boundary.ends, boundary.steps_to_end, *outflow
    )[exits_to_land]


def inflows(network: np.ndarray) -> np.ndarray:
    """Return a row with the total inflow of each node that receives flow, sorted by node.

    The input is a union of `condense` results, in which flow enters at every link's target.
    Nodes with no inflow of their own therefore never receive any, so most links can be pruned.
    """
    inflow_nodes = _sorted_unique(network[network[:, 3] > 0, 0])
    has_inflow = inflow_nodes.searchsorted(network[:, 0]) < inflow_nodes.searchsorted(
        network[:, 0], "right"
    )
    network = network[has_inflow]
    flows = run(network)
    return _build_network(flows.nodes, flows.nodes, 0, flows.cells, flows.longest)


def _sorted_unique(nodes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate nodes using a fraction of the memory that `np.unique` needs."""
    # Each column is already nearly sorted, which the stable sort takes advantage of.
    sorted_nodes = np.sort(nodes.T, axis=None, kind="stable")
    return np.append(
        sorted_nodes[:1], sorted_nodes[1:][sorted_nodes[1:] != sorted_nodes[:-1]]
    )


def _build_network(*columns: np.ndarray | int) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*columns), dtype=np.int64).T
