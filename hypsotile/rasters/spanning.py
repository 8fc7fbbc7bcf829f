"""Minimax paths on minimum spanning forests. A path's cost is its maximum cell cost.

Land masses, spill levels and prominence all reduce to this problem. Edges are (node, node, cost)
rows. Adjacent blocks overlap by one row or column of cells, whose nodes connect their graphs;
see Barnes, "Parallel Priority-Flood depression filling" (2016).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hypsotile.rasters.nodes import SEA_NODE, Box, encode_nodes

EDGE_ROW_WIDTH = 3

_IMPASSABLE = np.iinfo(np.int64).max


class Basins(NamedTuple):
    """A block's cells, grouped by the sink node they reach along a path of non-increasing cost.

    Attributes:
        labels: Each cell's index into ``nodes``. Sea cells have index 0, which is `SEA_NODE`.
        edges: The minimum-cost edge between each pair of adjacent basins.
    """

    labels: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray

    @property
    def land_edges(self) -> np.ndarray:
        """The edges between land nodes, plus self-loops so isolated nodes stay in the graph."""
        self_loops = self.nodes[1:, None] * np.array([1, 1, 0])
        return np.vstack([self.edges[self.edges[:, 0] != SEA_NODE], self_loops])


def find_basins(
    costs: np.ndarray,
    land_mask: np.ndarray,
    box: Box,
    offsets: Sequence[tuple[int, int]],
    tag_with_cost: bool = False,
) -> Basins:
    """Reduce a block to a much smaller graph that preserves its minimax paths.

    With ``tag_with_cost``, nodes sort by cost and then by position.
    """
    side = len(costs)
    cell_indexes = np.arange(costs.size).reshape(side, side)
    # Pack the cell index into the low bits of its cost to give each cell a unique rank.
    ranks = np.full((side + 2, side + 2), _IMPASSABLE)
    core_ranks = ranks[1:-1, 1:-1]
    np.copyto(core_ranks, costs.astype(np.int64) << 32 | cell_indexes, where=land_mask)
    min_ranks = core_ranks.copy()
    for dy, dx in offsets:
        np.minimum(min_ranks, ranks[1 + dy :, 1 + dx :][:side, :side], out=min_ranks)
    targets = np.where(land_mask, min_ranks & 0xFFFFFFFF, cell_indexes)

    # Border cells can descend along the border to a local minimum, so only minima need sharing.
    for border in (1, side):
        for rank_view, target_view in ((ranks, targets), (ranks.T, targets.T)):
            border_ranks = rank_view[border]
            border_targets = target_view[border - 1]
            is_local_min = border_ranks[1:-1] < np.minimum(
                border_ranks[:-2], border_ranks[2:]
            )
            border_targets[is_local_min] = border_ranks[1:-1][is_local_min] & 0xFFFFFFFF

    is_sink = land_mask & (targets == cell_indexes)
    labels = (is_sink.cumsum() * is_sink.ravel())[_find_roots(targets.ravel())].reshape(
        side, side
    )
    rows, columns = np.nonzero(is_sink)
    tags = costs[is_sink] if tag_with_cost else 0
    nodes = np.append(
        SEA_NODE, encode_nodes(box.west + columns, box.north + rows, tags)
    )
    src, dst, cost = _find_basin_edges(labels, np.where(land_mask, costs, 0), offsets)
    return Basins(labels, nodes, np.stack([nodes[src], nodes[dst], cost], axis=1))


def condense(edges: np.ndarray, box: Box) -> np.ndarray:
    """Reduce a graph to a forest of its sea and border nodes, preserving their path costs."""
    nodes, pairs = _index_nodes(edges)
    is_shared = (box.depth(nodes) == 0) | (nodes == SEA_NODE)
    child, parent, cost = _compute_kruskal_merges(
        pairs, edges[:, 2], np.where(is_shared, 0, 1)
    )
    return np.stack([nodes[parent], nodes[child], cost], axis=1)[is_shared[child]]


def costs_to_sea(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each node to the sea with its minimax path cost, sorted by node."""
    nodes, pairs = _index_nodes(edges)
    child, parent, cost = _compute_kruskal_merges(pairs, edges[:, 2])
    # Costs rise towards the root of the merge tree, so the final merge into the sea sets the cost.
    parents = np.arange(len(nodes))
    costs = np.zeros_like(nodes)
    parents[child], costs[child] = (
        np.where(nodes[parent] == SEA_NODE, child, parent),
        cost,
    )
    return np.stack(
        [nodes, np.full_like(nodes, SEA_NODE), costs[_find_roots(parents)]], axis=1
    )


def components(edges: np.ndarray) -> np.ndarray:
    """Link each node, in sorted order, to the smallest node in its connected component."""
    nodes, pairs = _index_nodes(edges)
    child, parent, _ = _compute_kruskal_merges(pairs, edges[:, 2])
    parents = np.arange(len(nodes))
    parents[child] = parent
    return np.stack([nodes, nodes[_find_roots(parents)], np.zeros_like(nodes)], axis=1)


def border_components(edges: np.ndarray, box: Box) -> np.ndarray:
    """Return the `components` rows for nodes on the box's border."""
    component_edges = components(edges)
    return component_edges[box.depth(component_edges[:, 0]) == 0]


def compute_escape_costs(
    edges: np.ndarray, box: Box, max_cost: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's minimum cost to reach a smaller node, or ``max_cost`` if it cannot.

    Returns (node, cost) rows for nodes resolved within the box, which have no cheaper path to its
    border, and a forest of the remaining nodes to be resolved in a larger box.
    """
    nodes, pairs = _index_nodes(edges)
    child, parent, cost = _compute_kruskal_merges(pairs, edges[:, 2])
    parents = np.arange(len(nodes))
    costs = np.full_like(nodes, max_cost)
    parents[child], costs[child] = parent, cost
    is_unresolved = box.depth(nodes) == 0
    while not is_unresolved[parents[is_unresolved]].all():
        is_unresolved[parents[is_unresolved]] = True
    resolved_costs = np.stack([nodes, costs], axis=1)[~is_unresolved]
    return (
        resolved_costs,
        np.stack([nodes[parents], nodes, costs], axis=1)[is_unresolved],
    )


def _find_basin_edges(
    labels: np.ndarray, costs: np.ndarray, offsets: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the smaller label, larger label and minimum cost for each pair of adjacent basins."""
    side, candidates = len(labels), []
    for dy, dx in offsets[len(offsets) // 2 :]:
        src = np.s_[: side - dy, max(-dx, 0) : side - max(dx, 0)]
        dst = np.s_[dy:, max(dx, 0) : side - max(-dx, 0)]
        is_boundary = labels[src] != labels[dst]
        a = labels[src][is_boundary]
        b = labels[dst][is_boundary]
        cost = np.maximum(costs[src], costs[dst])[is_boundary]
        candidates.append((np.minimum(a, b) << 23 | np.maximum(a, b)) << 16 | cost)
    packed = np.sort(np.concatenate(candidates))
    packed = packed[np.diff(packed >> 16, prepend=-1) != 0]
    return packed >> 39, packed >> 16 & (1 << 23) - 1, packed & 0xFFFF


def _index_nodes(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, indexes = np.unique(edges[:, :2], return_inverse=True)
    return nodes, indexes.reshape(-1, 2)


def _compute_kruskal_merges(
    pairs: np.ndarray, costs: np.ndarray, priorities: np.ndarray | None = None
) -> np.ndarray:
    """Run Kruskal's algorithm and return its merges as three rows: child, parent and cost.

    Each union-find set is rooted at its node with the lowest priority value, then the lowest index.
    """
    num_nodes = pairs.max(initial=-1) + 1
    parents = list(range(num_nodes))
    sort_keys = (
        parents.copy()
        if priorities is None
        else (priorities * num_nodes + np.arange(num_nodes)).tolist()
    )
    order = np.argsort(costs, kind="stable")
    merges = []
    for a, b, cost in zip(*pairs[order].T.tolist(), costs[order].tolist()):
        while parents[a] != a:
            parents[a] = a = parents[parents[a]]
        while parents[b] != b:
            parents[b] = b = parents[parents[b]]
        if a != b:
            parent, child = (a, b) if sort_keys[a] < sort_keys[b] else (b, a)
            parents[child] = parent
            merges += (child, parent, cost)
    return np.array(merges, np.int64).reshape(-1, 3).T


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each index by pointer jumping."""
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents
