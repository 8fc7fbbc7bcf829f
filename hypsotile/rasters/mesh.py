"""Triangle meshes with a guaranteed error bound, built from quadtrees of patches.

A patch is a rectangle between cell centres. A bounding slab around the plane fitted to its corners
contains all of its cells, so the slab's thickness bounds the error of any triangulation whose
vertices lie within it. A parent's slab encloses those of its children, so the bound propagates up
the tree without rescanning the cells.
"""

from typing import NamedTuple

import numpy as np

# Corner order: north-west, north-east, south-east, south-west.
PATCH_DTYPE = np.dtype(
    [("u", "i4", 4), ("v", "i4", 4), ("elev", "i2", 4), ("low", "f8"), ("high", "f8")]
)

_CORNERS = ((0, 0), (0, 1), (1, 1), (1, 0))


class Mesh(NamedTuple):
    """Vertices, triangles as vertex index triples, and an upper bound on the error at any cell."""

    u: np.ndarray
    v: np.ndarray
    elev: np.ndarray
    triangles: np.ndarray
    error: float


def build_patch_grid(grid_lines: np.ndarray, heights: np.ndarray) -> np.ndarray:
    """Build patches from grid lines shared by both axes and the heights at their intersections."""
    count = len(grid_lines) - 1
    patches = np.zeros((count, count), PATCH_DTYPE)
    for corner, (dy, dx) in enumerate(_CORNERS):
        rows = slice(dy, dy + count)
        columns = slice(dx, dx + count)
        patches["u"][..., corner], patches["v"][..., corner] = (
            grid_lines[columns],
            grid_lines[rows, None],
        )
        patches["elev"][..., corner] = heights[rows, columns]
    return patches


def build_cell_patches(heights: np.ndarray) -> np.ndarray:
    """Build patches between adjacent cells, padded to a power of two with zero-area patches."""
    side = len(heights) - 1
    count = 1 << (side - 1).bit_length()
    grid_lines = np.arange(count + 1) * side // count
    return build_patch_grid(grid_lines, heights[np.ix_(grid_lines, grid_lines)])


def build_quadtree(patches: np.ndarray) -> list[np.ndarray]:
    """Build a quadtree over a square patch grid and return its levels from root to leaves."""
    levels = [patches]
    while len(levels[0]) > 1:
        levels.insert(0, _merge([levels[0][dy::2, dx::2] for dy, dx in _CORNERS]))
    return levels


def select_coarsest_patches(levels: list[np.ndarray], tolerance: float) -> np.ndarray:
    """Select the coarsest patches within the error tolerance, omitting leaves that exceed it."""
    selected, pending = [], np.ones((1, 1), bool)
    for patches in levels:
        within_tolerance = compute_error_bounds(patches) <= tolerance
        selected.append(patches[pending & within_tolerance])
        if not (
            pending := (pending & ~within_tolerance).repeat(2, axis=0).repeat(2, axis=1)
        ).any():
            break
    candidates = np.concatenate(selected)
    return candidates[
        (np.ptp(candidates["u"], axis=1) > 0) & (np.ptp(candidates["v"], axis=1) > 0)
    ]


def compute_error_bounds(patches: np.ndarray) -> np.ndarray:
    """Return an upper bound on the mesh error for each patch."""
    return patches["high"] - patches["low"]


def triangulate(patches: np.ndarray) -> Mesh:
    """Build a crack-free mesh from patches that tile a square.

    Each patch is split into two triangles, unless smaller neighbours form T-junctions on its
    sides. In that case it becomes a triangle fan around its centre.
    """
    u = patches["u"].astype(np.int64)
    v = patches["v"].astype(np.int64)
    _, first_indexes, corners = np.unique(
        v << 32 | u, return_index=True, return_inverse=True
    )
    vertices = [patches[field].ravel()[first_indexes] for field in ("u", "v", "elev")]

    # Vertices are contiguous in row-major order on horizontal sides, column-major on vertical ones.
    patch_ids, starts, ends = [], [], []
    for side, order in enumerate(
        [np.arange(len(first_indexes)), np.lexsort(vertices[1::-1])] * 2
    ):
        first, last = np.argsort(order)[corners[:, [side, (side + 1) % 4]]].T
        counts = abs(last - first)
        step = 1 if side < 2 else -1
        patch_id = np.repeat(np.arange(len(patches)), counts)
        positions = first[patch_id] + step * (
            np.arange(len(patch_id)) - (counts.cumsum() - counts)[patch_id]
        )
        patch_ids.append(patch_id)
        starts.append(order[positions])
        ends.append(order[positions + step])
    patch_ids, starts, ends = map(np.concatenate, (patch_ids, starts, ends))

    is_fan = np.bincount(patch_ids) > len(_CORNERS)
    centre_indexes = len(first_indexes) + is_fan.cumsum() - 1
    fan_triangles = np.column_stack((ends, starts, centre_indexes[patch_ids]))[
        is_fan[patch_ids]
    ]
    quad_triangles = corners[~is_fan][:, [2, 1, 0, 0, 3, 2]].reshape(-1, 3)
    centres = (patches[field][is_fan].mean(axis=1) for field in ("u", "v", "elev"))
    points = (
        np.concatenate(parts, dtype=np.float32) for parts in zip(vertices, centres)
    )
    return Mesh(
        *points,
        np.vstack((quad_triangles, fan_triangles)),
        float(compute_error_bounds(patches).max()),
    )


def _merge(children: list[np.ndarray]) -> np.ndarray:
    parents = np.zeros(children[0].shape, PATCH_DTYPE)
    for corner, child in enumerate(children):
        for field in ("u", "v", "elev"):
            parents[field][..., corner] = child[field][..., corner]
    for child in children:
        # Patches between adjacent cells contain only their corners, so they have no slab yet.
        is_exact = (compute_error_bounds(child) == 0)[..., None]
        residuals = np.where(
            is_exact, child["elev"], _evaluate_fitted_plane(child, child)
        ) - _evaluate_fitted_plane(parents, child)
        parents["low"] = np.minimum(
            parents["low"], residuals.min(axis=-1) + child["low"]
        )
        parents["high"] = np.maximum(
            parents["high"], residuals.max(axis=-1) + child["high"]
        )
    return parents


def _evaluate_fitted_plane(patches: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a plane to each patch's corners and evaluate it at the corners of its target patch."""
    heights = patches["elev"] @ np.full((4, 1), 0.25)
    for axis, signs in (("u", [-1, 1, 1, -1]), ("v", [-1, -1, 1, 1])):
        start = patches[axis][..., :1]
        end = patches[axis][..., 2:3]
        rise = patches["elev"] @ np.reshape(signs, (4, 1)) / 2
        heights = heights + rise * (targets[axis] - (start + end) / 2) / np.maximum(
            end - start, 1
        )
    return heights
