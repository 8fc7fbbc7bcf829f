"""Build a pyramid of adaptive triangle meshes for 3D viewers."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from hypsotile.functions.keys import ADDRESS
from hypsotile.grid import Grid
from hypsotile.operators.surface import Surface
from hypsotile.operators.tasks import Output, Record, map_groups
from hypsotile.rasters import mesh
from hypsotile.rasters.block import Block

_PATCHES_SCHEMA = "z int, x int, y int, row int, column int, covered boolean, root binary, patches binary"
_MESH_SCHEMA = (
    "z int, x int, y int, allowed_error double, max_error double, "
    "u array<float>, v array<float>, elev array<float>, triangles array<int>"
)


def build_mesh_tiles(
    granules: DataFrame, grid: Grid, base_error: float = 20.0
) -> DataFrame:
    """Build one mesh per tile that is within ``max_error`` metres of every surface cell.

    ``max_error`` never exceeds ``allowed_error``, which is ``base_error`` at the base zoom and
    doubles with the pixel size at each coarser zoom. Vertices lie ``u`` cells east and ``v`` cells
    south of the centre of the tile's first cell, and ``triangles`` lists three vertex indexes per
    triangle, in consistent winding order. Adjacent tiles share an edge, but their heights along it
    may differ by their errors, so viewers should draw skirts of that height.

    For each ancestor, a base tile emits only the patches needed to meet that ancestor's tolerance.
    """

    def get_allowed_error(z: int) -> float:
        return base_error * 2 ** (grid.base_zoom - z)

    def simplify_tiles(tiles: Iterator[Block]) -> Output:
        for tile in tiles:
            quadtree = mesh.build_quadtree(
                mesh.build_cell_patches(tile.heights[1:, 1:])
            )
            root = quadtree[0][0]
            for z in range(grid.base_zoom + 1):
                tiles_per_side = 1 << grid.base_zoom - z
                (x, column), (y, row) = divmod(tile.x, tiles_per_side), divmod(
                    tile.y, tiles_per_side
                )
                metadata = dict(
                    z=z, x=x, y=y, row=row, column=column, covered=tile.exists
                )
                needs_split = mesh.compute_error_bounds(root) > get_allowed_error(z)
                patches = (
                    mesh.select_coarsest_patches(
                        quadtree, get_allowed_error(z)
                    ).tobytes()
                    if needs_split
                    else b""
                )
                yield dict(metadata, root=root.tobytes(), patches=patches)

    def unpack_and_offset(part: Record, packed: bytes) -> np.ndarray:
        patches = np.frombuffer(packed, mesh.PATCH_DTYPE).copy()
        patches["u"] += part.column * grid.tile_side
        patches["v"] += part.row * grid.tile_side
        return patches

    def assemble_mesh(rows: Iterator[Record]) -> Output:
        parts = list(rows)
        if not any(part.covered for part in parts):
            return
        z, x, y = parts[0][:3]
        grid_lines = np.arange(0, grid.span(z) + 1, grid.tile_side)
        roots = mesh.build_patch_grid(
            grid_lines, np.zeros((len(grid_lines), len(grid_lines)))
        )
        for part in parts:
            roots[part.row, part.column] = unpack_and_offset(part, part.root)[0]
        coarse_patches = mesh.select_coarsest_patches(
            mesh.build_quadtree(roots), get_allowed_error(z)
        )
        tile_mesh = mesh.triangulate(
            np.concatenate(
                [coarse_patches, *(unpack_and_offset(p, p.patches) for p in parts)]
            )
        )
        geometry = tile_mesh._asdict() | {
            "triangles": tile_mesh.triangles.ravel().astype(np.int32)
        }
        yield dict(
            geometry,
            z=z,
            x=x,
            y=y,
            allowed_error=get_allowed_error(z),
            max_error=tile_mesh.error,
        )

    surface = Surface(granules, grid, side=grid.tile_side, halo=1, cpu_bound=True)
    return map_groups(
        surface.scan(simplify_tiles, _PATCHES_SCHEMA),
        ADDRESS,
        assemble_mesh,
        _MESH_SCHEMA,
    )
