"""Dict-based reference implementation of the tile store and pyramid for checking the Spark jobs."""

import hashlib
import re
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from tests.support import pngs

SEA_COLOUR = (0, 75, 255)

Address = tuple[int, int, int]
Images = dict[Address, np.ndarray]


def parse_tile_key(key: str) -> Address | None:
    match = re.fullmatch(r"[0-8](/(0|[1-9][0-9]{0,2})){2}", key)
    return tuple(map(int, key.split("/"))) if match else None


def format_tile_key(tile: Address) -> str:
    return "/".join(map(str, tile))


def md5(pixels: np.ndarray | None) -> str | None:
    return None if pixels is None else hashlib.md5(pixels.tobytes()).hexdigest()


@cache
def log(data_dir: str) -> list[dict]:
    """Return deduplicated puts in time order, with ``address`` and ``pixels`` (None if invalid)."""
    rows = pq.read_table(f"{data_dir}/tile_puts.parquet").to_pylist()
    puts = {put["put_id"]: put for put in rows}.values()
    for put in puts:
        pixels = pngs.read(put["png"])
        put["pixels"] = (
            pixels if pixels is not None and pixels.shape == (32, 32, 3) else None
        )
        put["address"] = parse_tile_key(put["tile_key"])
    return sorted(puts, key=lambda put: (put["put_at"], put["put_id"]))


def get_latest_puts(data_dir: str) -> dict[Address, dict]:
    return {put["address"]: put for put in log(data_dir) if put["address"]}


def get_valid_tiles(data_dir: str) -> Images:
    puts = get_latest_puts(data_dir).items()
    return {tile: put["pixels"] for tile, put in puts if put["pixels"] is not None}


def get_latest_images(data_dir: str) -> dict[Address, dict]:
    rows = pq.read_table(f"{data_dir}/image_tiles.parquet").to_pylist()
    return {
        (8, row["x"], row["y"]): dict(
            row, pixels=np.ndarray((32, 32, 3), np.uint8, row["rgb"])
        )
        for row in sorted(rows, key=lambda row: (row["rendered_at"], row["render_id"]))
        if row["z"] == 8 and {row["x"] // 1000, row["y"] // 1000} == {0}
        if len(row["rgb"] or b"") == 3072
    }


def get_child_tiles(tile: Address) -> list[Address]:
    z, x, y = tile
    return [(z + 1, 2 * x + dx, 2 * y + dy) for dy in (0, 1) for dx in (0, 1)]


def build_parent_image(tile: Address, images: Images) -> np.ndarray:
    nw, ne, sw, se = (
        images.get(child, np.full((32, 32, 3), SEA_COLOUR))
        for child in get_child_tiles(tile)
    )
    mosaic = np.vstack([np.hstack([nw, ne]), np.hstack([sw, se])])
    return np.floor(mosaic.reshape(32, 2, 32, 2, 3).mean(axis=(1, 3)) + 0.5).astype(
        np.uint8
    )


def build_pyramid(base_images: Images) -> Images:
    images = dict(base_images)
    for zoom in range(8, 0, -1):
        parents = {(z - 1, x // 2, y // 2) for z, x, y in images if z == zoom}
        images |= {parent: build_parent_image(parent, images) for parent in parents}
    return images


def count_changed_pixels(before: np.ndarray, after: np.ndarray) -> tuple[int, int]:
    """Return the number of changed pixels and how many of those changed to the sea colour."""
    changed = (before != after).any(axis=2)
    return int(changed.sum()), int((changed & (after == SEA_COLOUR).all(axis=2)).sum())
