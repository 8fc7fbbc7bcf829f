"""Exact integer resampling of images. Arrays have shape (rows, columns, channels)."""

from functools import lru_cache

import numpy as np

from hypsotile.palette import Colour

_KMEANS_ITERATIONS = 8


def downsample(raster: np.ndarray, side: int) -> np.ndarray:
    """Resample a square raster to ``side`` pixels by area-weighted mean, rounded half up."""
    size = len(raster)
    area = size * size
    sum_dtype = (
        np.int32 if 2 * area * (np.iinfo(raster.dtype).max + 1) < 2**31 else np.int64
    )
    source_indexes, overlaps = _compute_resampling_weights(size, side)
    weights = overlaps.astype(sum_dtype)[:, :, None, None]
    total = raster
    for _ in ("rows", "columns"):
        reduced = sum(
            total[indexes] * weight for indexes, weight in zip(source_indexes, weights)
        )
        total = np.ascontiguousarray(reduced.swapaxes(0, 1))
    return ((2 * total + area) // (2 * area)).astype(raster.dtype)


def halve(pixels: np.ndarray) -> np.ndarray:
    """Average each 2x2 block, rounded half up."""
    row_sums = pixels[0::2].astype(np.int32) + pixels[1::2]
    return ((row_sums[:, 0::2] + row_sums[:, 1::2] + 2) >> 2).astype(pixels.dtype)


def pack_rgb(pixels: np.ndarray) -> np.ndarray:
    """Pack each RGB pixel into a single integer, 65536 * r + 256 * g + b."""
    rgb = pixels.astype(np.int32)
    return rgb[..., 0] << 16 | rgb[..., 1] << 8 | rgb[..., 2]


def count_changes(
    before: np.ndarray, after: np.ndarray, colour: Colour
) -> tuple[int, int]:
    """Count all changed pixels and those that changed to the given colour."""
    packed = pack_rgb(after)
    changed = packed[packed != pack_rgb(before)]
    return len(changed), int(np.count_nonzero(changed == pack_rgb(np.array(colour))))


def quantize_colours(
    pixels: np.ndarray, max_colours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a palette index per pixel and a palette of at most ``max_colours`` colours.

    The palette is seeded with the most frequent colours and refined by k-means. An iteration
    never increases the squared error, even with the centroids rounded to integers.
    """
    packed = pack_rgb(pixels).ravel()
    _, first_indexes, inverse, counts = np.unique(packed, True, True, True)
    unique_colours = pixels.reshape(-1, 3)[first_indexes].astype(float)
    centroids = unique_colours[np.argsort(-counts, kind="stable")[:max_colours]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = (
            (centroids**2).sum(axis=1) - 2 * unique_colours @ centroids.T
        ).argmin(axis=1)
        weights = (labels == np.arange(len(centroids))[:, None]) * counts
        sizes = weights.sum(axis=1, keepdims=True)
        means = np.where(
            sizes, np.rint(weights @ unique_colours / np.maximum(sizes, 1)), centroids
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return labels[inverse].reshape(pixels.shape[:2]).astype(np.uint8), centroids.astype(
        np.uint8
    )


@lru_cache
def _compute_resampling_weights(size: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each pixel's k-th source cell on one axis, and their overlap in 1/size pixel units."""
    starts = np.arange(side) * size
    cells = starts // side + np.arange(-(-size // side) + 1)[:, None]
    overlaps = np.minimum((cells + 1) * side, starts + size) - np.maximum(
        cells * side, starts
    )
    return np.minimum(cells, size - 1), np.maximum(overlaps, 0)
