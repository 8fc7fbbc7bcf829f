"""Weighted k-means on small datasets pre-aggregated by Spark."""

import numpy as np

_MAX_ITERATIONS = 100


def find_optimal_breaks(
    values: np.ndarray, weights: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the start index of each class in the optimal split of sorted, distinct values.

    Uses the standard dynamic programming algorithm for 1-D k-means. The optimal start of the last
    class is non-decreasing in its end index, so the search for each end is bounded by the optimal
    starts of two previously solved ends.
    """
    count = len(values)
    centred = values - np.average(values, weights=weights)
    mass, moment = (
        np.append(0, np.cumsum(weights * centred**power)) for power in (0, 1)
    )
    # Minimising squared error is equivalent to maximising the sum of moment ** 2 / mass per class.
    gains = np.append(-np.inf, moment[1:] ** 2 / mass[1:])
    backpointers = []
    for _ in range(1, min(n_classes, count)):
        starts = np.zeros(2 * count + 2, int)
        starts[count + 1 :] = count
        next_gains = np.full(count + 1, -np.inf)
        for stride in 2 ** np.arange(count.bit_length())[::-1]:
            ends = np.arange(stride, count + 1, 2 * stride)
            lower_bounds = starts[ends - stride]
            sizes = np.minimum(starts[ends + stride], ends - 1) - lower_bounds + 1
            offsets = sizes.cumsum() - sizes
            end = ends.repeat(sizes)
            start = np.arange(len(end)) + (lower_bounds - offsets).repeat(sizes)
            gain = gains[start] + (moment[end] - moment[start]) ** 2 / (
                mass[end] - mass[start]
            )
            best = np.lexsort((-gain, end))[offsets]
            starts[ends], next_gains[ends] = start[best], gain[best]
        gains = next_gains
        backpointers.append(starts)
    breaks = [count]
    for starts in reversed(backpointers):
        breaks.append(starts[breaks[-1]])
    return np.array([0, *breaks[:0:-1]])


def refine_clusters(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return up to ``n_clusters`` centroids that fit the weighted points no worse than ``labels``.

    Alternates between running Lloyd's algorithm and seeding a new cluster at the point with the
    largest weighted squared error.
    """
    while True:
        for _ in range(_MAX_ITERATIONS):
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            previous_labels = labels
            labels = squared_distances.argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
        losses = squared_distances.min(axis=1) * weights
        if len(centroids) >= n_clusters or np.isclose(losses.max(), 0):
            return centroids
        labels[losses.argmax()] = len(centroids)
