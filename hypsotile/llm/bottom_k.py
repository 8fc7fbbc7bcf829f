"""Bottom-k sketches for Jaccard similarity search over shingle sets within a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hypsotile.llm.batches import counts_to_offsets, concat_ranges, segment_sums


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: texts match if their shingle sets are at least ``percent``% similar.

    A sketch is the ``sketch_size`` smallest hashes of a set. Sketches only prune candidate pairs,
    with a false negative probability below ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must lie in 1..100")
        if not self.min_shared:
            raise ValueError(
                "sketches of this size miss similar pairs more often than allowed"
            )

    @cached_property
    def min_shared(self) -> int:
        """Minimum number of shared hashes required in a full union sketch (a binomial quantile)."""
        k, p = self.sketch_size, self.percent / 100
        pmf = [math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)]
        return int(np.count_nonzero(np.cumsum(pmf) <= self.miss_chance))

    def needed(self, union_size: np.ndarray) -> np.ndarray:
        """Generalize `min_shared` to any union sketch size. A non-full one is the exact union."""
        return np.minimum(self.min_shared, -(-self.percent * union_size // 100))


class SketchIndex:
    """Inverted index over the sketches of sorted, non-empty sets of hashes."""

    def __init__(self, hash_sets: Sequence[np.ndarray], similarity: Similarity) -> None:
        self._similarity = similarity
        self._sizes = np.array([len(hashes) for hashes in hash_sets])
        self._starts = counts_to_offsets(self._sizes)[:-1]
        # Replace hashes with dense ranks, which preserve order and can be used as array indices.
        unique_hashes, self._values = np.unique(
            np.concatenate(hash_sets), return_inverse=True
        )
        self._marks = np.zeros(len(unique_hashes), bool)
        self._retained = np.minimum(self._sizes, similarity.sketch_size)
        values = self._values[concat_ranges(self._starts, self._retained)]
        self._postings = np.repeat(np.arange(len(hash_sets)), self._retained)[
            np.argsort(values)
        ]
        self._list_sizes = np.bincount(values)
        self._list_starts = counts_to_offsets(self._list_sizes)

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Assign each set the minimum label in its connected component.

        Sets are connected if they share a label or are similar. Already connected pairs are
        skipped. Sets in the first set's component are never used as queries, since every other
        set checks them as candidates. A large cluster of near duplicates of the first set
        therefore costs only one search.
        """
        labels, searched = labels.copy(), np.zeros(len(labels), bool)
        for query_idx in range(len(labels)):
            if query_idx and labels[query_idx] == labels[0]:
                continue
            matches = self.similar_to(
                query_idx, ~searched & (labels != labels[query_idx])
            )
            searched[query_idx] = True
            if len(matches):
                labels_to_merge = labels[np.append(matches, query_idx)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def similar_to(self, query_idx: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the sets in ``candidate_mask`` that are similar to the query set.

        Candidates are filtered by sketch overlap, then by estimated and exact Jaccard similarity.
        """
        sketch = self._set(query_idx)[: self._similarity.sketch_size]
        hits = self._postings[
            concat_ranges(self._list_starts[sketch], self._list_sizes[sketch])
        ]
        overlaps = np.bincount(hits, minlength=len(candidate_mask))
        union_sketch_sizes = np.minimum(
            self._retained + len(sketch) - overlaps, self._similarity.sketch_size
        )
        min_shared = self._similarity.needed(union_sketch_sizes)
        candidates = np.flatnonzero(candidate_mask & (overlaps >= min_shared))
        if not len(candidates):
            return candidates
        candidates = candidates[
            self._shared_in_union_sketch(sketch, candidates) >= min_shared[candidates]
        ]
        intersection_sizes = self._intersection_sizes(query_idx, candidates)
        union_sizes = (
            self._sizes[query_idx] + self._sizes[candidates] - intersection_sizes
        )
        return candidates[
            100 * intersection_sizes >= self._similarity.percent * union_sizes
        ]

    def _set(self, index: int) -> np.ndarray:
        return self._values[self._starts[index] :][: self._sizes[index]]

    def _shared_in_union_sketch(
        self, sketch: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """For each candidate, count how many of the union's k smallest values are in both sets."""
        counts = self._retained[candidates]
        candidate_values = self._values[concat_ranges(self._starts[candidates], counts)]
        query_ranks = np.searchsorted(sketch, candidate_values)
        shared = sketch.take(query_ranks, mode="clip") == candidate_values
        unshared_cumsum = counts_to_offsets(~shared)
        unshared_ranks = unshared_cumsum[:-1] - unshared_cumsum[
            counts_to_offsets(counts)[:-1]
        ].repeat(counts)
        return segment_sums(
            shared & (query_ranks + unshared_ranks < self._similarity.sketch_size),
            counts,
        )

    def _intersection_sizes(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        self._marks[self._set(query_idx)] = True
        shared = self._marks[
            self._values[
                concat_ranges(self._starts[candidates], self._sizes[candidates])
            ]
        ]
        self._marks[self._set(query_idx)] = False
        return segment_sums(shared, self._sizes[candidates])
