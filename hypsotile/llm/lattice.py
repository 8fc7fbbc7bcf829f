"""Subword segmentation lattices and the forward-backward algorithm over them."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from hypsotile.llm.batches import counts_to_offsets

# With at most this many words left, looping over edges is faster than NumPy calls for each byte.
_FEW_WORDS = 4


class PieceTrie:
    """A prefix trie over a vocabulary's pieces. The vocabulary must include all 256 bytes."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        # This order makes node b the single byte b and sorts the transitions into all other nodes.
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(nodes)}
        transitions = [
            prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes[256:]
        ]
        self.size = len(pieces)
        self._steps = np.array([*transitions, np.iinfo(np.int32).max], np.int32)
        self._pieces = np.full(len(nodes), -1, np.int32)
        self._pieces[[prefix_to_node[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield starts, ends and ids of matching pieces, up to ``max_lengths`` at each offset."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = data.astype(np.int32)
        length = 1
        while len(starts):
            piece_ids = self._pieces[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield np.stack(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            extendable = np.flatnonzero(max_lengths[starts] > length)
            starts = starts[extendable]
            transition_keys = nodes[extendable] << 8 | data[starts + length]
            transition_ids = self._steps.searchsorted(transition_keys).astype(np.int32)
            valid = np.flatnonzero(self._steps[transition_ids] == transition_keys)
            starts = starts[valid]
            nodes = 256 + transition_ids[valid]
            length = length + 1


class Lattice:
    """A segmentation graph for a batch of words: one node per byte boundary, one edge per piece.

    ``words`` is a single string in which each word is prefixed with a space.
    """

    def __init__(self, trie: PieceTrie, words: str) -> None:
        data = np.frombuffer(words.encode(), np.uint8)
        word_offsets = np.append(np.flatnonzero(data == ord(" ")), len(data)).astype(
            np.int32
        )
        word_ids = np.repeat(
            np.arange(len(word_offsets) - 1, dtype=np.int32), np.diff(word_offsets)
        )
        max_lengths = word_offsets[word_ids + 1] - np.arange(len(data))
        starts, ends, self._pieces = np.hstack(list(trie.matches(data, max_lengths)))
        self._size = trie.size
        self._words = word_ids[starts]
        # Each word has its own end node, which shifts the next word's node ids by one.
        self._sources, self._targets = starts + self._words, ends + self._words
        self._firsts = word_offsets[:-1] + np.arange(len(word_offsets) - 1)
        self._lasts = self._firsts + np.diff(word_offsets)
        depths = ends - word_offsets[self._words]
        self._forward = _Sweep(self._sources, self._targets, self._pieces, depths)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations with the forward algorithm."""
        return self._forward.run(log_probs)[self._lasts]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        depths = self._lasts[self._words] - self._sources
        log_alpha = self._forward.run(log_probs)
        log_beta = _Sweep(self._targets, self._sources, self._pieces, depths).run(
            log_probs
        )
        edge_scores = (
            log_alpha[self._sources] + log_probs[self._pieces] + log_beta[self._targets]
        )
        posteriors = np.exp(edge_scores - log_alpha[self._lasts][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], self._size
        )


class _Sweep:
    """One lattice pass, with edges sorted by target depth to vectorise each depth across words."""

    def __init__(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        piece_ids: np.ndarray,
        depths: np.ndarray,
    ) -> None:
        order = np.argsort(depths.astype(np.int64) << 32 | targets)
        self._sources = sources[order]
        self._pieces = piece_ids[order]
        targets = targets[order]
        first_edges = np.flatnonzero(np.diff(targets, prepend=-1))
        node_depths = depths[order[first_edges]]
        self._edge_steps = counts_to_offsets(np.bincount(depths)[1:])
        self._node_steps = counts_to_offsets(np.bincount(node_depths)[1:])
        self._nodes, self._firsts = (
            targets[first_edges],
            first_edges - self._edge_steps[node_depths - 1],
        )
        self._count = max(sources.max(), targets.max()) + 1
        n_vectorized_depths = np.count_nonzero(np.diff(self._node_steps) > _FEW_WORDS)
        self._edge_steps = self._edge_steps[: n_vectorized_depths + 1]
        self._last_targets = targets[self._edge_steps[-1] :].copy()

    def run(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths into each node."""
        node_scores = np.zeros(self._count)
        weights = log_probs.take(self._pieces)
        for edges, nodes in zip(pairwise(self._edge_steps), pairwise(self._node_steps)):
            edges, nodes = slice(*edges), slice(*nodes)
            path_scores = node_scores.take(self._sources[edges]) + weights[edges]
            node_scores[self._nodes[nodes]] = np.logaddexp.reduceat(
                path_scores, self._firsts[nodes]
            )
        tail = slice(self._edge_steps[-1], None)
        scores_view = memoryview(node_scores)
        prev_target = None
        tail_edges = self._sources[tail], self._last_targets, weights[tail]
        for source, target, weight in zip(*map(memoryview, tail_edges)):
            score = scores_view[source] + weight
            if target == prev_target:
                score = max(score, scores_view[target]) + math.log1p(
                    math.exp(-abs(score - scores_view[target]))
                )
            scores_view[target], prev_target = score, target
        return node_scores
