"""Language-agnostic structural and lexical text features."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

from hypsotile.llm.words import Window, members, iter_windows

# Later character classes override earlier ones. Unmatched characters count as symbols.
_CHAR_CLASS_PATTERNS = (
    r"[\p{C}�]",
    r"\s",
    r"\n",
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"[\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}'\"]",
    r"\p{Terminal_Punctuation}",
    r"!",
)
_SHORT_WORD, _LONG_WORD = 3, 20
_TEXT_INDEX_SHIFT = 40

WORD_BUCKETS = 256


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: structural features, then ``WORD_BUCKETS`` hashed word features.

    Structural features cover length and the ratios of character classes, short words, long words
    and repetition. Square roots of the ratios are included so that a linear model can fit
    nonlinear effects near zero.
    """
    n_texts = len(texts)
    counts = 0
    word_keys = []
    trigram_keys = []
    for window in iter_windows(texts, lookahead=2):
        words = window.words
        starts, trigrams = words.ngrams(3)
        counts += _count_window_features(window, n_texts)
        word_keys.append(_pack_text_keys(words.owners, words.hashes)[: window.n_words])
        trigram_keys.append(
            _pack_text_keys(words.owners[starts], trigrams)[starts < window.n_words]
        )
    n_words, n_letters, word_stats, char_counts, bucket_counts = np.hsplit(
        counts, [1, 2, 5, -WORD_BUCKETS]
    )
    per_word = 1 / np.maximum(n_words, 1)
    word_counts = np.hstack(
        (
            word_stats,
            _count_repeats(word_keys, n_texts),
            _count_repeats(trigram_keys, n_texts),
        )
    )
    ratios = np.hstack(
        (char_counts / char_counts.sum(axis=1, keepdims=True), word_counts * per_word)
    )
    log_lengths = np.log1p(np.hstack((n_words, n_letters * per_word)))
    return np.hstack(
        (log_lengths, ratios, np.sqrt(ratios), np.sqrt(bucket_counts * per_word))
    )


def _count_window_features(window: Window, n_texts: int) -> np.ndarray:
    """Count words, letters, short/long/doubled words, character classes and word buckets per text."""
    words = window.words
    in_window = slice(window.n_words)

    def count_by_text(
        text_indices: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            text_indices * n_bins + values, minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)

    lengths = words.ends - words.starts
    equals_next = np.zeros(len(lengths), bool)
    equals_next[:-1] = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    features = (
        lengths > 0,
        lengths,
        lengths <= _SHORT_WORD,
        lengths > _LONG_WORD,
        equals_next,
    )
    char_to_text = np.repeat(np.arange(n_texts), np.diff(words.origins))[
        : window.n_chars
    ]
    return np.column_stack(
        (
            *(
                np.bincount(words.owners[in_window], feature[in_window], n_texts)
                for feature in features
            ),
            count_by_text(
                char_to_text,
                _char_class_table().take(words.points[: window.n_chars]),
                len(_CHAR_CLASS_PATTERNS) + 1,
            ),
            count_by_text(
                words.owners[in_window],
                (words.hashes[in_window] % WORD_BUCKETS).astype(int),
                WORD_BUCKETS,
            ),
        )
    ).astype(float)


def _pack_text_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text_indices << _TEXT_INDEX_SHIFT | (
        hashes >> 64 - _TEXT_INDEX_SHIFT
    ).astype(np.int64)


def _count_repeats(key_chunks: list[np.ndarray], n_texts: int) -> np.ndarray:
    """Count each text's total repeats and those of its most frequent key. Clears ``key_chunks``."""
    keys = np.concatenate(key_chunks)
    key_chunks.clear()
    keys.sort()
    keys = keys[1:][keys[1:] == keys[:-1]]
    unique_keys, counts = np.unique(keys, return_counts=True)
    repeats = np.zeros((2, n_texts), np.int64)
    np.add.at(repeats[0], unique_keys >> _TEXT_INDEX_SHIFT, counts)
    np.maximum.at(repeats[1], unique_keys >> _TEXT_INDEX_SHIFT, counts)
    return repeats.T


@lru_cache
def _char_class_table() -> np.ndarray:
    table = np.zeros(len(members(_CHAR_CLASS_PATTERNS[0])), np.uint8)
    for class_id, pattern in enumerate(_CHAR_CLASS_PATTERNS, 1):
        table[members(pattern)] = class_id
    return table
