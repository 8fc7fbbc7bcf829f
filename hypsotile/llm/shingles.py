"""Word shingle hashing for texts of any length."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import xxhash

WINDOW_BYTES = 1 << 20

_SEED = 42
_SPACE = re.compile(rb"\s")


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of space-joined word shingles in order, one array per text window.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a blank text yields nothing.
    """
    words: list[bytes] = []
    start, too_short = 0, True
    while start < len(text):
        boundary = _SPACE.search(text, start + WINDOW_BYTES)
        end = boundary.end() if boundary else len(text)
        words += text[start:end].lower().split()
        start = end
        if (n_shingles := len(words) - shingle_words + 1) > 0:
            yield _hash_shingles(
                zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, too_short = words[n_shingles:], False
    if words and too_short:
        yield _hash_shingles([words])


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct `shingle_hashes` of a text as int64 values in ascending order."""
    hashes = np.concatenate(
        [_hash_shingles([]), *shingle_hashes(text, shingle_words)]
    ).view(np.int64)
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def _hash_shingles(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
