"""Vectorized word tokenization and hashing that ignores case and punctuation."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex

from hypsotile.llm.batches import counts_to_offsets, concat_ranges

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
WINDOW_CHARS = 500_000

# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Odd multipliers with well-mixed bits, for hashing modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIXER = 0xBF58476D1CE4E5B9


class Words:
    """A batch of texts tokenized into words, stored as flat arrays in reading order.

    ``points`` holds the code points of all texts, each text followed by a space, and ``origins``
    holds each text's start offset. Word i is ``points[starts[i]:ends[i]]`` and belongs to text
    ``owners[i]``. Text t contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[str], alphabet: str = LETTERS_AND_DIGITS
    ) -> None:
        self.points = _code_points(" ".join([*texts, ""]))
        self.origins = counts_to_offsets([len(text) + 1 for text in texts])
        self._folded = _case_folding_table(alphabet).take(self.points)
        is_word_char = self._folded > 0
        is_joinable = is_word_char & ~members(_UNSPACED_SCRIPTS).take(self.points)
        continues_word = np.concatenate(
            ([False], is_joinable[:-1] & is_joinable[1:], [False])
        )
        self.starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each lowercased word."""
        powers, inverse_powers = _hash_powers(1 << len(self.points).bit_length())
        sums = np.add.reduceat(self._folded * powers[: len(self.points)], self.starts)
        return mix(sums * inverse_powers[self.starts])

    def ngrams(
        self, n: int, among: np.ndarray | None = None, gap: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each n-gram that lies within a single text.

        ``among`` restricts the starting indices. The word at position ``gap`` of each n-gram is
        excluded from the hash.
        """
        count = max(0, len(self.starts) - n + 1)
        start_indices = np.arange(count) if among is None else among[among < count]

        def take_at_offset(values: np.ndarray, offset: int) -> np.ndarray:
            return (
                values[offset : offset + count]
                if among is None
                else values[start_indices + offset]
            )

        ngram_hashes = np.zeros(len(start_indices), np.uint64)
        for offset in range(n):
            ngram_hashes *= np.uint64(_HASH_BASE)
            if offset != gap:
                ngram_hashes += take_at_offset(self.hashes, offset)
        in_same_text = take_at_offset(self.owners, 0) == take_at_offset(
            self.owners, n - 1
        )
        return start_indices[in_same_text], mix(ngram_hashes[in_same_text])

    def spell(self, word_indices: np.ndarray) -> str:
        """Return the selected words as one lowercase string, each preceded by a space."""
        lengths = self.ends[word_indices] - self.starts[word_indices] + 1
        code_points = self._folded[
            concat_ranges(self.starts[word_indices] - 1, lengths)
        ]
        code_points[counts_to_offsets(lengths)[:-1]] = ord(" ")
        return code_points.tobytes().decode("utf-32-le")


@dataclass(frozen=True)
class Window:
    """A tokenized chunk starting at word ``first_word`` and code point ``first_char`` of its text.

    Only the first ``n_words`` and ``n_chars`` belong to this window. The rest overlap the next one.
    """

    words: Words
    first_word: int
    first_char: int
    n_words: int
    n_chars: int


def iter_windows(
    texts: pa.Array, alphabet: str = LETTERS_AND_DIGITS, lookahead: int = 0
) -> Iterator[Window]:
    """Tokenize a batch as one window, or as several if it consists of a single long text.

    Each window includes ``lookahead`` complete words from the next one, and grows beyond
    `WINDOW_CHARS` only when needed to fit them. Memory use is about 50 bytes per character.
    """
    strings, first_word, first_char, window_size = texts.to_pylist(), 0, 0, WINDOW_CHARS
    while len(strings) == 1 and first_char + window_size < len(strings[0]):
        words = Words([strings[0][first_char : first_char + window_size]], alphabet)
        # The last word may be truncated.
        n_words = max(0, len(words.starts) - lookahead - 1)
        if n_chars := int(words.starts[n_words]) if len(words.starts) else window_size:
            yield Window(words, first_word, first_char, n_words, n_chars)
        first_word, first_char = first_word + n_words, first_char + n_chars
        window_size = WINDOW_CHARS if n_chars else 2 * window_size
    words = Words([text[first_char:] for text in strings], alphabet)
    yield Window(words, first_word, first_char, len(words.starts), len(words.points))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Apply a bit-mixing finalizer to unsigned 64-bit hashes."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_MIXER)
    return mixed ^ (mixed >> 29)


@lru_cache
def members(character_class: str) -> np.ndarray:
    """Return a boolean lookup table of the code points that match a regex character class."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    table = np.zeros(sys.maxunicode + 1, bool)
    characters = all_code_points.decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(f"{character_class}+", characters):
        table[match.start() : match.end()] = True
    return table


@lru_cache
def _case_folding_table(alphabet: str) -> np.ndarray:
    """Map each code point to its lowercase form, or to 0 if it is not in the alphabet."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    uppercase = np.flatnonzero(members(r"[\p{Lu}\p{Lt}]"))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table * members(alphabet)


@lru_cache(maxsize=2)
def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return powers of the hash base and of its modular inverse.

    The inverse powers make a word's polynomial hash independent of its position.
    """
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
