"""Encode texts with two pretrained tokenizers at once.

Texts are pre-tokenized into words before whitespace and punctuation, at boundaries that no token in
either vocabulary can span. Each worker caches encoded words and only tokenizes cache misses.
"""

import os
import sys
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hypsotile.llm.batches import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    iter_slices,
)
from hypsotile.llm.vocabulary import resolve_vocabulary_path

BYTE_LEVEL = "byte_bpe_50k.json"
SENTENCE_PIECE = "piece_bpe_32k.model"
SIDES = ("a", "b")

WORDS_PER_PART = 1 << 15
REMEMBERED_BYTES = 40 << 20
WINDOW_BYTES = 1 << 20

_WORDS_PER_CALL = 256
_LOOKUP_BYTES = 4 << 20
# Tokenizer A splits identically from these bytes onward, whichever visible character precedes them.
_WORD_START_BYTES = list(b" \n.,;:!?")
# Used to detect whether a tokenizer normalizes case, accents or whitespace.
_PROBE_TEXT = "It's  12 cafés,\n\n\tno ﬁne \n one's\nat "


class TokenizerPair:
    """A byte-level BPE tokenizer from ``tokenizers`` (A) paired with a SentencePiece model (B).

    The model files are only needed on the driver and are read from ``TOKENIZER_DIR`` by default.
    ``spellings`` holds each side's token bytes, indexed by id. ``id_type`` is the smallest dtype
    that fits all token ids.
    """

    def __init__(self, a_path: str | None = None, b_path: str | None = None) -> None:
        self._a_file = resolve_vocabulary_path(a_path, BYTE_LEVEL).read_bytes()
        self._b_file = resolve_vocabulary_path(b_path, SENTENCE_PIECE).read_bytes()
        self._seen: pa.StructArray | None = None
        self._recalls = np.zeros(0, np.int32)
        a, b = self._libraries
        self.spellings = {
            "a": _byte_level_token_bytes(a),
            "b": _sentencepiece_token_bytes(b),
        }
        self.id_type = np.min_scalar_type(max(map(len, self.spellings.values())))
        self._separable = _separable_bytes(self.spellings.values())
        self._check_word_borders()

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_libraries"
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, prefixed with a space, into a list of parts with ids ``a`` and ``b``.

        Parts end on a token boundary on both sides, and only very long texts have more than one.
        Special token strings are treated as plain text. A text has no parts if it is empty or fails
        to round-trip through either tokenizer.
        """
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        words, n_words = _split_into_words(prefixed, self._separable)
        n_parts = -(-n_words // WORDS_PER_PART)
        local_offsets = WORDS_PER_PART * concat_ranges(np.zeros_like(n_parts), n_parts)
        part_offsets = np.append(
            counts_to_offsets(n_words)[:-1].repeat(n_parts) + local_offsets, len(words)
        )
        slices = iter_slices(to_list_array(words, part_offsets), _LOOKUP_BYTES)
        encoded = pa.concat_arrays([*map(self._encode_parts, slices)])

        n_mismatches = segment_sums(encoded.field("misspelt").to_numpy(), n_parts)
        is_valid = (n_mismatches == 0) & (pc.binary_length(prefixed).to_numpy() > 1)
        parts = pa.StructArray.from_arrays([*map(encoded.field, SIDES)], SIDES)
        if not is_valid.all():
            parts = parts.filter(is_valid.repeat(n_parts))
        return to_list_array(parts, counts_to_offsets(n_parts * is_valid))

    @cached_property
    def _libraries(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        a = Tokenizer.from_buffer(self._a_file)
        a.encode_special_tokens = True
        return a, SentencePieceProcessor(model_proto=self._b_file)

    def _encode_parts(self, parts: pa.ListArray) -> pa.StructArray:
        """Encode each word list, counting the words that fail to round-trip in ``misspelt``."""
        encoded = self._look_up(parts.flatten())
        n_words = parts.value_lengths().to_numpy()
        part_offsets = counts_to_offsets(n_words)
        sides = map(encoded.field, SIDES)
        ids = [
            to_list_array(side.values, side.offsets.to_numpy()[part_offsets])
            for side in sides
        ]
        n_mismatches = segment_sums(
            encoded.field("misspelt").to_numpy(zero_copy_only=False), n_words
        )
        return pa.StructArray.from_arrays([*ids, n_mismatches], [*SIDES, "misspelt"])

    def _look_up(self, words: pa.Array) -> pa.StructArray:
        """Encode words through the cache, evicting the least frequently used half when it is full."""
        dict_array = words.dictionary_encode()
        cache = self._encode_words(words[:0]) if self._seen is None else self._seen
        # Probe with the cached words so the hash table is no larger than the slice.
        matches = (
            pc.index_in(cache.field("word"), dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache) + np.arange(len(misses))
        cache = pa.concat_arrays(
            [cache, self._encode_words(dict_array.dictionary.take(misses))]
        )
        hit_counts = np.pad(self._recalls + (matches >= 0), (0, len(misses)))
        if cache.nbytes > REMEMBERED_BYTES:
            retained = np.argsort(-hit_counts, kind="stable")[: len(cache) // 2]
            self._seen, self._recalls = cache.take(retained), hit_counts[retained] // 2
        else:
            self._seen, self._recalls = cache, hit_counts
        names = [*SIDES, "misspelt"]
        entries = pa.StructArray.from_arrays([*map(cache.field, names)], names).take(
            cache_indices
        )
        return entries.take(dict_array.indices)

    def _encode_words(self, words: pa.Array) -> pa.StructArray:
        a, b = self._libraries
        ids: dict[str, list] = {side: [] for side in SIDES}
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            ids["a"] += [
                encoded.ids
                for encoded in a.encode_batch_fast(batch, add_special_tokens=False)
            ]
            # B prepends a space. Insert a newline to separate it from the word, then drop both tokens.
            ids["b"] += [
                encoded[2:]
                for encoded in b.encode([f"\n{w}" for w in batch], num_threads=1)
            ]
        list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        id_lists = {side: pa.array(ids[side], list_type) for side in SIDES}
        mismatches = (
            pc.not_equal(self._spell(side, id_lists[side]), words) for side in SIDES
        )
        fields = {"word": words, **id_lists, "misspelt": pc.or_(*mismatches)}
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _spell(self, side: str, ids: pa.ListArray) -> pa.Array:
        return pc.binary_join(
            to_list_array(self.spellings[side].take(ids.values), ids.offsets), b""
        )

    def _check_word_borders(self) -> None:
        a, b = self._libraries
        expected = {
            "a": a.encode(f" {_PROBE_TEXT}", add_special_tokens=False).ids,
            "b": b.encode(_PROBE_TEXT),
        }
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [[expected]]:
            raise ValueError(
                "both tokenizers must keep texts as they are, and end tokens at words"
            )


def _separable_bytes(vocabularies: Iterable[pa.BinaryArray]) -> np.ndarray:
    """Return a mask of the byte pairs that occur in no token and whose second byte starts a word."""
    tokens = (token for vocabulary in vocabularies for token in vocabulary.to_pylist())
    separable = np.zeros((256, 256), bool)
    separable[:, _WORD_START_BYTES] = True
    separable[*zip(*{pair for token in tokens for pair in pairwise(token)})] = False
    return separable


def _split_into_words(
    texts: pa.Array, separable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split between separable bytes, except after whitespace. Return words and counts per text."""
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = texts.buffers()[2]
    content = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    window_offsets = range(0, len(content), WINDOW_BYTES)
    starts = (
        _word_starts(content, offset, text_offsets, separable)
        for offset in window_offsets
    )
    word_offsets = np.concatenate([*starts, text_offsets[-1:]], dtype=np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets.astype(np.int32)))


def _word_starts(
    content: np.ndarray, start: int, text_offsets: np.ndarray, separable: np.ndarray
) -> np.ndarray:
    """Return the word start offsets within one window. Each text must begin with a space."""
    end = min(start + WINDOW_BYTES, len(content))
    candidates = start + np.flatnonzero(content[start:end] <= max(_WORD_START_BYTES))
    is_boundary = separable[content[candidates - 1], content[candidates]]
    preceding_bytes = np.zeros(len(candidates), np.int32)
    for size, space_codes in enumerate(_whitespace_codes(), 1):
        preceding_bytes |= content.take(candidates - size, mode="clip").astype(
            np.int32
        ) << 8 * (size - 1)
        is_boundary &= ~np.isin(preceding_bytes, space_codes, kind="table")
    is_boundary[
        np.searchsorted(
            candidates, text_offsets[(start <= text_offsets) & (text_offsets < end)]
        )
    ] = True
    return candidates[is_boundary].astype(np.int32)


@lru_cache
def _whitespace_codes() -> list[list[int]]:
    """Return all UTF-8 whitespace sequences as integers, grouped by byte length (1, 2 and 3)."""
    encoded = [
        char.encode() for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    ]
    return [
        [int.from_bytes(code) for code in encoded if len(code) == size]
        for size in (1, 2, 3)
    ]


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Decode each token to bytes. Visible Latin-1 is stored as is, other bytes from U+0100 up."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in visible), 0x100)
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return pa.array(
        [token.translate(byte_decoder).encode("latin-1") for token in tokens]
    )


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.BinaryArray:
    """Decode each piece to bytes. Spaces are stored as U+2581 and raw bytes as ``<0xHH>``."""
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return pa.array(
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in pieces
    )
