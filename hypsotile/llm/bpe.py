"""Byte-level BPE encoding and decoding with a given token-to-rank vocabulary.

Each text is pre-tokenized into pieces. Each piece has a segment tree over its byte positions, whose
root holds the leftmost pair with the lowest rank. A merge updates three leaves: the two merged
tokens and the preceding token, so a piece of n bytes costs O(n log n). A task encodes each distinct
piece once per batch slice, and vectorizes merges across pieces of similar length. No shuffle is
needed.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from hypsotile.llm.batches import (
    to_list_array,
    make_arrow_udf,
    counts_to_offsets,
    sanitize_text,
    concat_ranges,
    iter_slices,
)

# The published pre-tokenization pattern for the 50k vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and digits added after Unicode 16. tiktoken treats them as unassigned, so they are
# replaced with an unassigned code point when computing split boundaries.
_RECENT_UNICODE_PATTERN = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_UNASSIGNED = "\uffff"

# Sentinel for an empty position or an unmergeable pair. Sorts after all valid ranks.
_NO_RANK = (1 << 30) - 1
# Large slices deduplicate more pieces, while small steps fit in the CPU cache.
_SLICE_BYTES = 6 << 20
_STEP_BYTES = 128 << 10
# With this many pieces or fewer, scalar merges are faster than vectorized NumPy calls.
_FEW_PIECES = 4

# An array of tree indices, or a single index.
Trees = np.ndarray | int


class Tokenizer:
    """Column functions for BPE tokenization. The vocabulary is broadcast once.

    Special token strings are encoded as plain text. Rows are encoded independently, so duplicate
    rows get the same ids and empty input gives empty output. A very long text uses about 18 bytes
    of memory per character, and an unbroken megabyte of letters takes seconds to encode.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        self._spark = spark
        self._codec = spark.sparkContext.broadcast(Codec(ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array."""
        return self._function(Codec.encode, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null for a null array or any null or unknown id."""
        return self._function(Codec.decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return the token ``ids`` and their ``decoded`` bytes using a single Python UDF."""
        result_type = "struct<ids: array<int>, decoded: binary>"
        return self._function(Codec.round_trip, result_type)(sanitize_text(text))

    def _function(
        self, method: Callable, result_type: str
    ) -> Callable[[Column | str], Column]:
        codec = self._codec
        return make_arrow_udf(
            self._spark,
            lambda values: method(codec.value, values),
            result_type,
            _SLICE_BYTES,
        )


class MinTrees:
    """One min segment tree per row of a rank matrix, whose width must be a power of two."""

    def __init__(self, ranks: np.ndarray) -> None:
        n_trees, self._width = ranks.shape
        # Pack the position into the low bits so that ties resolve to the leftmost pair.
        nodes = np.empty((n_trees, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks << 32 | np.arange(self._width)
        start = self._width
        while start := start // 2:
            children = nodes[:, 2 * start : 4 * start]
            nodes[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()
        self._cells = memoryview(self._nodes)
        self._levels = np.arange(self._width.bit_length())[:, None]

    def minimum(self, trees: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each of the given trees."""
        roots = self._nodes[2 * self._width * trees + 1]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(
        self, trees: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per tree and recompute its ancestors as a running minimum over siblings."""
        path = 2 * self._width * trees + ((self._width + positions) >> self._levels)
        values = np.empty_like(path)
        values[0] = ranks << 32 | positions
        values[1:] = self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(values)

    def minimum_of_one(self, tree: int) -> tuple[int, int]:
        """Scalar version of `minimum`."""
        return divmod(self._nodes.item(2 * self._width * tree + 1), 1 << 32)

    def update_one(self, tree: int, position: int, rank: int) -> None:
        """Scalar version of `update`. Stops early at the first unchanged ancestor."""
        nodes = self._cells[2 * self._width * tree :]
        node = self._width + position
        value = rank << 32 | position
        while node and nodes[node] != value:
            nodes[node] = value
            if (sibling := nodes[node ^ 1]) < value:
                value = sibling
            node >>= 1


class Codec:
    """Vocabulary lookup tables, with encoding and decoding of Arrow arrays."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        # Two tokens can merge if their concatenation is a token, regardless of how it was learned.
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (1 << 62, _NO_RANK)]).T.copy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces = pa.concat_arrays(map(self._split, iter_slices(texts, _STEP_BYTES)))
        dict_encoded = pieces.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        counts = ids.value_lengths().fill_null(0).to_numpy()
        decoded = pc.binary_join(to_list_array(tokens, counts_to_offsets(counts)), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ids of each text and the bytes they decode to."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _split(self, texts: pa.Array) -> pa.ListArray:
        has_recent_unicode = pc.match_substring_regex(
            texts, _RECENT_UNICODE_PATTERN.pattern
        ).to_pylist()
        pieces = list(map(self._pieces, texts.to_pylist(), has_recent_unicode))
        return pa.array(pieces, pa.list_(pa.string()))

    def _pieces(self, text: str, has_recent_unicode: bool) -> list[str]:
        if not has_recent_unicode:
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(_RECENT_UNICODE_PATTERN.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(pieces).to_numpy()
        offsets = counts_to_offsets(sizes)
        content = pc.binary_join(to_list_array(pieces, [0, len(pieces)]), b"")[
            0
        ].as_py()
        ids = self._byte_ids[np.frombuffer(content, np.uint8)]

        # A piece found in the vocabulary maps directly to its id, even if no merges produce it.
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        in_vocab = piece_ids != _NO_RANK
        ids[np.repeat(in_vocab, sizes)] = _NO_RANK
        ids[offsets[:-1][in_vocab]] = piece_ids[in_vocab]

        widths = np.where(in_vocab, 0, 1 << np.frexp(sizes)[1])
        for width in np.unique(widths[widths > 2]).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(1, _STEP_BYTES // width)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                positions = concat_ranges(offsets[batch], sizes[batch])
                mask = np.arange(width) < sizes[batch, None]
                padded_ids = np.full(mask.shape, _NO_RANK)
                padded_ids[mask] = ids[positions]
                self._merge(padded_ids)
                ids[positions] = padded_ids[mask]
        token_positions = np.flatnonzero(ids != _NO_RANK)
        return to_list_array(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _merge(self, padded_ids: np.ndarray) -> None:
        """Apply BPE merges in place. Each row is a circular linked list ending in a sentinel."""
        n_rows, width = padded_ids.shape
        positions = np.arange(padded_ids.size).reshape(padded_ids.shape)
        prev_pos, next_pos = (
            np.roll(positions, shift, axis=1).ravel() for shift in (1, -1)
        )
        tokens = padded_ids.ravel()
        trees = MinTrees(self._rank(tokens, tokens[next_pos]).reshape(padded_ids.shape))

        def merge_pair(
            rows: Trees,
            best: tuple,
            linked_list: Sequence,
            get_rank: Callable,
            update: Callable,
        ) -> None:
            (merged, position), (tokens, prev_pos, next_pos), offset = (
                best,
                linked_list,
                rows * width,
            )
            left = offset + position
            previous, right = prev_pos[left], next_pos[left]
            following = next_pos[right]
            tokens[left], tokens[right] = merged, _NO_RANK
            next_pos[left], prev_pos[following] = following, left
            update(rows, right - offset, _NO_RANK)
            update(rows, position, get_rank(merged, tokens[following]))
            update(rows, previous - offset, get_rank(tokens[previous], merged))

        rows, linked_list = np.arange(n_rows), (tokens, prev_pos, next_pos)
        while len(rows := rows[trees.minimum(rows)[0] != _NO_RANK]) > _FEW_PIECES:
            merge_pair(rows, trees.minimum(rows), linked_list, self._rank, trees.update)
        views = [*map(memoryview, linked_list)]
        get_cached_rank = lru_cache(1 << 16)(
            lambda left, right: int(self._rank(left, right))
        )
        for row in rows.tolist():
            while (best := trees.minimum_of_one(row))[0] != _NO_RANK:
                merge_pair(row, best, views, get_cached_rank, trees.update_one)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)
