"""Align two tokenizations of the same texts to map one vocabulary onto the other.

A group ends wherever tokens from both sides end at the same byte offset. Two tokens are linked if
their byte ranges overlap. Each task works entirely in Arrow: lists are flattened with their parent
indices, segmented cumulative sums give the byte offsets, a hash join on document and end offset
finds the groups, and ``Table.group_by`` counts the links. Spark merges the partial counts, so only
id pairs are shuffled, never texts or tokens.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hypsotile.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    map_slices,
    counts_to_offsets,
    sanitize_text,
    segment_sums,
    iter_slices,
)
from hypsotile.llm.tokenizer_pair import SIDES, TokenizerPair
from hypsotile.operators.skew import salted_join
from hypsotile.sources.parquet import materialize_as_table

# Maximum number of id pairs to broadcast, at 17 bytes each. Larger tables fall back to a join.
MAX_BROADCAST_PAIRS = 4_000_000

_TEXT_BYTES = 5 << 19
_ROW_GROUP_BYTES = 4 << 20
_PAIR_COLUMNS = ["a_id", "b_id"]
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")
# Delimiters after an id: within a side, at the end of a group's A side, and at the end of a group.
_SEPARATORS = ",|;"

Lengths = Mapping[str, pa.Array]
Scorer = Callable[[pa.Table], Mapping[str, np.ndarray]]


class AlignedCorpus:
    """A corpus whose full texts are encoded once by both tokenizers.

    Texts that are null, empty or fail to round-trip through either tokenizer have no tokens.
    Duplicate rows are counted separately, ids may be null, extra columns are ignored, and empty
    input gives empty results. Very long texts are aligned in parts and use about 20 bytes of
    memory per input byte.
    """

    def __init__(self, docs: DataFrame, tokenizers: TokenizerPair) -> None:
        self._lengths = lengths = {
            side: pc.binary_length(token_bytes).cast(pa.int64())
            for side, token_bytes in tokenizers.spellings.items()
        }
        broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizers)

        def encode(batch: pa.RecordBatch) -> dict:
            parts = broadcast_tokenizers.value.encode(batch["text"])
            return {"doc_id": batch["doc_id"], "parts": _pack_token_ids(parts, lengths)}

        texts = docs.select("doc_id", sanitize_text().alias("text"))
        parts_schema = StructType.fromDDL("parts array<struct<a: binary, b: binary>>")
        encoded = map_slices(
            texts, encode, StructType([texts.schema[0], *parts_schema]), _TEXT_BYTES
        )
        with_row_ids = encoded.withColumn("row", F.monotonically_increasing_id())
        self._tokens = materialize_as_table(
            with_row_ids, {"parquet.block.size": _ROW_GROUP_BYTES}
        )

    @cached_property
    def link_counts(self) -> DataFrame:
        """Corpus-wide link ``count`` for each (``a_id``, ``b_id``) pair.

        ``best`` flags the highest count for each B id, including ties.
        """
        lengths = self._lengths

        def count_batch_links(parts: pa.RecordBatch) -> dict:
            return _align(parts, lengths).count_links(_PAIR_COLUMNS)

        schema = "a_id int, b_id int, count_all bigint"
        partial_counts = map_slices(
            self._tokens.select(F.inline("parts")), count_batch_links, schema
        )
        counts = partial_counts.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("count_all").alias("count")
        )
        # Each window partition is bounded by the size of A's vocabulary.
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        return materialize_as_table(
            counts.withColumn("best", F.col("count") == max_count)
        )

    def documents(self) -> DataFrame:
        """Return each row's ``doc_id``, metrics and ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``.

        The size metrics are ``n_a``, ``n_b``, ``n_groups`` and ``n_links``. ``n_best`` counts the
        row's links flagged as best in `link_counts`, and ``count_sum`` sums the corpus-wide counts
        of all its links.
        """
        if self.link_counts.count() <= MAX_BROADCAST_PAIRS:
            metrics = self._measured(self._broadcast_scorer())
        else:
            scored = self._measured().join(self._joined_scores(), "row", "left")
            metrics = scored.fillna(0, list(_SCORE_COLUMNS))
        return metrics.select("doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS, "groups")

    def _measured(self, score: Scorer | None = None) -> DataFrame:
        lengths = self._lengths
        metric_columns = (*_SIZE_COLUMNS, *(_SCORE_COLUMNS if score else ()))

        def compute_part_metrics(parts: pa.RecordBatch) -> Iterator[pa.Table]:
            for chunk in iter_slices(parts, SLICE_BYTES):
                alignment = _align(chunk, lengths)
                scores = score(alignment.links) if score else {}
                yield pa.table(
                    {**alignment.sizes(), **scores, "groups": alignment.spell()}
                )

        def compute_metrics(batch: pa.RecordBatch) -> dict:
            n_parts = batch["parts"].value_lengths().to_numpy()
            fields = [
                *((name, pa.int64()) for name in metric_columns),
                ("groups", pa.string()),
            ]
            part_metrics = compute_part_metrics(
                pa.RecordBatch.from_struct_array(batch["parts"].flatten())
            )
            parts = pa.concat_tables([pa.schema(fields).empty_table(), *part_metrics])
            group_strings = to_list_array(
                parts["groups"].combine_chunks(), counts_to_offsets(n_parts)
            )
            return {
                **{name: batch[name] for name in ("doc_id", "row")},
                **{
                    name: segment_sums(parts[name].to_numpy(), n_parts)
                    for name in metric_columns
                },
                "groups": pc.binary_join(group_strings, ";"),
            }

        ddl = ", ".join(
            [*(f"{name} bigint" for name in ("row", *metric_columns)), "groups string"]
        )
        schema = StructType([self._tokens.schema["doc_id"], *StructType.fromDDL(ddl)])
        return map_slices(self._tokens, compute_metrics, schema)

    def _broadcast_scorer(self) -> Scorer:
        counts = self.link_counts.toArrow().sort_by(
            [(name, "ascending") for name in _PAIR_COLUMNS]
        )
        columns = _pair_keys(counts), counts["best"], counts["count"]
        broadcast_counts = self._tokens.sparkSession.sparkContext.broadcast(
            [c.to_numpy() for c in columns]
        )

        def score_links(links: pa.Table) -> dict:
            keys, *values = broadcast_counts.value
            pairs = _pair_keys(links).combine_chunks().dictionary_encode()
            indices = np.searchsorted(keys, pairs.dictionary.to_numpy())[
                pairs.indices.to_numpy()
            ]
            link_scores = {
                name: column[indices] for name, column in zip(_SCORE_COLUMNS, values)
            }
            scored = pa.table({"document": links["document"], **link_scores})
            grouped = scored.group_by("document", use_threads=False)
            sums = grouped.aggregate(
                [(name, "sum") for name in _SCORE_COLUMNS]
            ).sort_by("document")
            return {
                name: sums[f"{name}_sum"].cast(pa.int64()) for name in _SCORE_COLUMNS
            }

        return score_links

    def _joined_scores(self) -> DataFrame:
        lengths = self._lengths

        def count_part_links(parts: pa.RecordBatch) -> dict:
            counts = _align(parts, lengths).count_links(["document", *_PAIR_COLUMNS])
            return {**counts, "row": parts["row"].take(counts["document"])}

        schema = "row bigint, a_id int, b_id int, count_all bigint"
        part_counts = map_slices(
            self._tokens.select("row", F.inline("parts")), count_part_links, schema
        )
        joined = salted_join(
            part_counts, self.link_counts, _PAIR_COLUMNS, "row", counts=self.link_counts
        )
        return joined.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("count_all"))).alias("n_best"),
            F.sum(F.col("count") * F.col("count_all")).alias("count_sum"),
        )


class Alignment:
    """Groups and links for a batch of non-empty id lists ``a`` and ``b`` encoding the same text."""

    def __init__(self, documents: pa.RecordBatch, lengths: Lengths) -> None:
        self._a, self._b = (_Tokens(documents[side], lengths[side]) for side in SIDES)

    @cached_property
    def closers(self) -> tuple[np.ndarray, np.ndarray]:
        """Boolean masks, one per side, marking the last token of each group."""
        a = self._a
        b = self._b
        join_keys = ["document", "end"]
        group_ends = a.ends("a").join(
            b.ends("b"), join_keys, join_type="inner", use_threads=False
        )
        return a.mask(group_ends["a"]), b.mask(group_ends["b"])

    @cached_property
    def links(self) -> pa.Table:
        """``document``, ``a_id`` and ``b_id`` per link. Every overlap ends at a token boundary."""
        a, b = self._a, self._b
        a_end_links = a.documents, a.ids, b.ids.take(b.holders(a.last_bytes))
        a_indices = a.holders(b.last_bytes)
        ends_inside_a = pc.not_equal(a.last_bytes.take(a_indices), b.last_bytes)
        b_end_links = (
            col.filter(ends_inside_a)
            for col in (b.documents, a.ids.take(a_indices), b.ids)
        )
        columns = map(pa.chunked_array, zip(a_end_links, b_end_links))
        return pa.table(list(columns), ["document", *_PAIR_COLUMNS])

    def count_links(self, keys: list[str]) -> dict[str, pa.Array]:
        """Group `links` by ``keys`` and return the key columns with their ``count_all``."""
        counts = self.links.group_by(keys, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return {name: counts[name].combine_chunks() for name in counts.column_names}

    def sizes(self) -> dict[str, np.ndarray]:
        """Count the A tokens, B tokens, groups and links in each document."""
        n_a, n_b = self._a.counts, self._b.counts
        n_groups = segment_sums(self.closers[0], n_a)
        return dict(zip(_SIZE_COLUMNS, (n_a, n_b, n_groups, n_a + n_b - n_groups)))

    def spell(self) -> pa.StringArray:
        """Serialize each document's groups to a string."""
        a, b, (a_is_last, b_is_last) = self._a, self._b, self.closers
        a_ends = np.flatnonzero(a_is_last) + 1
        b_ends = np.flatnonzero(b_is_last) + 1
        run_lengths = np.diff(
            np.column_stack((a_ends, b_ends)), axis=0, prepend=0
        ).ravel()
        from_a = np.tile([True, False], len(a_ends)).repeat(run_lengths)
        codes = np.empty(len(from_a), np.int32)
        codes[np.flatnonzero(from_a)] = len(_SEPARATORS) * a.ids.to_numpy() + a_is_last
        codes[np.flatnonzero(~from_a)] = (
            len(_SEPARATORS) * b.ids.to_numpy() + 2 * b_is_last
        )
        id_strings = _number_strings(max(a.vocabulary_size, b.vocabulary_size)).take(
            codes
        )
        texts = pc.binary_join(
            to_list_array(id_strings, counts_to_offsets(a.counts + b.counts)), ""
        )
        return pc.ascii_rtrim(texts, _SEPARATORS)


class _Tokens:
    """One side's tokens in document order. ``last_bytes`` offsets are relative to the batch."""

    def __init__(self, id_lists: pa.ListArray, lengths: pa.Array) -> None:
        self.vocabulary_size = len(lengths)
        self.ids = pc.list_flatten(id_lists)
        self.documents = pc.list_parent_indices(id_lists)
        self.counts = id_lists.value_lengths().to_numpy().astype(np.int64)
        sizes = pa.concat_arrays([pa.array([0]), lengths.take(self.ids)])
        self._offsets = pc.cumulative_sum(sizes)
        self.last_bytes = pc.subtract(self._offsets[1:], 1)

    def ends(self, name: str) -> pa.Table:
        """Return each token's index, ``document`` and ``end`` byte offset within that document."""
        doc_starts = self._offsets.take(counts_to_offsets(self.counts)).take(
            self.documents
        )
        keys = {
            "document": self.documents,
            "end": pc.subtract(self._offsets[1:], doc_starts),
        }
        int32_keys = {key: column.cast(pa.int32()) for key, column in keys.items()}
        return pa.table({**int32_keys, name: np.arange(len(self.ids), dtype=np.int32)})

    def mask(self, indices: pa.ChunkedArray) -> np.ndarray:
        """Return a boolean mask selecting the tokens at ``indices``."""
        selected = np.zeros(len(self.ids), bool)
        selected[indices.to_numpy()] = True
        return selected

    def holders(self, byte_offsets: pa.Array) -> pa.Array:
        """Return the index of the token containing each byte offset."""
        placeholders = pa.nulls(self._offsets[-1].as_py())
        tokens = pa.LargeListArray.from_arrays(self._offsets, placeholders)
        return pc.list_parent_indices(tokens).take(byte_offsets)


def _pack_token_ids(parts: pa.ListArray, lengths: Lengths) -> pa.ListArray:
    """Pack id lists into binary values, which Spark copies in bulk instead of per element."""

    def pack(ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy().astype(_id_type(lengths))
        offsets = counts_to_offsets(ids.value_lengths().to_numpy()).tolist()
        return pa.array(
            [flat_ids[slice(*bounds)].tobytes() for bounds in pairwise(offsets)],
            pa.binary(),
        )

    sides = pa.StructArray.from_arrays(
        [pack(parts.values.field(side)) for side in SIDES], SIDES
    )
    return to_list_array(sides, parts.offsets)


def _align(parts: pa.RecordBatch, lengths: Lengths) -> Alignment:
    def unpack(packed: pa.Array) -> pa.ListArray:
        ids = np.frombuffer(b"".join(packed.to_pylist()), _id_type(lengths))
        sizes = pc.binary_length(packed).to_numpy() // ids.itemsize
        return to_list_array(ids.astype(np.int32), counts_to_offsets(sizes))

    return Alignment(
        pa.record_batch({side: unpack(parts[side]) for side in SIDES}), lengths
    )


def _id_type(lengths: Lengths) -> np.dtype:
    return np.min_scalar_type(max(map(len, lengths.values()))).newbyteorder("<")


def _pair_keys(pairs: pa.Table) -> pa.ChunkedArray:
    a_ids, b_ids = (pairs[name].cast(pa.int64()) for name in _PAIR_COLUMNS)
    return pc.add(pc.shift_left(a_ids, 32), b_ids)


@lru_cache(maxsize=1)
def _number_strings(count: int) -> pa.StringArray:
    return pa.array(
        f"{token_id}{sep}" for token_id in range(count) for sep in _SEPARATORS
    )
