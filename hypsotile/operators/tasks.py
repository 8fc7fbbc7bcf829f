"""Run NumPy code on rows containing rasters, using Arrow for data transfer.

A task function receives rows as named tuples, with array columns as NumPy arrays. It yields
either dicts, one per output row, or `Columns`, each a batch of rows. Columns missing from a dict
become null, and keys outside the schema are ignored. Input and output are streamed. The session
sets the input batch size (see `configure_arrow_batch_size`), and each batch is converted to Python
objects one slice at a time. Output is emitted in slices of the same size.
"""

import gc
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hypsotile.session import get_target_parallelism, ship_package

Record = Any
Output = Iterable[dict]
RowsFunction = Callable[[Iterator[Record]], Output]

_SLICE_BYTES = 1 << 20


class Columns(dict):
    """A columnar batch of output rows as equal-length arrays. Scalars are repeated for each row."""


def map_partitions(df: DataFrame, function: RowsFunction, schema: str) -> DataFrame:
    """Apply a function to the rows of each partition."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_imports()
        rows = (row for batch in batches for row in iter_records(batch))
        return _to_batches(function(rows), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_rows(
    df: DataFrame, function: Callable[[Record], Output], schema: str
) -> DataFrame:
    """Apply a function to each row."""
    return map_partitions(
        df, lambda rows: (item for row in rows for item in function(row)), schema
    )


def map_partition_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: RowsFunction,
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply a function to the rows that share a key within one partition, without a shuffle."""

    def process_partition(rows: Iterator[Record]) -> Output:
        for _, group in groupby(rows, attrgetter(*keys)):
            yield from function(group)

    return map_partitions(
        df.sortWithinPartitions(*keys, *order), process_partition, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: RowsFunction,
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Shuffle by key and apply a function to each group. Small groups share an Arrow batch."""
    return map_partition_groups(df.repartition(*keys), keys, function, schema, order)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all cores, for rows that are small but CPU-intensive.

    By default, Spark sizes partitions by bytes and would coalesce such rows into very few tasks.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Output],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by key and apply a function per group. Group size must be bounded."""
    spark_schema, arrow_schema = _prepare_schemas(left, schema)

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        batches = _to_batches(function(left_table, right_table), arrow_schema)
        return pa.Table.from_batches(batches, arrow_schema)

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, spark_schema)
    )


def iter_records(batch: pa.RecordBatch | pa.Table) -> Iterator[Record]:
    """Yield the rows of an Arrow batch or table as named tuples."""
    for chunk in batch.to_batches() if isinstance(batch, pa.Table) else [batch]:
        if len(chunk) > 1 and chunk.nbytes > _SLICE_BYTES:
            yield from iter_records(chunk[: len(chunk) // 2])
            yield from iter_records(chunk[len(chunk) // 2 :])
        elif len(chunk):
            record_cls = _record_type(tuple(chunk.schema.names))
            yield from map(record_cls, *map(_values, chunk.columns))


def _prepare_schemas(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


@lru_cache
def _freeze_imports() -> None:
    """Freeze existing objects so garbage collection after each task skips imported modules."""
    gc.freeze()


@lru_cache
def _record_type(names: tuple[str, ...]) -> type:
    return namedtuple("Record", names)


def _values(values: pa.Array) -> list:
    """Convert an Arrow column to a list. Null arrays become empty; null array elements become 0."""
    if pa.types.is_integer(values.type) and not values.null_count:
        return values.to_numpy().tolist()
    if not pa.types.is_list(values.type):
        return values.to_pylist()
    # A sliced list column still exposes the child values of the entire batch.
    offsets = values.offsets.to_numpy()
    items = values.values[offsets[0] : offsets[-1]]
    flat = (items.fill_null(0) if items.null_count else items).to_numpy()
    return [flat[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())]


def _to_batches(output: Output, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for item in output:
        buffer.append(item)
        buffered_bytes += sum(map(_size, item.values()))
        if buffered_bytes >= _SLICE_BYTES:
            yield _to_batch(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_batch(buffer, schema)


def _size(value: object) -> int:
    return (
        len(value)
        if isinstance(value, bytes | str)
        else getattr(value, "nbytes", 0) + 32
    )


def _to_batch(items: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    if not isinstance(items[0], Columns):
        return pa.RecordBatch.from_pylist(items, schema)
    chunks = [
        np.broadcast_arrays(*(item[name] for name in schema.names)) for item in items
    ]
    columns = list(map(pa.array, map(np.concatenate, zip(*chunks)), schema.types))
    return pa.RecordBatch.from_arrays(columns, schema=schema)
