"""Pass text to Python workers in size-bounded Arrow slices to limit off-heap memory usage.

Workers are reused across tasks, so each task releases its unused memory when it finishes.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hypsotile.session import ship_package

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, as each batch is buffered many times.

    Called by the built-in jobs. Operators do not modify the caller's session config.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def iter_slices[Batch: (pa.Array, pa.RecordBatch)](
    batch: Batch, max_bytes: int
) -> Iterator[Batch]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from iter_slices(batch[: len(batch) // 2], max_bytes)
        yield from iter_slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def make_arrow_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that returns one result per array element."""
    ship_package(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, slice_bytes))
        _release_memory()

    return F.arrow_udf(run, return_type)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to each batch slice. It returns any number of rows as a mapping of columns."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(kernel(batch_slice), arrow_schema)
        _release_memory()

    return df.mapInArrow(run, spark_schema)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive integer segments of the given lengths. An empty segment sums to 0."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _release_memory() -> None:
    """Release unused memory from Arrow's allocator and the system allocator, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
