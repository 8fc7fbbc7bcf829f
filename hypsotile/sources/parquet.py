"""Plain Parquet output, and reader and writer settings for multi-megabyte rows."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from hypsotile.session import new_scratch_path, setting

_ROW_GROUP_BYTES = 64 << 20
_READER_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"


def save(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write a compressed table to a new path and return a DataFrame that reads it back."""
    writer = df.write.options(**(options or {})).partitionBy(*partition_by)
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_table(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Materialize to a scratch table, which suits many small rows far better than `materialize`."""
    return save(df, new_scratch_path(df.sparkSession, "interim"), options=options)


def get_raster_write_options(
    column: str, row_bytes: int, max_rows: int = 1 << 20
) -> dict[str, object]:
    """Return writer options for a column that holds one raster per row.

    Parquet sizes row groups by their compressed bytes, and Spark decodes thousands of rows at a
    time. Flat sea compresses a thousandfold, so without a row limit one batch could exhaust
    executor memory. Dictionary encoding and statistics only add copying overhead for rasters.
    Lowering ``max_rows`` per row group improves row group pruning on sorted tables.
    """
    return {
        "parquet.block.row.count.limit": min(_rows_per_batch(row_bytes), max_rows),
        "parquet.page.size.row.check.min": 1,
        f"parquet.enable.dictionary#{column}": False,
        f"parquet.column.statistics.enabled#{column}": False,
    }


def limit_reader_batch_size(
    spark: SparkSession, row_bytes: int
) -> AbstractContextManager[None]:
    """Cap the reader batch size for raster tables written without `get_raster_write_options`."""
    batch_size = min(
        _rows_per_batch(row_bytes), int(spark.conf.get(_READER_BATCH_SETTING))
    )
    return setting(spark, _READER_BATCH_SETTING, batch_size)


def _rows_per_batch(row_bytes: int) -> int:
    return max(1, _ROW_GROUP_BYTES // row_bytes)
