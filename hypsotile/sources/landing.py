"""Read a directory tree as a table of files.

Spark's ``binaryFile`` source silently skips empty files and names that start with a dot or an
underscore. An empty height file still covers its square, and every invalid file name must be
quarantined, so tasks list and read the tree directly. Separating listing from reading also lets a
job filter and repartition the paths before any content is read.
"""

import math
from collections import deque
from collections.abc import Iterator
from functools import reduce

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hypsotile.folders import Folder
from hypsotile.operators.tasks import Output, Record, map_partitions
from hypsotile.session import get_target_parallelism
from hypsotile.sources.files import FileTree
from hypsotile.sources.parquet import materialize_as_table
from hypsotile.sources.tables import FILES_SCHEMA, InputTable

_LISTING_COLUMNS = ["path", "file_name", "modified_at", "length"]
_LISTING_SCHEMA = "path string, file_name string, modified_at timestamp, length bigint"
_LEDGER = InputTable("arrivals", _LISTING_SCHEMA)
_ENTRIES_PER_TASK = 10_000


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read all files and their contents. Paths are relative to ``input_dir``."""
    listing_df = list_files(spark, input_dir).repartition(
        get_target_parallelism(spark), "path"
    )
    return with_contents(listing_df, input_dir)


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list each file's ``path``, ``file_name``, ``modified_at`` and ``length``.

    The listing runs in rounds. Each task traverses its assigned directories until it reaches an
    entry limit, then returns the unvisited subdirectories to be redistributed in the next round.
    This parallelises large subtrees at any depth. Entries are written directly to a scratch table.
    """
    uri = Folder(spark.sparkContext, input_dir).uri
    entry_limit = _ENTRIES_PER_TASK

    def list_partition(directories: Iterator[Record]) -> Output:
        tree, entry_count = FileTree(uri), 0
        for directory in directories:
            queue = deque([directory.path])
            while queue:
                for path, entry in tree.entries(queue.popleft()):
                    entry_count += 1
                    if entry.is_file:
                        values = (path, entry.base_name, entry.mtime, entry.size)
                        yield dict(zip(_LISTING_COLUMNS, values))
                    elif entry.type == FileType.Directory:
                        queue.append(path)
                    while queue and entry_count >= entry_limit:
                        yield {"path": queue.pop()}

    listing_dfs = []
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        listing_dfs.append(
            materialize_as_table(
                map_partitions(pending_df, list_partition, _LISTING_SCHEMA)
            )
        )
        if (
            subdirs_df := listing_dfs[-1].filter("length is null").select("path")
        ).isEmpty():
            return reduce(DataFrame.union, listing_dfs).filter("length is not null")
        pending_df = subdirs_df.repartition(get_target_parallelism(spark), "path")


def with_contents(listing_df: DataFrame, input_dir: str) -> DataFrame:
    """Add each listed file's ``content``, or null if the file is missing or access is denied.

    Any other error fails the task, so that Spark retries it and no data is silently lost.
    """
    uri = Folder(listing_df.sparkSession.sparkContext, input_dir).uri

    def read_partition(files: Iterator[Record]) -> Output:
        tree = FileTree(uri)
        for file in files:
            try:
                content = tree.read(file.path)
            except (FileNotFoundError, PermissionError):
                content = None
            yield dict(file._asdict(), content=content)

    return map_partitions(
        listing_df.select(*_LISTING_COLUMNS), read_partition, FILES_SCHEMA
    )


def record_new_files(
    spark: SparkSession, input_dir: str, ledger_path: str, files_per_batch: int
) -> None:
    """List a directory tree and append newly discovered paths to the ledger table, in batches."""
    Folder(spark.sparkContext, ledger_path).create()
    ledger_df = _LEDGER.read_path(spark, ledger_path)
    new_files_df = materialize_as_table(
        list_files(spark, input_dir).join(ledger_df, "path", "left_anti")
    )
    if num_batches := math.ceil(new_files_df.count() / files_per_batch):
        writer = new_files_df.repartition(num_batches).write.option(
            "maxRecordsPerFile", files_per_batch
        )
        writer.parquet(ledger_path, mode="append")


def read_folder_stream(
    spark: SparkSession, input_dir: str, ledger_path: str, files_per_batch: int
) -> DataFrame:
    """Stream each path in a directory tree once, with the same schema as `read_folder`.

    The stream reads the ledger written by `record_new_files`, which must be retained as long as
    the checkpoint. Existing files are recorded immediately, and `poll_folder` records later ones.
    """
    record_new_files(spark, input_dir, ledger_path, files_per_batch)
    listing_df = _LEDGER.read_stream(spark, ledger_path, files_per_batch=1)
    return with_contents(
        listing_df.repartition(get_target_parallelism(spark), "path"), input_dir
    )


def poll_folder(
    spark: SparkSession,
    input_dir: str,
    ledger_path: str,
    files_per_batch: int,
    query: StreamingQuery,
    interval: str,
) -> None:
    """Record new files at an interval such as ``"1 minute"``, until the query terminates."""
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
        "interval"
    )
    (interval_seconds,) = (
        spark.range(1).select(F.unix_micros(epoch_plus_interval) / 1e6).first()
    )
    while not query.awaitTermination(interval_seconds):
        record_new_files(spark, input_dir, ledger_path, files_per_batch)
