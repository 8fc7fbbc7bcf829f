"""SparkSession setup and shared scratch storage for intermediate job results."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from pathlib import Path
from typing import Any
from urllib.parse import quote

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hypsotile.folders import Folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Raster rows are large. Small batches let the JVM and Python workers run concurrently.
    BATCH_SETTING: "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("hypsotile")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size used by `build_session`, unless one is already configured.

    Spark defaults to 64 MB, and each Python worker needs several times that. The setting is not
    restored, since Spark reads it at execution time. Operators do not modify the caller's session.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, DEFAULT_SETTINGS[BATCH_SETTING])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_SETTING))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core, including any that dynamic allocation may add."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    return spark.sparkContext.defaultParallelism


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    root = _scratch_scope.get() or _get_scratch_root(
        spark.sparkContext, _get_checkpoint_dir(spark)
    )
    return f"{root.uri}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete paths allocated by `new_scratch_path` within a ``with`` block when it exits."""
    with _get_scratch_root(
        spark.sparkContext, _get_checkpoint_dir(spark)
    ).temporary_child("scope") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it, once per application."""
    _ship_package(spark.sparkContext, _get_checkpoint_dir(spark))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    if (
        shared_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return shared_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = Folder(context, f"file:{tempfile.gettempdir()}").child_until_exit(
        "hypsotile"
    )
    context.setCheckpointDir(temp_dir.uri)
    return context.getCheckpointDir()


@lru_cache(maxsize=1)
def _get_scratch_root(context: SparkContext, shared_dir: str) -> Folder:
    return Folder(context, shared_dir).child_until_exit("hypsotile")


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext, shared_dir: str) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # Imported from an archive that --py-files has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    root = _get_scratch_root(context, shared_dir)
    name = f"{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
    root.create_file(name, buffer.getvalue())
    context.addPyFile(quote(f"{root.uri}/{name}", safe=":/@"))
