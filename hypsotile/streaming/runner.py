"""Shared streaming utilities for checkpointing and exactly-once writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hypsotile.session import SHUFFLE_SETTING, setting, ship_package
from hypsotile.sources.versioned import Marks, VersionedTable

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. A replay has the same stream ID and batch number."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> Marks:
        """The commit metadata that identifies this batch, used to detect replays."""
        return {self.stream_id: self.number}

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether this batch has already been committed to the table."""
        last_batch_id = table.marks().get(self.stream_id)
        return last_batch_id is not None and last_batch_id >= self.number


@dataclass(frozen=True)
class Runner:
    """Starts a streaming query that resumes from ``checkpoint``, a directory on shared storage.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    processes the available data and stops. ``partitions`` overrides the session's shuffle partition
    count for this query, since micro-batches are usually far smaller than the tables the session
    is tuned for. State is stored in RocksDB, so it can exceed executor memory.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that calls ``batch_handler`` for each micro-batch."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            batch_handler(MicroBatch(batch_df, stream_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
        spark = stream_df.sparkSession
        ship_package(spark)
        # A query copies the session config at start, so temporary overrides are sufficient.
        with (
            setting(
                spark,
                SHUFFLE_SETTING,
                self.partitions or spark.conf.get(SHUFFLE_SETTING),
            ),
            setting(spark, _STATE_STORE_SETTING, _ROCKSDB),
        ):
            return writer.start(
                outputMode=output_mode, checkpointLocation=self.checkpoint
            )
