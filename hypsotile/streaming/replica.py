"""A serving replica of the tile store, updated from its write log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hypsotile.operators.puts import (
    PUT_ORDER,
    get_latest_puts,
    filter_invalid_puts,
    filter_upsert_candidates,
)
from hypsotile.plans.maintenance import get_rejected_puts_table
from hypsotile.session import run_concurrently
from hypsotile.sources.tile_store import TileStore
from hypsotile.streaming.runner import MicroBatch, Runner


def replicate(puts: DataFrame, copy: TileStore, runner: Runner) -> StreamingQuery:
    """Upsert each batch's latest put per key, unless the replica has the same or a newer put.

    The replica itself is the only state, so arbitrarily late puts can still be compared.
    """

    def upsert_latest_puts(batch: MicroBatch) -> None:
        if not batch.is_in(copy):
            latest_df = get_latest_puts(batch.rows, copy.grid)
            copy.upsert(
                filter_upsert_candidates(latest_df, copy.tiles(), PUT_ORDER, "put_id"),
                batch.marks,
            )

    def quarantine_invalid_puts(batch: MicroBatch) -> None:
        rejected_table = get_rejected_puts_table(copy)
        if not batch.is_in(rejected_table):
            rejected_table.upsert(
                filter_invalid_puts(batch.rows, copy.grid), batch.marks
            )

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            copy.spark,
            lambda: upsert_latest_puts(batch),
            lambda: quarantine_invalid_puts(batch),
        )

    return runner.start(puts, process_batch)
