"""Joins, rankings and sorts that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypsotile.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 500_000

_MAX_HOT_KEYS = 10_000
_GROUP_SALTS = 1024


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` is within the broadcast limit.

    ``max_rows`` must be a guaranteed upper bound on the row count. Rows are assumed to be narrow.
    """
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Map-side aggregation keeps the shuffle small."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("winner")
    return rows.groupBy(*keys).agg(latest).select(*keys, "winner.*")


def add_salts(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column that splits hot keys in ``many`` and replicates them in ``few``.

    Only the hottest keys are broadcast. All other keys get a single salt, which does not affect
    correctness. Pass ``counts`` to reuse a precomputed ``count`` per key.
    """
    keys = list(keys)
    counts = many.groupBy(*keys).count() if counts is None else counts
    hot_counts = counts.filter(F.col("count") > rows_per_salt).orderBy(
        F.desc("count"), *keys
    )
    hot_keys = hot_counts.limit(_MAX_HOT_KEYS).select(
        F.struct(*keys).alias("hot_key"),
        F.ceil(F.col("count") / rows_per_salt).alias("salts"),
    )
    salt_count = F.coalesce("salts", F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("hot_key"), "left"
        )
        return joined.withColumn("salt", salt).drop("hot_key", "salts")

    return (
        with_salt(many, F.pmod(F.xxhash64(spread_by), salt_count)),
        with_salt(few, F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``many`` with `add_salts`."""
    many, few = add_salts(many, few, keys, spread_by, rows_per_salt, counts)
    # Force a sort-merge join: Spark can badly underestimate the output of explode or a Python task.
    return many.join(few.hint("merge"), [*keys, "salt"], how).drop("salt")


def with_group_summary(
    rows: DataFrame, keys: Sequence[str], spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row using a salted join.

    A window would move each group into a single partition. The summary is replicated only for the
    salts present in its group, so small groups add no overhead.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(_GROUP_SALTS)))
    summary = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("salt").alias("salt")
    )
    return salted.join(
        summary.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def with_range_slices(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition rows evenly by ``order`` and add the partition ID as ``slice``.

    Ordered processing within a key can then run per key and slice, and be combined using one
    summary per slice. Range boundaries are sampled, so materialize the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())


def exact_percentile(
    rows: DataFrame, key: str, value_col: str, percent: int
) -> DataFrame:
    """Return the exact nearest-rank percentile for each key.

    This is the smallest value with at least ``percent`` percent of the key's rows at or below it.
    Per-slice counts locate the slice containing that value, and only that slice is ranked.
    """
    counts = materialize(
        with_range_slices(rows.groupBy(key, value_col).count(), key, value_col)
    )
    key_window = Window.partitionBy(key)
    slices = counts.groupBy(key, "slice").agg(F.sum("count").alias("size"))
    preceding_count = F.sum("size").over(key_window.orderBy("slice")) - F.col("size")
    # Scale by 100 to keep the comparison in integer arithmetic.
    local_rank = percent * F.sum("size").over(key_window) - 100 * preceding_count
    target_slices = slices.withColumn("lacking", local_rank).filter(
        "lacking between 1 and 100 * size"
    )
    rank_reached = 100 * F.sum("count").over(key_window.orderBy(value_col)) >= F.col(
        "lacking"
    )
    ranked = counts.join(target_slices, [key, "slice"]).withColumn(
        "reached", rank_reached
    )
    return ranked.filter("reached").groupBy(key).agg(F.min(value_col).alias(value_col))
