"""Group rasters by spatial key, salting hot keys to mitigate data skew.

All rows go through one shuffle, so the source is scanned once. A regular key has a single lane
(salt bucket) and is fully grouped by that shuffle. A hot key is salted across several lanes, each
lane is pre-aggregated separately, and only those partial results go through a second shuffle. The
plan therefore branches after the first exchange, which both branches reuse.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.grid import VOID
from hypsotile.operators.granules import SQUARE
from hypsotile.operators.skew import broadcast_if_small
from hypsotile.operators.tasks import (
    Output,
    Record,
    RowsFunction,
    map_partition_groups,
    spread,
)
from hypsotile.rasters.heights import pack, unpack

# A square with more granules than this is treated as a hot key.
HOT_COPIES = 64

_COPIES_PER_TASK = 64

# The spatial key of a square or a block.
Place = tuple[int, int]


@dataclass(frozen=True)
class Lanes:
    """Lane (salt bucket) counts per hot key. The first two ``keys`` columns are the spatial key."""

    counts: Mapping[Place, int]

    @classmethod
    def of_squares(cls, granules: DataFrame) -> "Lanes":
        """Detect hot squares and give each roughly as many lanes as there are rasters per lane.

        Only file names are read. Overcounting is harmless because salting never affects results.
        """
        # Safe to collect: at most one row per square worldwide.
        hot_keys = (
            granules.groupBy(*SQUARE)
            .count()
            .filter(F.col("count") > HOT_COPIES)
            .collect()
        )
        return cls(
            {
                (lat, lng): math.ceil(math.sqrt(n / _COPIES_PER_TASK))
                for lat, lng, n in hot_keys
            }
        )

    def __or__(self, other: "Lanes") -> "Lanes":
        return _build_max_lanes([*self.counts.items(), *other.counts.items()])

    def reaching(self, get_targets: Callable[[int, int], Iterable[Place]]) -> "Lanes":
        """Propagate each hot key's lane count to the target keys its rasters are sent to."""
        return _build_max_lanes(
            (target, n)
            for key, n in self.counts.items()
            for target in get_targets(*key)
        )

    def gather(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine: RowsFunction,
        order: Sequence[Column | str] = (),
        cpu_bound: bool = False,
    ) -> list[DataFrame]:
        """Return one or two DataFrames, with each key's rows in a single partition of one of them.

        ``combine`` receives a hot key's rows in one lane, sorted by ``order``, and pre-aggregates
        them into rows of the same schema. With ``cpu_bound``, keys are `spread` over all cores.
        """

        def shuffle(df: DataFrame) -> DataFrame:
            partition_keys = self.exchange_keys(keys)
            return (
                spread(df, partition_keys)
                if cpu_bound
                else df.repartition(*partition_keys)
            )

        def combine_lane(group: Iterator[Record]) -> Output:
            return (dict(row, lane=1) for row in combine(group))

        if not self.counts:
            return [shuffle(rows)]
        partition_id = F.spark_partition_id()
        salted = shuffle(self._with_lane(rows, keys, 1 + partition_id % F.col("lanes")))
        # The partition ID does not affect the result. It stops Spark from pushing the two filters
        # below the exchange, which would give each branch its own shuffle and scan.
        is_hot = F.least("lane", partition_id + 1) > 0
        combined = map_partition_groups(
            salted.filter(is_hot), keys, combine_lane, salted.schema.toDDL(), order
        )
        return [salted.filter(~is_hot), shuffle(combined)]

    def map_groups(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine: RowsFunction,
        finalize: RowsFunction,
        schema: str,
        order: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Group rows with `gather`, then apply ``finalize`` to each group, sorted by ``order``."""
        branches = self.gather(rows, keys, combine, order)
        return reduce(
            DataFrame.union,
            (
                map_partition_groups(df, keys, finalize, schema, order)
                for df in branches
            ),
        )

    def exchange_keys(self, keys: Sequence[str]) -> list[str]:
        """Return the partition keys used by `gather`. Joining on them avoids another shuffle."""
        return [*keys, "lane"] if self.counts else list(keys)

    def joinable(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``lane`` if needed, so ``rows`` can join `gather` output on `exchange_keys`."""
        return self._with_lane(rows, keys, F.col("lanes") > 0) if self.counts else rows

    def _with_lane(
        self, rows: DataFrame, keys: Sequence[str], hot_key_lane: Column
    ) -> DataFrame:
        join_keys = list(keys[:2])
        columns = np.array(
            [(*key, count) for key, count in self.counts.items()], np.int32
        ).T
        hot_keys = rows.sparkSession.createDataFrame(
            pa.table(list(columns), [*join_keys, "lanes"])
        )
        joined = rows.join(
            broadcast_if_small(hot_keys, len(self.counts)), join_keys, "left"
        )
        return joined.withColumn(
            "lane", F.coalesce(hot_key_lane.cast("int"), F.lit(0))
        ).drop("lanes")


def make_max_height_combiner(*key_columns: str) -> RowsFunction:
    """Return a combiner that takes the cell-wise maximum of packed ``heights`` per key.

    Rows are grouped by ``key_columns``. Rows with null heights pass through unchanged.
    """

    def combine(rows: Iterator[Record]) -> Output:
        merged: dict[object, tuple[Record, np.ndarray]] = {}
        for row in rows:
            if row.heights is None:
                yield row._asdict()
            else:
                _, values = merged.get(
                    key := attrgetter(*key_columns)(row), (row, VOID)
                )
                merged[key] = row, np.maximum(values, unpack(row.heights, 1))
        for row, values in merged.values():
            yield dict(row._asdict(), heights=pack(values))

    return combine


def _build_max_lanes(counts: Iterable[tuple[Place, int]]) -> Lanes:
    return Lanes(dict(sorted(counts)))
