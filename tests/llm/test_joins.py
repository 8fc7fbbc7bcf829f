"""Test salted and prefiltered joins, including a filter saturated as on a very large corpus."""

import pytest
from pyspark.sql import functions as F

from hypsotile.llm import joins

# A third of the rows share a hot key, some keys appear twice, and the rest are unique or null.
SKEWED_KEY_EXPR = "case when id < 300 then 0 when id < 500 then id div 2 when id < 890 then id end as key"
MAX_ID_IN_GROUP = dict.fromkeys(range(300), 299) | {n: n | 1 for n in range(300, 500)}


@pytest.mark.parametrize("bits", [joins.SIEVE_BITS, 128], ids=["roomy", "crowded"])
def test_only_matching_groups_get_aggregates(spark, monkeypatch, bits):
    monkeypatch.setattr(joins, "SIEVE_BITS", bits)
    df = spark.range(900).selectExpr("id", SKEWED_KEY_EXPR)
    group_args = "key", "id", F.count("key") > 1, F.max("id").alias("last")

    filtered_df = joins.filter_groups_having(df, *group_args).select("id", "last")
    assert sorted(filtered_df.collect()) == list(MAX_ID_IN_GROUP.items())
    enriched_df = joins.with_group_aggregates_where(df, *group_args).select(
        "id", "last"
    )
    assert sorted(enriched_df.collect()) == [
        (n, MAX_ID_IN_GROUP.get(n)) for n in range(900)
    ]


def test_rows_outside_matching_groups_are_not_shuffled(spark):
    df = spark.range(0, 900, 1, 9).selectExpr("id", SKEWED_KEY_EXPR)
    enriched_df = joins.with_group_aggregates_where(df, "key", "id", F.count("key") > 1)
    partition_by_id = dict(enriched_df.select("id", F.spark_partition_id()).collect())
    partition_pairs = {(n // 100, partition_by_id[n]) for n in range(500, 900)}
    assert len(partition_pairs) == len({target for _, target in partition_pairs}) == 4
