"""Joins that salt hot keys and use Bloom filters to avoid shuffling unaffected documents' text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.sources.parquet import materialize_as_table

# Bloom filter size in bits. Caps the broadcast at about a million rows of two integers.
SIEVE_BITS = 1 << 26

_NUM_SALTS = 64


def document_key() -> Column:
    """Build a document key that handles duplicate or null ids and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def build_bloom_filter(wanted: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter with one bit set per 64-bit hash, as rows of ``word`` and ``bits``."""
    slots = wanted.select(F.pmod(key_hash, F.lit(SIEVE_BITS)).cast("int").alias("slot"))
    bits = F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits")
    return slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(bits)


def split_by_bloom_filter(
    rows: DataFrame, key: Column | str, wanted: DataFrame, wanted_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into candidate matches and definite non-matches.

    The false positive rate grows with the number of keys in ``wanted``, so the candidates still
    need an exact join.
    """
    bloom_filter = F.broadcast(build_bloom_filter(wanted, F.xxhash64(wanted_key)))
    slot = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS)).cast("int")
    packed = rows.select(F.struct("*").alias("row"), slot.alias("slot"))
    joined = packed.join(bloom_filter, F.shiftright("slot", 6) == F.col("word"), "left")
    might_match = F.expr("getbit(coalesce(bits, 0L), slot % 64) = 1")
    return joined.filter(might_match).select("row.*"), joined.filter(
        ~might_match
    ).select("row.*")


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, dropping rows with a null key.

    The join is salted, so a group never has to fit in a single partition.
    """
    salted = _with_salt(rows, spread_by)
    return _join_salted(salted, _aggregate_groups(salted, key, aggregates), key)


def filter_groups_having(
    rows: DataFrame, key: str, spread_by: str, condition: Column, *aggregates: Column
) -> DataFrame:
    """Like `with_group_aggregates`, but keep only groups that satisfy an aggregate condition.

    Intended for selective conditions that few groups satisfy.
    """
    salted = _with_salt(rows, spread_by)
    matching_groups = _aggregate_groups_having(salted, key, condition, aggregates)
    candidates, _ = split_by_bloom_filter(salted, key, matching_groups, key)
    return _join_salted(candidates, matching_groups, key)


def with_group_aggregates_where(
    rows: DataFrame, key: str, spread_by: str, condition: Column, *aggregates: Column
) -> DataFrame:
    """Like `filter_groups_having`, but keep unmatched rows with null aggregates.

    Most unmatched rows bypass the shuffle.
    """
    salted = _with_salt(rows, spread_by)
    matching_groups = _aggregate_groups_having(salted, key, condition, aggregates)
    candidates, unmatched = split_by_bloom_filter(salted, key, matching_groups, key)
    joined = _join_salted(candidates, matching_groups, key, "left")
    return joined.unionByName(unmatched.drop("salt"), allowMissingColumns=True)


def has_multiple_values(column: Column | str) -> Column:
    """Return an aggregate expression that checks whether a group has multiple distinct values."""
    return F.min(column) != F.max(column)


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)).cast("int")
    )


def _aggregate_groups(
    salted: DataFrame, key: str, aggregates: tuple[Column, ...]
) -> DataFrame:
    """Aggregate to one row per group, tracking its salts in a bitmask that is updated in place."""
    salt_mask = F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
    return salted.groupBy(key).agg(*aggregates, salt_mask, F.min("salt").alias("salt"))


def _aggregate_groups_having(
    salted: DataFrame, key: str, condition: Column, aggregates: tuple[Column, ...]
) -> DataFrame:
    aggregated = _aggregate_groups(
        salted, key, (*aggregates, condition.alias("chosen"))
    )
    return materialize_as_table(aggregated.filter("chosen").drop("chosen"))


def _join_salted(
    salted: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join salted rows to their group's aggregates, replicated once per salt the group uses.

    Both sides are reshuffled, so adaptive query execution can split a salt that is still skewed.
    """
    used_salts = f"filter(sequence(0, {_NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    salt = F.explode(F.expr(f"if(bit_count(salts) = 1, array(salt), {used_salts})"))
    replicated = aggregated.withColumn("salt", salt).drop("salts").hint("merge")
    return salted.join(replicated, [key, "salt"], how).drop("salt")
