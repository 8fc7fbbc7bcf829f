"""Exact top-k inner product search using Fagin's threshold algorithm.

The corpus is partitioned into shards and the queries into blocks, so neither has to fit in memory.
Each task sorts one shard along every dimension and scans the sorted lists, highest contribution
first. The values at the current depth give an upper bound on the score of any unseen row, and a
query terminates once that bound cannot beat its kth result. Each shard emits at most k rows per
query.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypsotile.operators.tasks import Columns, Output, map_cogroups
from hypsotile.session import get_target_parallelism
from hypsotile.sources.parquet import materialize_as_table

_QUERIES_PER_SEARCH = 256
_ENTRIES_PER_STEP = 8192
# Scores that overflow int64 saturate at these limits, preserving their order against other scores.
_NO_SCORE = np.iinfo(np.int64).min
_TOP_SCORE = np.iinfo(np.int64).max


class Hits(NamedTuple):
    """Top-k results for a batch of queries, with the number of rows scored per query."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    n_scored: np.ndarray


class SortedLists:
    """An index of integer vectors, with row indices sorted along each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._rising = np.argsort(vectors, axis=0).astype(np.int32)
        self._falling = self._rising[::-1]
        self._largest = max(float(vectors.max()), -float(vectors.min()))

    def search(self, queries: np.ndarray, excluded: np.ndarray, k: int) -> Hits:
        """Return each query's top k rows, skipping its ``excluded`` row. Ties go to the earlier row.

        Queries scan the lists in lockstep, so one matrix multiplication scores each step's rows.
        """
        n_rows, n_dims = self._vectors.shape
        scores = np.full((len(queries), k), _NO_SCORE)
        rows = np.full((len(queries), k), n_rows)
        n_scored = np.zeros(len(queries), int)
        seen = np.zeros(n_rows, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            weights = queries[active]
            next_depth = min(
                n_rows, depth + max(1, min(depth, _ENTRIES_PER_STEP // (2 * n_dims)))
            )
            highest = self._falling[depth:next_depth, (weights >= 0).any(axis=0)]
            lowest = self._rising[depth:next_depth, (weights < 0).any(axis=0)]
            candidates = np.union1d(highest[~seen[highest]], lowest[~seen[lowest]])
            seen[candidates] = True
            n_scored[active] += len(candidates)

            new_scores = self._products(weights, self._vectors[candidates])
            is_eligible = (new_scores >= scores[active, -1:]) & (
                candidates != excluded[active, None]
            )
            query, position = np.nonzero(is_eligible)
            scores[active], rows[active] = _merge_top_k(
                scores[active],
                rows[active],
                query,
                new_scores[query, position],
                candidates[position],
            )
            # An unseen row that equals the kth score could still win the tiebreak.
            active = active[self._bound(weights, next_depth - 1) >= scores[active, -1]]
            depth = next_depth
        query, position = np.nonzero(rows < n_rows)
        return Hits(query, rows[query, position], scores[query, position], n_scored)

    def _bound(self, weights: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of rows past ``depth`` in all its lists."""
        dims = np.arange(weights.shape[1])
        upper, lower = (
            self._vectors[rows[depth], dims] for rows in (self._falling, self._rising)
        )
        frontier = np.where(weights >= 0, upper, lower)
        if self._magnitude(weights) < 2**62:
            return (weights * frontier).sum(axis=1)
        return np.array(
            list(map(_saturating_inner_product, weights, frontier)), np.int64
        )

    def _products(self, weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute inner products, using doubles below 2^53, where they are exact and much faster."""
        left = weights.astype(np.float64)
        right = vectors.T.astype(np.float64)
        if self._magnitude(weights) < 2**53:
            return (left @ right).astype(np.int64)
        products = weights @ vectors.T
        for query, row in np.argwhere(np.abs(left) @ np.abs(right) >= 2**62):
            products[query, row] = _saturating_inner_product(
                weights[query], vectors[row]
            )
        return products

    def _magnitude(self, weights: np.ndarray) -> float:
        """Bound the absolute value of any score or threshold for these queries, up to rounding."""
        return np.abs(weights.astype(np.float64)).sum(axis=1).max() * self._largest


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite.

    Raises an error if a finite component overflows 64 bits after scaling.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            F.format_string("component %s does not fit in 64 bits", x)
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            overflow_error
        )

    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(all_finite, F.transform(vector, quantize_component))


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own: bool = True,
    components_per_task: int = 1 << 21,
) -> DataFrame:
    """Return the k corpus vectors with the highest inner product for each query.

    Both DataFrames need an integer ``vec_id`` and an integer array ``vector``; other columns are
    ignored. The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to
    the smaller id, and a query with fewer than k candidates returns all of them. ``exclude_own``
    excludes self-matches by id. ``components_per_task`` controls shard and block sizes.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. If either input is empty, so is the result.
    Scores are exact for vectors of any magnitude; an error is raised only if a returned score
    reaches either int64 limit.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = _prepare_vectors(corpus)
    queries = _prepare_vectors(queries)
    n_blocks = _num_partitions(queries, components_per_task)
    min_shards = ceil(get_target_parallelism(corpus.sparkSession) / n_blocks)
    n_shards = max(min_shards, _num_partitions(corpus, components_per_task))

    def search_shard(shard: pa.Table, block: pa.Table) -> Output:
        if not (len(shard) and len(block)):
            return
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        n_dims = max(1, min(_lengths(shard).max(), _lengths(block).max()))
        index = SortedLists(_to_matrix(shard, n_dims))
        query_vectors = _to_matrix(block, n_dims)
        excluded = np.where(
            np.isin(query_ids, ids) & exclude_own, np.searchsorted(ids, query_ids), -1
        )
        for start in range(0, len(block), _QUERIES_PER_SEARCH):
            batch = slice(start, start + _QUERIES_PER_SEARCH)
            query, row, score, _ = index.search(
                query_vectors[batch], excluded[batch], k
            )
            yield Columns(
                query_id=query_ids[batch][query], vec_id=ids[row], score=score
            )

    hits = map_cogroups(
        _partition_and_replicate(corpus, "shard", n_shards, "block", n_blocks),
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards),
        ["shard", "block"],
        search_shard,
        "query_id bigint, vec_id bigint, score bigint",
    )
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    message = F.format_string(
        "score of %d with %d does not fit in 64 bits", "query_id", "vec_id"
    )
    overflow_check = F.when(
        F.col("score").isin(_NO_SCORE, _TOP_SCORE), F.raise_error(message)
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "score", overflow_check.otherwise(F.col("score"))
    )


def _saturating_inner_product(first: np.ndarray, second: np.ndarray) -> int:
    """Compute an inner product with arbitrary-precision integers and clamp it to the int64 range."""
    return min(max(first.astype(object) @ second.astype(object), _NO_SCORE), _TOP_SCORE)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return materialize_as_table(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def _num_partitions(df: DataFrame, components_per_task: int) -> int:
    n_rows, n_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, ceil(n_rows * (n_dims or 1) / components_per_task))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each row to one partition and replicate it to every partition of the other side."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return df.select(
        "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
    )


def _lengths(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().value_lengths().to_numpy()


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    lengths = _lengths(table)
    matrix = np.zeros((len(table), max(n_dims, lengths.max())), np.int64)
    has_value = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[has_value] = table["vector"].combine_chunks().flatten().to_numpy()
    return matrix[:, :n_dims]


def _merge_top_k(
    top_scores: np.ndarray,
    top_rows: np.ndarray,
    query: np.ndarray,
    score: np.ndarray,
    row: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits with each query's current top-k scores and rows."""
    n_queries, k = top_scores.shape
    query = np.concatenate((np.repeat(np.arange(n_queries), k), query))
    score = np.append(top_scores, score)
    row = np.append(top_rows, row)
    order = np.lexsort((row, ~score, query))
    top_indices = order[
        np.searchsorted(query[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return score[top_indices], row[top_indices]
