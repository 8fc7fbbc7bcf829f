"""Test threshold-based top-k search against brute-force scoring of all pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException

from hypsotile.llm import queries, queries_sql
from hypsotile.llm.top_k import SortedLists, quantize, top_k
from tests.llm.support import create_df
from tests.support.compare import assert_matches_sql

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(corpus: dict, query_vectors: dict, k: int) -> list[tuple]:
    result = []
    for query_id, query in sorted(query_vectors.items()):
        candidates = (item for item in corpus.items() if item[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        result += [
            (query_id, rank, v, -score) for rank, (score, v) in enumerate(scored[:k], 1)
        ]
    return result


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(1, 4)),
        elements=st.integers(-4, 4),
    ),
    st.integers(1, 7),
    st.sampled_from([1, 2**27 + 1]),
)
def test_sorted_lists_return_top_k_with_tied_scores(vectors, k, scale):
    vectors = vectors * scale
    hits = SortedLists(vectors).search(vectors[:5], np.arange(len(vectors[:5])), k)
    corpus = dict(enumerate(vectors.tolist()))
    expected = brute_force(corpus, dict(list(corpus.items())[:5]), k)
    assert list(zip(*hits[:3])) == [
        (query, row, score) for query, _, row, score in expected
    ]


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(1).normal(0, 1000, (20_000, 3)).astype(np.int64)
    hits = SortedLists(vectors).search(vectors[:20], np.arange(20), 5)
    assert hits.n_scored.mean() < len(vectors) / 4


def test_sharding_and_blocking_do_not_affect_results(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-9, 9, (200, 6)).tolist())
    )
    vectors |= dict.fromkeys(range(200, 300), [8] * 6)
    vectors |= {300: [], 301: [5], 302: [1] * 9, 303: [0] * 6, 402: [2**40] * 6}
    ignored_rows = [(None, [9] * 6), (400, None), (401, [1, None]), (7, [-99] * 6)]
    vectors_df = create_df(
        spark, [*vectors.items(), *ignored_rows, (8, vectors[8])], SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "1 as shard", "2 as block", "3 as score")
    result_df = top_k(vectors_df, vectors_df, 4, components_per_task=1000)
    assert sorted(map(tuple, result_df.collect())) == brute_force(vectors, vectors, 4)


def test_large_vectors_are_scored_exactly_when_result_fits_int64(spark):
    corpus = {
        1: [2**62, 3 - 2**62],
        2: [1, 1],
        3: [2**50 + 1, 0],
        4: [-(2**63)] * 2,
        5: [0, -1],
    }
    query_vectors = {8: [4, 4], 9: [1, 0]}
    result_df = top_k(
        create_df(spark, corpus.items(), SCHEMA),
        create_df(spark, query_vectors.items(), SCHEMA),
        4,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        corpus, query_vectors, 4
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_raises_when_score_overflows_int64(spark, sign):
    vectors_df = create_df(spark, [(1, [2**40]), (2, [sign * 2**40])], SCHEMA)
    with pytest.raises(PySparkException, match="score of 1 with 2 does not fit"):
        top_k(vectors_df, vectors_df.filter("vec_id = 1"), 1).collect()


def test_raises_when_component_overflows_int64(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        create_df(spark, [([1e30],)], "x array<float>").select(quantize("x")).collect()


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = create_df(spark, [(1, [2, 1]), (2, [1, 1])], SCHEMA)
    result_df = top_k(vectors_df, vectors_df.filter("vec_id = 2"), 5, exclude_own=False)
    assert sorted(map(tuple, result_df.collect())) == [(2, 1, 1, 3), (2, 2, 2, 2)]
    assert top_k(create_df(spark, [], SCHEMA), vectors_df, 5).isEmpty()
    assert top_k(vectors_df, create_df(spark, [], SCHEMA), 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    values = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    vectors_df = create_df(spark, [(value,) for value in values], "x array<float>")
    assert [row[0] for row in vectors_df.select(quantize("x")).collect()] == [
        [128, -1],
        [],
        *[None] * 4,
    ]


def test_query_matches_reference_sql(spark, given_dir):
    nearest_df = queries.nearest_embeddings(spark, given_dir)
    assert_matches_sql(nearest_df, queries_sql.NEAREST_EMBEDDINGS, given_dir)
