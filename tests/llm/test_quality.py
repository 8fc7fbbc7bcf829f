"""Test the Bradley-Terry filter against gradient descent and held-out labels on synthetic texts."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hypsotile.llm import queries
from hypsotile.llm.quality import (
    calibrate_threshold,
    sample_preference_pairs,
    fit_ranker,
    train_quality_filter,
)
from hypsotile.llm.text_features import WORD_BUCKETS, extract_features
from tests.llm.support import (
    assert_preserves_extra_columns,
    documents,
    create_df,
    read_input_rows,
    generate_prose,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_low_quality_text(seed: int) -> str:
    sample_words = words(seed, 60)
    return [
        " | ".join(sample_words),
        "$$$ ".join(sample_words),
        " ".join(sample_words[:2] * 30),
    ][seed % 3]


def test_rejects_low_quality_texts_and_handles_edge_cases(spark):
    regular_docs = [
        (n, make_low_quality_text(n) if n % 5 == 0 else generate_prose(n, 30 + n))
        for n in range(200)
    ]
    edge_cases = [
        (900, None),
        (901, ""),
        (None, generate_prose(1, 50)),
        (902, generate_prose(2, 200_000)),
        regular_docs[7],
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(100)]
    labels += [(1, 1), (2, 0), (3, None), (None, 0), (5000, 0)]
    docs_df = documents(spark, regular_docs + edge_cases)
    quality_filter = train_quality_filter(
        docs_df, create_df(spark, labels, LABELS_SCHEMA)
    )
    rows = quality_filter.score(docs_df).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(regular_docs + edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert [n for n in range(200) if scores[n] < 0.3] == list(range(0, 200, 5))
    assert scores[900] == scores[901] and scores[None] >= 0.3
    accepted_rows = quality_filter.keep(docs_df).collect()
    assert [row.doc_id for row in accepted_rows] == [
        row.doc_id for row in rows if row.predicted
    ]
    assert quality_filter.rejected_share == pytest.approx(
        1 - len(accepted_rows) / len(rows)
    )
    assert_preserves_extra_columns(rows + accepted_rows)


def test_ranks_from_preference_pairs_and_filters_by_quantile(spark):
    """The proportion of advertising words in a document increases with its ID."""
    texts = [" ".join(words(n, 300 - 2 * n) + ["buy", "now"] * n) for n in range(100)]
    docs_df = documents(spark, enumerate(texts))
    pairs = [(n, n + gap) for n in range(0, 100, 2) for gap in (10, 20, 40)] + [
        (None, 1)
    ]
    ranker = fit_ranker(
        docs_df, create_df(spark, pairs, "winner_id bigint, loser_id bigint")
    )
    accepted_ids = {
        row.doc_id
        for row in calibrate_threshold(docs_df, ranker, 0.25).keep(docs_df).collect()
    }
    assert len(accepted_ids) == 75 and set(range(65)) <= accepted_ids <= set(range(85))


def test_filter_matches_reference_gradient_descent_and_exact_quantile(spark):
    texts = [
        make_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 20 + 3 * n)
        for n in range(40)
    ]
    pairs = [(n, n // 4 * 4) for n in range(40) if n % 4] + [(8, 1), (2, 3)]
    features = extract_features(pa.array(texts))
    scales = np.append(
        features.std(axis=0)[:-WORD_BUCKETS] + 0.05, np.ones(WORD_BUCKETS)
    )
    differences = (
        np.array([features[winner] - features[loser] for winner, loser in pairs])
        / scales
    )
    weights = np.zeros(len(scales))
    step_size = 1 / (1 + np.linalg.norm(differences, 2) ** 2 / 4)
    for _ in range(10_000):
        weights -= step_size * (
            weights - differences.T @ (1 / (1 + np.exp(differences @ weights)))
        )
    expected = (features - features.mean(axis=0)) / scales @ weights

    docs_df = documents(spark, enumerate(texts))
    ranker = fit_ranker(
        docs_df, create_df(spark, pairs, "winner_id bigint, loser_id bigint")
    )
    strengths = [value for (value,) in docs_df.select(ranker.strength(spark)).collect()]
    assert strengths == pytest.approx(expected, abs=1e-3)
    accepted_rows = calibrate_threshold(docs_df, ranker, 0.25).keep(docs_df).collect()
    assert {row.doc_id for row in accepted_rows} == set(np.argsort(expected)[10:])


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(80)]
    texts = [
        make_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 40)
        for n in range(80)
    ]
    pq.write_table(
        pa.table({"doc_id": range(80), "text": texts}), tmp_path / "documents.parquet"
    )
    results = []
    for flip_mask in ([False] * 80, held_out):
        quality = pa.array(
            [int(n % 4 > 0) ^ flip for n, flip in enumerate(flip_mask)], pa.int32()
        )
        labels = pa.table({"doc_id": range(80), "quality": quality})
        pq.write_table(labels, tmp_path / "labels.parquet")
        results.append(sorted(queries.quality_scores(spark, str(tmp_path)).collect()))
    assert results[0] == results[1] and [row.held_out for row in results[0]] == held_out


def test_sampled_pairs_respect_limit_and_prefer_positive_labels(spark):
    labels_df = spark.range(5000).selectExpr("id as doc_id", "int(id % 3 > 0) as label")
    pairs = sample_preference_pairs(labels_df, max_pairs=100).collect()
    assert 50 < len(pairs) <= 100
    assert all(winner % 3 and not loser % 3 for winner, loser in pairs)


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, labels):
    docs_df = documents(
        spark, [(0, generate_prose(0, 20)), (1, make_low_quality_text(1)), (2, None)]
    )
    assert (
        train_quality_filter(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        .keep(docs_df)
        .count()
        == 3
    )


def test_empty_table_produces_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        train_quality_filter(docs_df, create_df(spark, [(0, 1), (1, 0)], LABELS_SCHEMA))
        .score(docs_df)
        .collect()
        == []
    )


def test_query_predicts_held_out_labels(spark, given_dir):
    rows = queries.quality_scores(spark, given_dir).collect()
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(given_dir, "labels")
    }
    assert len(rows) == len(read_input_rows(given_dir, "documents"))
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out_rows)
            >= min_recall * len(held_out_rows)
            > 0
        )
