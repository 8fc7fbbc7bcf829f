"""Test the forward algorithm against brute-force segmentation, and check held-out accuracy."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hypsotile.llm import queries
from hypsotile.llm.language_id import train_language_model
from hypsotile.llm.lattice import Lattice, PieceTrie
from hypsotile.llm.vocabulary import read_ranks
from tests.llm.support import (
    assert_preserves_extra_columns,
    documents,
    create_df,
    read_input_rows,
    generate_prose,
)

MULTI_BYTE_PIECES = [" a", "ab", "aa", "bab", " abab", "é", "éa", "b a"]
PIECES = [
    *(bytes([value]) for value in range(256)),
    *map(str.encode, MULTI_BYTE_PIECES),
]
# Synthetic languages that differ in their consonants.
LANGUAGES = {"first": "bdfgklm", "second": "klmnprs", "third": "бвгджз"}
EXAMPLES_SCHEMA = "text string, lang string"


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=12))
def test_lattice_sums_over_all_segmentations(words):
    probs = np.random.default_rng(1).uniform(0.01, 0.5, len(PIECES))
    weights = np.arange(1, len(words) + 1)
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = [
            (path, math.prod(probs[path]))
            for path in iter_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            for piece_id, count in Counter(path).items():
                expected_counts[piece_id] += weight * count * prob / likelihoods[-1]
    lattice = Lattice(PieceTrie(PIECES), "".join(f" {word}" for word in words))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs), weights) == pytest.approx(
        expected_counts
    )


def test_training_and_scoring_match_brute_force(spark):
    examples = [("Abab, ab!", "one"), ("aab é", "one"), ("Éa bab 1 b", "other")]
    texts = ["ab", "É éa", "bab, aa. Abab"]

    def iter_word_paths(text: str, probs: np.ndarray) -> Iterator[list[tuple]]:
        for word in re.findall(r"[^\W\d]+", text.lower()):
            yield [
                (path, math.prod(probs[path]))
                for path in iter_segmentations(f" {word}".encode())
            ]

    def compute_joint_scores(lang: str) -> list[float]:
        train_texts = [text for text, label in examples if label == lang]
        probs = np.full(len(PIECES), 1 / len(PIECES))
        for _ in range(2):
            counts = np.full(len(PIECES), 0.05)
            for paths in iter_word_paths(" ".join(train_texts), probs):
                for path, prob in paths:
                    np.add.at(counts, path, prob / sum(p for _, p in paths))
            probs = counts / counts.sum()
        likelihoods = (
            (sum(p for _, p in paths) for paths in iter_word_paths(text, probs))
            for text in texts
        )
        return [len(train_texts) * math.prod(per_word) for per_word in likelihoods]

    expected = np.array([compute_joint_scores("one"), compute_joint_scores("other")])
    model = train_language_model(
        create_df(spark, examples, EXAMPLES_SCHEMA), PIECES, iterations=2
    )
    rows = model.identify(documents(spark, enumerate(texts))).collect()
    assert [row.lang_pred for row in rows] == [
        model.languages[n] for n in expected.argmax(axis=0)
    ]
    assert [row.score for row in rows] == pytest.approx(
        expected.max(0) / expected.sum(0), 1e-4
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(30)]
    langs, results = [*LANGUAGES] * 10, []
    texts = [generate_prose(n, 3, LANGUAGES[lang]) for n, lang in enumerate(langs)]
    for labels in (
        langs,
        [
            "wrong" if is_held_out else lang
            for lang, is_held_out in zip(langs, held_out)
        ],
    ):
        table = pa.table({"doc_id": range(30), "text": texts, "lang": labels})
        pq.write_table(table, tmp_path / "documents.parquet")
        results.append(
            sorted(queries.predicted_languages(spark, str(tmp_path)).collect())
        )
    assert results[0] == results[1] and [row.held_out for row in results[0]] == held_out


def test_identifies_languages_with_edge_case_rows(spark):
    examples = [
        (generate_prose(n, 40, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for n in range(40)
    ]
    examples += [
        (None, "first"),
        ("123", "digits"),
        (generate_prose(0, 9), None),
        *[examples[0]] * 5,
    ]
    model = train_language_model(
        create_df(spark, examples, EXAMPLES_SCHEMA), read_ranks(), max_examples=25
    )
    assert model.languages == tuple(LANGUAGES)
    assert np.exp(model.log_probs).sum(axis=1) == pytest.approx(1, abs=1e-4)

    cases = [
        (generate_prose(n, 12, consonants), lang)
        for lang, consonants in LANGUAGES.items()
        for n in (98, 99)
    ]
    mixed_text = f"{generate_prose(1, 20_000, LANGUAGES['first'])} {generate_prose(2, 90_000, LANGUAGES['second'])}"
    cases += [(mixed_text, "second"), ("NAPORISU" * 2000, "second"), cases[0]]
    cases += [(text, "und") for text in (None, "", " 12 + 3 = 15! 😀", "́")]
    rows = model.identify(
        documents(spark, [(None, text) for text, _ in cases])
    ).collect()
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    assert_preserves_extra_columns(rows)
    assert model.identify(documents(spark, [])).collect() == []


@pytest.mark.parametrize("max_examples", [10, 40])
def test_duplicates_do_not_shrink_training_sample(spark, max_examples):
    examples = [(generate_prose(n, 20, LANGUAGES["first"]), "first") for n in range(30)]
    baseline_model, model_with_duplicates = (
        train_language_model(
            create_df(spark, rows, EXAMPLES_SCHEMA), PIECES, max_examples, iterations=1
        )
        for rows in (examples, examples + examples[:1] * 5000)
    )
    assert np.ptp(baseline_model.log_probs) > 0
    assert model_with_duplicates.log_probs == pytest.approx(baseline_model.log_probs)


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(create_df(spark, [], EXAMPLES_SCHEMA), PIECES)
    assert (
        model.identify(documents(spark, [(1, "some words")])).first().lang_pred == "und"
    )


def test_query_meets_held_out_accuracy_threshold(spark, given_dir):
    rows = queries.predicted_languages(spark, given_dir).collect()
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_input_rows(given_dir, "documents")
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct) > 0
