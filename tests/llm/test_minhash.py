"""Test MinHash grouping against exact all-pairs Jaccard similarity. All texts are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from hypsotile.llm import minhash, queries, queries_sql, shingles
from hypsotile.llm.bottom_k import Similarity, SketchIndex
from tests.llm.support import components, documents, generate_prose, words
from tests.support.compare import assert_matches_sql, assert_rows

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=85)


def reference_shingles(text: str | None, size: int) -> set[tuple]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return set(zip(*(tokens[offset:] for offset in range(min(size, len(tokens))))))


def brute_force(docs: list[tuple], similarity: Similarity) -> list[tuple]:
    shingle_sets = {
        doc_id: reference_shingles(text, similarity.shingle_words)
        for doc_id, text in docs
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    roots = components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def replace_random_words(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"x{rng.random()}" if n in positions else word for n, word in enumerate(tokens)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build chains of cumulative edits, a dense cluster, and texts dominated by a shared passage."""
    rng, texts = random.Random(3), []
    for length in (12, 40, 130, 600):
        variants = [words(length, length)]
        for _ in range(40):
            parent = rng.choice(variants)
            num_edits = rng.randint(0, 1 + length // 30)
            variants.append(replace_random_words(parent, num_edits, rng))
        texts += variants
    texts += [
        replace_random_words(words("crowd", 150), rng.randint(1, 5), rng)
        for _ in range(80)
    ]
    texts += [words("passage", 100) + words(n, rng.randint(2, 40)) for n in range(60)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("similarity", "block"), [(Similarity(), 1 << 19), (STRICT_SIMILARITY, 4096)]
)
def test_groups_match_brute_force_across_block_sizes(
    spark, monkeypatch, similarity, block
):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    docs = make_near_duplicate_corpus()
    result_df = minhash.group_similar(documents(spark, docs), similarity)
    assert_rows(result_df, brute_force(docs, similarity))


@pytest.mark.parametrize("scale", [1, 10, 300])
def test_pairs_match_at_threshold_but_not_below(scale):
    rng = np.random.default_rng(scale)
    for _ in range(100):
        hashes = rng.integers(-(1 << 63), 1 << 63, 20 * scale + 1)
        shingle_sets = hashes[: 18 * scale], hashes[scale:-1], hashes[scale:]
        index = SketchIndex([*map(np.sort, shingle_sets)], STRICT_SIMILARITY)
        assert index.similar_to(0, np.array([False, True, True])).tolist() == [1]


def test_dense_clusters_and_shared_passages_do_not_cause_row_explosion(
    spark, monkeypatch
):
    cell_row_counts = []
    original_links_in = minhash._ComponentFinder._links_in

    def count_cell_rows(finder, cells_df):
        cell_row_counts.append(cells_df.count())
        return original_links_in(finder, cells_df)

    monkeypatch.setattr(minhash._ComponentFinder, "_links_in", count_cell_rows)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 512 * 50)
    rng = random.Random(1)
    near_duplicates = [
        replace_random_words(words("crowd", 200), 1, rng) for _ in range(1000)
    ]
    shared_passage_texts = [words("passage", 60) + words(n, 140) for n in range(1000)]
    docs_df = documents(
        spark, enumerate(map(" ".join, near_duplicates + shared_passage_texts))
    )
    assert minhash.group_similar(docs_df, STRICT_SIMILARITY).filter(
        "kept"
    ).count() == 1 + len(shared_passage_texts)
    assert sum(cell_row_counts) < 1.1 * len(near_duplicates)


def test_handles_edge_case_and_very_long_documents(spark):
    long_text = generate_prose("long", 250_000)
    docs = [
        *[(1, None), (2, ""), (3, " \t\n")],
        *[(4, "Two Words")] * 2,
        *[(5, "two\n\twords "), (None, "two words"), (None, "nameless")],
        *[(6, "É b"), (7, "é b"), (8, long_text), (9, f"{long_text} The end.")],
    ]
    num_shingles = len(reference_shingles(long_text, 3))
    assert_rows(
        minhash.group_similar(documents(spark, docs), STRICT_SIMILARITY),
        [
            *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
            *[(doc_id, 1, doc_id, True) for doc_id in (4, 4, None, 6, 7)],
            *[
                (5, 1, 4, False),
                (None, 1, 4, False),
                (8, num_shingles, 8, True),
                (9, num_shingles + 2, 8, False),
            ],
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.group_similar(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text", [generate_prose(1, 500), "a" * 99 + " b", "a b c d e".center(200)]
)
def test_window_size_does_not_affect_shingles(monkeypatch, text):
    expected = np.concatenate([*shingles.shingle_hashes(text.encode(), 4)])
    monkeypatch.setattr(shingles, "WINDOW_BYTES", 3)
    assert np.array_equal(
        np.concatenate([*shingles.shingle_hashes(text.encode(), 4)]), expected
    )


def test_rejects_undersized_sketches():
    with pytest.raises(ValueError, match="miss similar pairs"):
        Similarity(percent=50, sketch_size=16)


def test_query_matches_reference_sql(spark, given_dir):
    result_df = queries.minhash_groups(spark, given_dir)
    assert_matches_sql(result_df, queries_sql.MINHASH_GROUPS, given_dir)
