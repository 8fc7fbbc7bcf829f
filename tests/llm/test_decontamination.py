"""Test decontamination on injected leaks and against full-text alignment, using synthetic data."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hypsotile.llm import queries, seeds
from hypsotile.llm.decontamination import (
    ContaminationCriteria,
    drop_contaminated,
    flag_contaminated,
    score_upper_bound,
    smith_waterman,
)
from hypsotile.llm.words import WINDOW_CHARS
from tests.llm.support import (
    assert_preserves_extra_columns,
    documents,
    create_df,
    read_input_rows,
    generate_prose,
    words,
)

ITEM = words("item", 40)
HOT_ITEM = words("hot", 30)
COMMON_PHRASE = "which of the following"
BENCHMARK_ITEMS = [
    *[(1, " ".join(ITEM))] * 2,
    (2, " ".join(HOT_ITEM)),
    (3, f"{COMMON_PHRASE} {generate_prose('asked', 20)}"),
    (None, "日本語の文章には空白がありません"),
    (5, None),
    (6, "too short"),
]
CONTAMINATED_TEXTS = {
    1: " ".join(ITEM),
    2: ",\n".join(ITEM).upper(),
    3: " ".join("other" if n % 5 == 4 else word for n, word in enumerate(ITEM)),
    4: " ".join(f"{word} um" if n % 4 == 3 else word for n, word in enumerate(ITEM)),
    5: " ".join(word for n, word in enumerate(ITEM) if n % 6 != 5),
    6: " ".join(ITEM[20:] + ITEM[:20]),
    7: " ".join(ITEM[10:23]),
    8: "これは日本語の文章には空白がありませんという例",
    **dict.fromkeys(
        range(100, 140), " ".join(w if n % 6 else "x" for n, w in enumerate(HOT_ITEM))
    ),
}
CLEAN_TEXTS = {
    20: " ".join(ITEM[5:12]),
    21: " ".join(reversed(ITEM)),
    22: "too short",
    **dict.fromkeys(range(200, 240), COMMON_PHRASE),
}
DOCS = [
    (n, f"😀 {generate_prose(n, 60)} {text} {generate_prose(-n, 30)}")
    for n, text in (CONTAMINATED_TEXTS | CLEAN_TEXTS).items()
]
EDGE_CASE_DOCS = [
    (30, None),
    (31, ""),
    (None, CONTAMINATED_TEXTS[1]),
    *[(32, f"{generate_prose(0, 200_000)} {CONTAMINATED_TEXTS[3]}")] * 2,
]


def reference_alignment_score(item: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i][j] + (2 if a == b else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def split(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@pytest.fixture(scope="module")
def items(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_alignment_scores_match_full_matrix_reference(item, passage):
    assert smith_waterman(np.array(item), np.array(passage))[
        0
    ] == reference_alignment_score(item, passage)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 5), max_size=80)] * 2)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    upper_bound = score_upper_bound(np.array(item), np.array(passage))
    assert (
        reference_alignment_score(item, passage)
        <= upper_bound
        <= 2 * sum(word in passage for word in item)
    )


@pytest.mark.parametrize(
    ("item_words", "length", "kept_run"), [(59, 13, 13), (200, 23, 3)]
)
def test_detects_excerpt_repeated_across_many_documents(
    spark, item_words, length, kept_run
):
    # A synthetic item and an excerpt that is either verbatim or has every fourth word replaced.
    item = [f"word{n}" for n in range(item_words)]
    excerpt = (
        w if n % (kept_run + 1) else "x"
        for n, w in enumerate(item[20 : 20 + length], 1)
    )
    leaked_text = " ".join(excerpt)
    docs = [
        (n, f"{generate_prose(n % 30, 40)} {leaked_text} {generate_prose('end', 20)}")
        for n in range(50)
    ]
    items_df = create_df(spark, [(1, " ".join(item))], "item_id bigint, text string")
    rows = flag_contaminated(documents(spark, docs), items_df).collect()
    assert sum(row.contaminated for row in rows) == len(docs)
    for row in rows:
        [match], text = row.copies, docs[row.doc_id][1]
        assert (match.score, text[match.start : match.end]) == (
            reference_alignment_score(item, split(text)),
            leaked_text,
        )


def test_detects_and_locates_edited_and_frequent_copies(spark, items):
    rows = flag_contaminated(documents(spark, DOCS + EDGE_CASE_DOCS), items).collect()
    assert len(rows) == len(DOCS + EDGE_CASE_DOCS)
    matches = {row.doc_id: row.copies for row in rows if row.contaminated}
    assert set(matches) == {*CONTAMINATED_TEXTS, None, 32}
    texts = dict(DOCS)
    for doc_id in range(1, 8):
        [match] = matches[doc_id]
        assert (match.item_id, match.similarity) == (1, match.score / 80)
        assert match.score == reference_alignment_score(ITEM, split(texts[doc_id]))
        assert match.score == reference_alignment_score(
            ITEM, split(texts[doc_id][match.start : match.end])
        )
    assert texts[1][matches[1][0].start : matches[1][0].end] == CONTAMINATED_TEXTS[1]


def test_short_items_are_reported_but_flagged_only_when_configured(spark):
    short_items = [(1, "Eureka"), (2, "too short"), (3, "None of the above")]
    items_df = create_df(spark, short_items, "item_id bigint, text string")
    texts = [f"{generate_prose(n, 30)} {text}!" for n, text in short_items] + [
        "short, too",
        "none of the rest",
    ]
    docs_df = documents(spark, enumerate(texts, 1))
    rows = flag_contaminated(docs_df, items_df).orderBy("doc_id").collect()
    assert [[match.item_id for match in row.copies] for row in rows] == [
        [1],
        [2],
        [3],
        [],
        [],
    ]
    assert not any(row.contaminated for row in rows)
    clean_df = drop_contaminated(
        docs_df, items_df, ContaminationCriteria(min_item_words=2)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 4, 5]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    join_counts, original_join = [], seeds.salted_join

    def join_and_count(*args):
        join_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(seeds, "salted_join", join_and_count)
    questions = [
        (n, f"{COMMON_PHRASE} {generate_prose(n, 8, 'vwxz')}") for n in range(400)
    ]
    instruction = generate_prose("instruction", 13, "chjq")
    prompts = [
        (n, f"{instruction} {generate_prose(n, 30, 'vwxz')}") for n in range(400, 420)
    ]
    items_df = create_df(
        spark,
        [*questions, *prompts, (420, questions[7][1])],
        "item_id bigint, text string",
    )
    docs = [
        (n, f"{generate_prose(n, 20)} {COMMON_PHRASE} {generate_prose(-n, 20)}")
        for n in range(400)
    ]
    flagged_df = flag_contaminated(
        documents(spark, [*docs, (-1, questions[7][1]), (-2, instruction)]), items_df
    )
    actual = {
        row.doc_id: [m.item_id for m in row.copies]
        for row in flagged_df.collect()
        if row.copies
    }
    assert actual == {-1: [7, 420], -2: list(range(400, 420))}
    assert join_counts[0] < len(docs)


def test_recall_on_randomly_edited_copies_against_all_pairs_alignment(spark):
    rng = random.Random(4)
    benchmark = [words(f"item {n}", rng.randint(12, 70)) for n in range(25)]

    def apply_random_edits(item: list[str], rate: float) -> list[str]:
        def mutate_word(word: str) -> list[str]:
            return (
                rng.choice([[], ["x"], [word, "um"]]) if rng.random() < rate else [word]
            )

        return [token for word in item for token in mutate_word(word)]

    copies = [
        apply_random_edits(item, tenths / 10)
        for item in benchmark
        for tenths in range(1, 7)
    ]
    copies += [[w if n % 3 else "x" for n, w in enumerate(item)] for item in benchmark]
    texts = [words(n, 20) + copy + words(-n, 20) for n, copy in enumerate(copies)]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark)
        for score, _, _ in [smith_waterman(np.array(item), np.array(text))]
        if score >= ContaminationCriteria().needed_score(len(item))
    }
    items_df = create_df(
        spark, enumerate(map(" ".join, benchmark)), "item_id bigint, text string"
    )
    rows = flag_contaminated(
        documents(spark, enumerate(map(" ".join, texts))), items_df
    ).collect()
    actual = {
        (row.doc_id, match.item_id, match.score) for row in rows for match in row.copies
    }
    print(f"found {len(actual)} of {len(expected)} copies")
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 100


def test_locates_match_across_window_boundaries(spark, items):
    filler = generate_prose(0, 200_000)
    offsets = (filler.index(" ", WINDOW_CHARS - margin) for margin in (20, 120, 400))
    texts = [
        f"{filler[:offset]} {CONTAMINATED_TEXTS[7]}{filler[offset:]}"
        for offset in offsets
    ]
    for row in flag_contaminated(documents(spark, enumerate(texts)), items).collect():
        [match] = row.copies
        assert texts[row.doc_id][match.start : match.end] == CONTAMINATED_TEXTS[7]


def test_only_contaminated_rows_are_dropped(spark, items):
    duplicate_id_doc = (1, "a clean text under the id of a leak")
    rows = drop_contaminated(
        documents(spark, [*DOCS, *EDGE_CASE_DOCS, duplicate_id_doc]), items
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted([1, *CLEAN_TEXTS, 30, 31])
    assert_preserves_extra_columns(rows)


def test_empty_inputs_return_no_matches(spark, items):
    assert flag_contaminated(documents(spark, []), items).collect() == []
    assert drop_contaminated(documents(spark, DOCS), items.limit(0)).count() == len(
        DOCS
    )


def test_short_items_must_match_in_full():
    assert [
        ContaminationCriteria().needed_score(n) for n in (4, 8, 12, 20, 26, 500)
    ] == [8, 16, 16, 20, 26, 26]


def test_query_lists_all_matched_items_per_document(spark, tmp_path):
    first = " ".join(ITEM[:20])
    second = " ".join(HOT_ITEM)
    third = " ".join(words("unnamed", 15))
    text = f"{second} {first} {third}"
    items_df = create_df(
        spark, [(1, first), (2, second), (None, third)], "item_id bigint, text string"
    )
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, [(1, text), (2, "clean")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    contaminated, clean = (
        queries.benchmark_leaks(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert contaminated.copies.split(",") == [
        f"{item_id}:{text.index(item)}:{text.index(item) + len(item)}:{score}"
        for item_id, item, score in [("", third, 30), (1, first, 40), (2, second, 60)]
    ]
    assert (contaminated.n_items, contaminated.item_id, contaminated.score) == (
        3,
        2,
        60,
    )
    assert (clean.n_items, clean.item_id, clean.copies) == (0, None, "")


def test_query_flags_documents_with_long_ngram_overlap(spark, given_dir):
    def get_ngrams(text: str | None, n: int) -> set[tuple]:
        tokens = split(text or "")
        return set(zip(*(tokens[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n: int) -> set[int]:
        item_ngrams = set().union(
            *(get_ngrams(r["text"], n) for r in read_input_rows(given_dir, "benchmark"))
        )
        docs = read_input_rows(given_dir, "documents")
        return {
            doc["doc_id"] for doc in docs if get_ngrams(doc["text"], n) & item_ngrams
        }

    rows = queries.benchmark_leaks(spark, given_dir).collect()
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in rows if row.contaminated}
        <= find_overlapping_doc_ids(6)
    )
