"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from itertools import combinations, groupby

import pytest

from hypsotile.llm import line_dedup, queries
from hypsotile.llm.line_dedup import dedup_lines
from tests.llm.support import (
    assert_preserves_extra_columns,
    documents,
    read_input_rows,
    generate_prose,
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    pos = next((n for n, (a, b) in enumerate(zip(left, right)) if a != b), None)
    offsets = ((1, 1), (1, 0), (0, 1))
    return pos is None or any(
        is_within_edit_distance(left[pos + i :], right[pos + j :], max_edits - 1)
        for i, j in offsets
    )


def brute_force(docs: list[tuple], max_edits: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        kept_lines, removed_indices = [], []
        for line_idx, line in enumerate(text.split("\n")):
            if line.strip() and any(
                is_within_edit_distance(line, other, max_edits) for other in seen
            ):
                removed_indices.append(line_idx)
            else:
                kept_lines.append(line)
            seen |= {line} if line.strip() else set()
        result.append((doc_id, "\n".join(kept_lines), removed_indices))
    return result


def make_near_duplicate_corpus(lengths: list[int], alphabet: str) -> list[tuple]:
    """Build synthetic documents by applying a few random edits to previously generated lines."""
    rng = random.Random(5)
    lines = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    for _ in range(400):
        line = rng.choice(lines)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize(
    ("edits", "lengths"),
    [
        (0, [3, 20]),
        (1, [1, 2, 3, 9, 31, 63, 64, 65, 66, 300, 2500]),
        (2, [1, 3, 6, 11, 16, 18, 19, 37, 108, 110, 500]),
        (3, [2, 7, 13, 30]),
    ],
)
def test_near_duplicate_removal_matches_brute_force(spark, edits, lengths):
    docs = make_near_duplicate_corpus(lengths, "ab é😀")
    rows = dedup_lines(documents(spark, docs), edits).collect()
    actual = sorted((row.doc_id, row.text, row.removed_lines) for row in rows)
    assert actual == brute_force(docs, edits)
    assert_preserves_extra_columns(rows)


def test_edit_distance_two_emits_variants_only_around_differences(spark, monkeypatch):
    variant_counts = []
    original_near_repeats = line_dedup._near_repeats

    def count_and_join(variants_df, max_edits):
        variant_counts.append(variants_df.count())
        return original_near_repeats(variants_df, max_edits)

    monkeypatch.setattr(line_dedup, "_near_repeats", count_and_join)
    lines = [generate_prose(n, 40)[:200] for n in range(50)]
    lines.append(f"{lines[0][:30]}#{lines[0][31:150]}{lines[0][151:]}")
    duplicates_df = line_dedup.find_repeated_lines(
        documents(spark, enumerate(lines)), max_edits=2
    )
    assert [row.doc.doc_id for row in duplicates_df.collect()] == [
        50
    ] and variant_counts[0] < 2000


def test_handles_edge_case_and_very_long_documents(spark):
    long_line = generate_prose(1, 100_000)
    multiline_text = "\n".join(f"{n}-{n}-{n}-{n} is a line" for n in range(100, 3100))
    docs = [
        (None, "a line that comes first\nonly here"),
        (1, None),
        (2, ""),
        *[(3, "a line that comes first\n\n \nNo.\n")] * 2,
        (4, "\n \nGo.\nYes.\nNo.\na line that comes first!"),
        (5, long_line),
        (6, f"{long_line[:400_000]}#{long_line[400_000:]}\nits own end"),
        (7, "\n".join([multiline_text] * 30)),
        (8, "No.\n\n"),
    ]
    result_df = dedup_lines(
        documents(spark, docs), removed_column=None, drop_emptied=True
    )
    assert result_df.columns == documents(spark, []).columns
    assert [tuple(row[:2]) for row in result_df.orderBy("doc_id").collect()] == [
        (None, "only here"),
        *docs[1:5],
        (4, "\n \nYes."),
        (5, long_line),
        (6, "its own end"),
        (7, multiline_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_pairwise_line_comparison(spark, given_dir):
    result_df = queries.deduplicated_lines(spark, given_dir)
    removed = {
        (row.doc_id, line_idx)
        for row in result_df.collect()
        for line_idx in row.removed_lines
    }
    first_seen, expected = {}, set()
    for doc in sorted(
        read_input_rows(given_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        for line_idx, line in enumerate((doc["text"] or "").split("\n")):
            position = doc["doc_id"], line_idx
            if line.strip() and first_seen.setdefault(line, position) != position:
                expected.add(position)
    # A single edit cannot change both the prefix and suffix of a line of ten or more characters.
    blocks = [[line for line in first_seen if len(line) <= 10]]
    for block_key in (lambda line: line[:4], lambda line: line[-4:]):
        blocks += [
            list(block)
            for _, block in groupby(sorted(first_seen, key=block_key), block_key)
        ]
    near_duplicates = (
        pair
        for block in blocks
        for pair in combinations(block, 2)
        if is_within_edit_distance(*pair, 1)
    )
    expected |= {
        max(first_seen[left], first_seen[right]) for left, right in near_duplicates
    }
    assert removed == expected
