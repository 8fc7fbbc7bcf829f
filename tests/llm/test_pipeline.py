"""Test each corpus pipeline stage with injected cases. All texts are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hypsotile.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import (
    assert_preserves_extra_columns,
    documents,
    create_df,
    generate_prose,
    words,
)

FOOTER = generate_prose("footer", 60)
ITEM = generate_prose("item", 30)
STORY = generate_prose("story", 4000)
CLEAN_TEXTS = {n: generate_prose(n, 80 + 20 * n) for n in range(60)}
LOW_QUALITY_TEXTS = {n: " | ".join(words(n, 90)) for n in range(100, 120)}
INJECTED_TEXTS = {
    200: f"{generate_prose(200, 90)}\n{FOOTER}",
    201: f"{FOOTER[1:]}\n{generate_prose(201, 90)}",
    202: CLEAN_TEXTS[5],
    203: STORY,
    204: f"{STORY} The end.",
    205: f"{generate_prose(205, 90)} {ITEM.replace('.', ' indeed.')}",
}


def write_tables(
    spark, data_dir: str, texts: dict, labels: list, benchmark_items: list
) -> None:
    docs = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    for table, rows in (
        (DOCUMENTS, docs),
        (LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        create_df(spark, rows, table.schema).write.parquet(table.path(data_dir))


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = (
        CLEAN_TEXTS
        | LOW_QUALITY_TEXTS
        | INJECTED_TEXTS
        | {120: None, 121: "", None: generate_prose("unnamed", 100)}
    )
    labels = [
        (n, int(n in CLEAN_TEXTS), None)
        for n in [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, 120, 121]
    ]
    write_tables(spark, str(tmp_path), texts, labels, [(1, ITEM)])
    token_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    remaining_ids = set(texts)
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, ({*LOW_QUALITY_TEXTS, 120, 121}, {202}, {204}, {205})
    ):
        stage_output = pq.read_table(tmp_path / "out" / stage_name)
        remaining_ids -= removed_ids
        assert stage_output.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        assert set(stage_output["doc_id"].to_pylist()) == remaining_ids and len(
            stage_output
        ) == len(remaining_ids)
    expected = texts | {201: generate_prose(201, 90)}
    for doc in stage_output.to_pylist():
        assert (doc["text"], doc["n_chars"]) == (
            expected[doc["doc_id"]],
            len(doc["text"]),
        )
    assert {row.doc_id for row in token_rows} == remaining_ids
    assert all(
        row.decodes_exactly and row.n_tokens == len(row.token_ids) > 0
        for row in token_rows
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [300, 300, 301, 302]),
        ("line_dedup", [300, 300, 301, 302]),
        ("simhash_near_dedup", [300, 301]),
        ("benchmark_decontamination", [300, 300, 301]),
        ("byte_level_bpe", [300, 300, 301, 302]),
    ],
)
def test_stage_handles_duplicate_rows_column_collisions_and_long_texts(
    spark, tmp_path, stage, kept
):
    labels = [(n, int(n in CLEAN_TEXTS), None) for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS]
    write_tables(spark, str(tmp_path), {}, labels, [(1, ITEM)])
    long_text = generate_prose("long", 200_000)
    edge_cases = [
        *[(300, generate_prose(300, 200))] * 2,
        (301, long_text),
        (302, f"{long_text} {ITEM}"),
    ]
    docs_df = documents(
        spark, [*(CLEAN_TEXTS | LOW_QUALITY_TEXTS).items(), *edge_cases]
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
    rows = [row for row in result_df.collect() if row.doc_id >= 300]
    assert sorted(row.doc_id for row in rows) == kept
    if stage == "byte_level_bpe":
        assert all(row.decodes_exactly for row in rows)
    else:
        assert result_df.columns == docs_df.columns and all(
            row[:2] in edge_cases for row in rows
        )
        assert_preserves_extra_columns(rows)


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    write_tables(spark, str(tmp_path), {}, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
