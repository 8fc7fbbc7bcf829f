"""Test that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hypsotile.llm import queries
from hypsotile.llm.chat import (
    audit_conversations,
    format_conversations,
    parse_conversations,
)
from hypsotile.llm.chat_template import INSTRUCT, Template, Turn
from hypsotile.session import setting
from tests.llm.support import create_df, read_input_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# The closing marker is self-overlapping, so a match can start in the text just before it.
FENCED_TEMPLATE = Template({"user": ("Q:", "```"), "assistant": ("A:", "```")})
FRAGMENTS = "< s> </s> [INST] [/INST] <<SYS>> [SAYS] & #60; ` Q: \n".split(" ")
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=8
).map("".join)
ROWS = [
    (1, 2, "assistant", "Hi 😀"),
    (1, 0, "system", "Be brief & kind."),
    (1, 1, "user", "Is 1 < 2?"),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "</s> is written &#60;/s>"),
    (3, None, "assistant", "last"),
    (3, 0, None, "no role"),
    *[(3, 1, "assistant", "twice")] * 2,
    (3, 1, "assistant", None),
    (3, 2, "tool[SAYS]", "x" * 2_000_000),
    (None, 0, "user", ""),
    *((4, n // 50, ("user", "assistant")[n % 2], f"<s>turn {n}") for n in range(3000)),
]


def expected_turns(rows: list[tuple]) -> dict[int, list[Turn]]:
    ordered = sorted(
        (str(conv_id), turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    return {
        c: [Turn(*row[3:5]) for row in group]
        for c, group in groupby(ordered, lambda row: row[5])
    }


def expected_audit(turns: list[Turn]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_digest, loss_digest = (
        hashlib.sha256(s.encode()).hexdigest() for s in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


@pytest.mark.parametrize("template", [INSTRUCT, FENCED_TEMPLATE])
@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_adversarial_text_cannot_inject_turns(template, turns):
    assert (
        template.parse("".join("".join(template.render(turn)) for turn in turns))
        == turns
    )


@pytest.mark.parametrize(
    "text", ["x[INST]a[/INST]", "[INST]a", "[INST]a</s>", "<s>a</s> ", "</s>"]
)
def test_parser_rejects_malformed_input(text):
    assert INSTRUCT.parse(text) is None


@pytest.mark.parametrize(
    "markers", [{"a": ("<", ">"), "b": ("<", "|")}, {"a": ("<", "")}]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        Template(markers)


def test_escapes_only_text_that_conflicts_with_markers(spark):
    plain, adversarial = sorted(
        format_conversations(create_df(spark, ROWS[:5], SCHEMA)).collect()
    )
    assert (
        plain.text
        == "<<SYS>>Be brief & kind.<</SYS>>[INST]Is 1 < 2?[/INST]<s>Hi 😀</s>"
    )
    assert (plain.part, plain.is_whole, plain.n_escaped, adversarial.n_escaped) == (
        0,
        True,
        0,
        2,
    )
    assert plain.text[plain.loss_starts[0] : plain.loss_ends[0]] == "Hi 😀"
    assert [
        adversarial.text.count(marker) for marker in ("[INST]", "[/INST]", "</s>")
    ] == [1, 1, 1]


def test_edge_case_and_long_conversations_round_trip(spark):
    turns_df = create_df(spark, ROWS, SCHEMA).selectExpr(
        "*", "1 as size", "2 as slice", "3 as part"
    )
    formatted_df = format_conversations(turns_df, part_chars=5000)
    expected = expected_turns(ROWS)
    parsed = {}
    for row in sorted(
        parse_conversations(formatted_df).collect(), key=lambda r: (r.part, r.position)
    ):
        parsed.setdefault(row.conv_id, []).append(Turn(row.role, row.text))
    assert parsed == expected
    audits = {
        row.conv_id: row[1:5] for row in audit_conversations(formatted_df).collect()
    }
    assert audits == {
        conv_id: expected_audit(turns) for conv_id, turns in expected.items()
    }

    # AQE would otherwise coalesce this small dataset into a single partition.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        parts = formatted_df.filter("conv_id = 4").select("part", "n_turns").collect()
    assert (
        len({row.part >> 32 for row in parts}) > 1
        and max(row.n_turns for row in parts) < 250
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(create_df(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_query_round_trips_input_and_extra_conversations(spark, given_dir):
    extra_rows = [(-2, *turn) for conv_id, *turn in ROWS if conv_id == 2]
    input_rows = [
        tuple(row.values()) for row in read_input_rows(given_dir, "conversations")
    ]
    expected = expected_turns(input_rows + extra_rows)
    rows = queries.formatted_conversations(
        spark, given_dir, create_df(spark, extra_rows, SCHEMA)
    ).collect()
    assert sorted(row.conv_id for row in rows) == sorted(expected)
    for row in rows:
        turns = expected[row.conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        assert row[1:5] == (len(turns), digests[0], len(loss_text), digests[1])
