"""Format conversations for training, with round-trip validation to prevent turn injection.

Each turn is rendered, parsed back and compared with its source, with stricter escaping until the
two are identical. Each formatted text is then validated again as a whole.
"""

import hashlib
from collections.abc import Collection, Iterator
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsotile.llm.batches import sanitize_text
from hypsotile.llm.chat_template import INSTRUCT, Template, Turn
from hypsotile.operators.skew import with_range_slices
from hypsotile.operators.tasks import (
    Output,
    Record,
    map_groups,
    map_rows,
    map_partition_groups,
)

PART_CHARS = 1 << 20

# Fixed per-turn overhead, so that empty turns also count toward the part size.
_TURN_CHARS = 16
_MAX_SPREAD_CONVERSATIONS = 10_000


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCT,
    trained_roles: Collection[str] = ("assistant",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Combine rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted conversations.

    Each output row has ``conv_id``, ``part``, the formatted ``text``, the turn counts ``n_turns``
    and ``n_escaped``, and the loss mask: ``loss_starts`` and exclusive ``loss_ends``, the code
    point offsets of the text from ``trained_roles``. Other input columns are ignored.

    A conversation produces one row with ``is_whole`` set, unless it exceeds ``part_chars``. Longer
    conversations are range-partitioned across tasks and split at turn boundaries, with increasing
    but non-consecutive part numbers.

    Every row is a turn, including duplicates. Turns are ordered by ``turn``, nulls last, then by
    role and text. A null role or text is treated as empty, and rows with a null id form one
    conversation. Empty input gives no rows. A very long turn is never split, and uses a few times
    its size in memory.
    """
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sizes = sanitized.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(F.length("text") + _TURN_CHARS).alias("size")
    )
    oversized = sizes.filter(F.col("size") > part_chars).orderBy(
        F.desc("size"), "long_id"
    )
    oversized = F.broadcast(oversized.limit(_MAX_SPREAD_CONVERSATIONS))
    flagged = sanitized.join(
        oversized, F.col("conv_id").eqNullSafe(F.col("long_id")), "left"
    )
    sort_cols = [
        F.isnull("turn").alias("unnumbered"),
        F.col("turn"),
        F.col("role"),
        F.col("text"),
    ]
    is_oversized = F.isnotnull("size")
    sliced = with_range_slices(
        flagged, "conv_id", F.when(is_oversized, F.struct(*sort_cols))
    )
    first_part = F.when(
        is_oversized, F.shiftleft(F.col("slice").cast("bigint"), 32)
    ).otherwise(0)

    def format_group(rows: Iterator[Record]) -> Output:
        for index, (part, next_part) in enumerate(
            pairwise(chain(_split_into_parts(rows, part_chars), [[]]))
        ):
            yield {
                "conv_id": part[0].conv_id,
                "part": part[0].first_part + index,
                "is_whole": not (index or next_part or part[0].spread),
                **_format_turns(
                    [Turn(row.role, row.text) for row in part], template, trained_roles
                ),
            }

    schema = (
        f"{_id_field(turns)}, part bigint, is_whole boolean, text string, n_turns bigint, "
        "n_escaped bigint, loss_starts array<int>, loss_ends array<int>"
    )
    prepared = sliced.select(
        *sanitized.columns, is_oversized.alias("spread"), first_part.alias("first_part")
    )
    return map_partition_groups(
        prepared,
        ["conv_id"],
        format_group,
        schema,
        [F.asc_nulls_last("turn"), *sort_cols[2:]],
    )


def parse_conversations(
    formatted: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations into one row per turn.

    Each row has ``conv_id``, ``part``, ``position``, ``role`` and ``text``. Null text produces no
    rows. Text that does not match the template fails the job.
    """

    def parse_row(row: Record) -> Output:
        for position, turn in enumerate(_parse_turns(row, template)):
            yield {
                "conv_id": row.conv_id,
                "part": row.part,
                "position": position,
                **turn._asdict(),
            }

    schema = (
        f"{_id_field(formatted)}, part bigint, position int, role string, text string"
    )
    return map_rows(formatted.select("conv_id", "part", "text"), parse_row, schema)


def audit_conversations(
    formatted: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Compute counts and checksums of the training content of each formatted conversation.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. Whole
    conversations are hashed before the shuffle. SHA-256 must be computed sequentially, so the parts
    of a split conversation are shuffled to one task and streamed one at a time.
    """

    def audit_parts(parts: Iterator[Record]) -> Output:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            for turn in _parse_turns(part, template):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for start, end in zip(part.loss_starts, part.loss_ends):
                loss_text = template.unescape(part.text[start:end])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(part.text or "")
        yield {
            "conv_id": part.conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    def audit_if_whole(part: Record) -> Output:
        if part.is_whole:
            return (
                {"conv_id": part.conv_id, "audit": audit}
                for audit in audit_parts(iter([part]))
            )
        return [part._asdict()]

    def finalize_audit(rows: Iterator[Record]) -> Output:
        first = next(rows)
        return [first.audit] if first.audit else audit_parts(chain([first], rows))

    schema = (
        f"{_id_field(formatted)}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    parts = formatted.select(
        "conv_id", "part", "is_whole", "text", "loss_starts", "loss_ends"
    )
    intermediate_schema = (
        f"{_id_field(formatted)}, part bigint, text string, loss_starts array<int>, "
        f"loss_ends array<int>, audit struct<{schema}>"
    )
    partially_audited = map_rows(parts, audit_if_whole, intermediate_schema)
    return map_groups(partially_audited, ["conv_id"], finalize_audit, schema, ["part"])


def _id_field(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _split_into_parts(
    rows: Iterator[Record], part_chars: int
) -> Iterator[list[Record]]:
    part, size = [], 0
    for row in rows:
        if part and size + len(row.text) + _TURN_CHARS > part_chars:
            yield part
            part, size = [], 0
        part.append(row)
        size += len(row.text) + _TURN_CHARS
    yield part


def _format_turns(
    turns: list[Turn], template: Template, trained_roles: Collection[str]
) -> dict:
    rendered = []
    starts = []
    ends = []
    offset = 0
    n_escaped = 0
    for turn in turns:
        opening, body, closing = template.render(turn)
        if turn.role in trained_roles:
            starts.append(offset + len(opening))
            ends.append(offset + len(opening) + len(body))
        rendered.append(opening + body + closing)
        offset += len(rendered[-1])
        n_escaped += body != turn.text
    text = "".join(rendered)
    if template.parse(text) != turns:
        raise ValueError("the template's markers run into each other between turns")
    counts = {"n_turns": len(turns), "n_escaped": n_escaped}
    return {"text": text, "loss_starts": starts, "loss_ends": ends, **counts}


def _parse_turns(row: Record, template: Template) -> list[Turn]:
    turns = template.parse(row.text or "")
    if turns is None:
        raise ValueError(f"conversation {row.conv_id} does not follow the template")
    return turns
