"""Detect credentials and classify them by how widely they occur in the corpus.

A value shared by many owners is treated as an example copied from documentation or a template.
A high-entropy value specific to its owner is likely to be live. Raw values never leave the task
that detects them: only their SHA-256 digests are shuffled and returned.
"""

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hypsotile.llm.batches import make_arrow_udf, sanitize_text
from hypsotile.llm.joins import with_group_aggregates
from hypsotile.sources.parquet import materialize_as_table


class Rule(NamedTuple):
    """A regex whose only capture group is the secret, which must be at least ``min_chars`` long."""

    kind: str
    pattern: str
    min_chars: int = 0


# Secrets identifiable by format. Findings with the same start offset are listed in this order.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=8,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{12,})"),
    Rule("hex", r"([0-9a-f]{32,})"),
)
# Fallback for other long tokens, which can only be classified by randomness and owner counts.
OWNED_RULE = Rule("owned", r"([A-Za-z0-9+/_-]{20,}={0,2})")

_RULES = (*BASE_RULES, OWNED_RULE)
# Common placeholders for real credentials.
_PLACEHOLDER = re.compile(
    "example|sample|dummy|change_?me|placeholder|redacted|your|xxxx|123456|abcdef",
    re.IGNORECASE,
)
_CHARACTER_RUN = re.compile("[0-9]+|[A-Z]?[a-z]+|[A-Z]+")
_MIN_BITS_PER_CHAR = 2.5
_MAX_MEAN_RUN = 3.5
_CANDIDATES_SCHEMA = (
    "array<struct<start: int, end: int, value_start: int, rule: int, digest: string, "
    "looks_live: boolean>>"
)


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    min_example_owners: int = 3,
    min_example_repos: int = 10,
) -> DataFrame:
    """Scan for secrets, returning only ``doc_id`` and ``findings`` for each input row.

    Findings are sorted by position. Each has a ``kind``, the ``start`` and exclusive ``end`` of the
    match in code points, and ``value_start``, the offset of the secret itself. It also has the
    value's ``digest``, its ``n_owners`` and ``n_repositories`` counts, and a ``verdict``:

    - ``example``: shared by at least ``min_example_owners`` owners, or by multiple owners across
      at least ``min_example_repos`` repositories.
    - ``live``: specific to its owner and looks random.
    - ``unlikely``: specific to its owner but looks like a word or a placeholder.

    All base rule matches are reported. Other tokens are reported, with kind ``owned``, only if they
    are live. Null texts have no findings. A null owner or repository counts as one distinct value,
    and duplicate rows do not affect the counts. Empty input returns no rows. A very long text is
    scanned without chunking and uses a few times its own size in memory.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))
    candidates_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: pa.array(_find_candidates(texts), arrow_type),
        _CANDIDATES_SCHEMA,
    )
    scanned = materialize_as_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64(owner).alias("owner"),
            F.xxhash64(F.xxhash64(owner), repository).alias("repository"),
            candidates_udf(sanitize_text()).alias("candidates"),
        )
    )
    with_counts = with_group_aggregates(
        scanned.select("row", "owner", "repository", F.inline("candidates")),
        "digest",
        "row",
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct("repository").alias("n_repositories"),
    )
    n_owners = F.col("n_owners")
    n_repos = F.col("n_repositories")
    is_example = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (n_repos >= min_example_repos)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("unlikely")
    )
    kind = F.lit([rule.kind for rule in _RULES])[F.col("rule")]
    classified = with_counts.withColumns({"verdict": verdict, "kind": kind})
    reported = classified.where(
        (F.col("kind") != OWNED_RULE.kind) | (F.col("verdict") == "live")
    )

    finding = F.struct(
        "kind",
        "start",
        "end",
        "value_start",
        "digest",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule", finding.alias("finding")))
    )
    findings_by_row = reported.groupBy("row").agg(
        sorted_findings["finding"].alias("findings")
    )
    joined = scanned.select("row", "doc_id").join(findings_by_row, "row", "left")
    return joined.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def _find_candidates(texts: pa.Array) -> list[list[tuple]]:
    """Extract candidate secrets per text, using Arrow's faster regex engine as a prefilter."""
    candidates = [[] for _ in range(len(texts))]
    for rule_index, rule in enumerate(_RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            matches = pattern.finditer(texts[row].as_py())
            matches = [match for match in matches if len(match[1]) >= rule.min_chars]
            if rule is OWNED_RULE:
                matches = [
                    m
                    for m in _non_overlapping_matches(matches, candidates[row])
                    if _looks_generated(m[1])
                ]
            for match in matches:
                digest = hashlib.sha256(match[1].encode()).hexdigest()
                offsets = *match.span(), match.start(1)
                candidates[row].append(
                    (*offsets, rule_index, digest, _looks_live(match[1]))
                )
    return candidates


def _non_overlapping_matches(
    matches: list[re.Match], candidates: list[tuple]
) -> list[re.Match]:
    """Return the matches that do not overlap any existing candidate."""
    spans = sorted(candidate[:2] for candidate in candidates)
    max_ends = [0, *accumulate((end for _, end in spans), max)]
    return [m for m in matches if max_ends[bisect_left(spans, (m.end(),))] <= m.start()]


def _looks_live(value: str) -> bool:
    char_probs = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in char_probs)
    return entropy >= _MIN_BITS_PER_CHAR and not _PLACEHOLDER.search(value)


def _looks_generated(value: str) -> bool:
    """Check for short runs of letters and digits, typical of keys but not paths, names or dates."""
    runs = _CHARACTER_RUN.findall(value)
    n_digits = sum(len(run) for run in runs if run.isdigit())
    n_chars = sum(map(len, runs))
    return 0 < n_digits <= 0.75 * n_chars and n_chars <= _MAX_MEAN_RUN * len(runs)
