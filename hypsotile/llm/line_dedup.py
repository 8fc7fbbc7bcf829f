"""Remove duplicate and near-duplicate lines with a deletion-neighbourhood join, all in Spark SQL.

Two lines within the maximum edit distance become equal when a few characters are deleted from each.
Each line emits these deletion variants as hashed join keys, and matches are verified by edit
distance. A variant also records which of its deletions represent substitutions. All lines that
produce it with the same number of deletions are therefore interchangeable, so each line is joined
only to the earliest of them.

Even one edit gives two variants per character, which would be dozens of times the corpus size. To
prune them, whole windows are deleted first, one per edit, and then progressively narrowed. If no
other line has the same context around a set of windows, no line can share a variant from inside
them, so those variants are never generated.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsotile.llm.joins import document_key, filter_groups_having, has_multiple_values
from hypsotile.sources.parquet import materialize_as_table

# Approximate number of narrower window combinations generated from each combination per step.
_FAN_OUT = 32


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    removed_column: str | None = "removed_lines",
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines found by `find_repeated_lines` from each ``text``, preserving line order.

    ``removed_column`` lists the removed line numbers. ``drop_emptied`` drops documents left blank
    by the removal. Null and blank texts pass through unchanged. Empty input yields empty output.
    """
    duplicates = find_repeated_lines(docs, max_edits)
    removed_by_doc = duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )
    packed = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    deduped_text = _remove_lines(F.col("row.text"), F.col("removed"))
    row = F.col("row").withField("text", F.nvl2("removed", deduped_text, "row.text"))
    if removed_column:
        row = row.withField(removed_column, F.coalesce("removed", F.array()))
    cleaned = packed.join(removed_by_doc, "doc", "left").select(
        row.alias("row"), "removed"
    )
    if drop_emptied:
        cleaned = cleaned.filter(F.isnull("removed") | _has_content(F.col("row.text")))
    return cleaned.select("row.*")


def find_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the ``doc`` key and 0-based ``line_no`` of each line that duplicates an earlier one.

    Text is split on line feeds, and blank lines are ignored. Lines of any length are duplicates if
    their Levenshtein distance is at most ``max_edits``, including within one document. Lines are
    ordered by ``doc_id`` (nulls last), then by text hash to break ties, then by position. Rows with
    the same id and text are treated as one document.

    A line with no similar lines emits 4 keys for one edit, 28 for two and 188 for three, regardless
    of its length. For other lines, the number of steps is logarithmic in the line length.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    numbered_lines = docs.select(document_key().alias("doc"), "text").select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = numbered_lines.filter(_has_content(F.col("line"))).select(
        F.struct("doc", "line_no").alias("place"),
        F.xxhash64("line").alias("line_hash"),
        "line",
    )
    duplicates = _find_exact_duplicates(lines)
    if max_edits:
        variants = (
            _generate_deletion_variants(_build_edit_windows(lines, n_edits), n_edits)
            for n_edits in range(1, max_edits + 1)
        )
        duplicates = duplicates.union(
            _near_repeats(reduce(DataFrame.union, variants), max_edits)
        )
    return duplicates.select("place.*")


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the sorted ``line_numbers``, using a mask to run in linear time."""
    prev_numbers = F.slice(F.array_prepend(line_numbers, -1), 1, F.size(line_numbers))
    gaps = F.zip_with(
        line_numbers, prev_numbers, lambda line_no, before: line_no - before - 1
    )
    mask_runs = F.transform(
        gaps, lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True)
    )
    masked_lines = F.zip_with(
        F.split(text, "\n"),
        F.flatten(mask_runs),
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.array_join(masked_lines, "\n")


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each line that exactly matches an earlier line.

    Lines are fingerprinted with two independent hashes, as one would collide at a trillion lines.
    """
    fingerprint = F.struct("line_hash", F.xxhash64(F.lit(1), "line").alias("check"))
    fingerprints = lines.select(fingerprint.alias("identity"), "place")
    first_occurrence = F.min("place").alias("first")
    duplicates = filter_groups_having(
        fingerprints, "identity", "place", F.count("*") > 1, first_occurrence
    )
    return duplicates.filter("place != first").select("place")


def _build_edit_windows(lines: DataFrame, n_edits: int) -> DataFrame:
    """Find narrow windows of distinct lines where exactly ``n_edits`` edits may give another line.

    The windows are concatenated with line feeds into one ``window`` column. ``context`` and
    ``check`` are independent hashes of all the surrounding text.

    In intermediate results, edit n falls in ``window_n``, and edits with the same ``cell_n`` share
    that window. ``slack_n`` is 1 if the edit deletes a character that the matching line lacks, and
    ``size_n`` counts the window's remaining characters.
    """
    initial_windows = lines.selectExpr(
        "*", f"{n_edits}L as context", "0L as check", "length(line) as length"
    )
    for n in range(n_edits):
        initial_columns = (
            f"line as window_{n}",
            f"0L as cell_{n}",
            f"explode(array(0, 1)) as slack_{n}",
        )
        initial_windows = initial_windows.selectExpr("*", *initial_columns)
    size = F.greatest(F.col("length") - _total_slack(n_edits), F.lit(0)).cast("long")
    initial_windows = initial_windows.withColumns(
        {f"size_{n}": size for n in range(n_edits)}
    )
    # Splitting into n_edits + 1 parts leaves at least one unedited part as context.
    windows = materialize_as_table(
        _deduplicate_windows(
            _filter_shared_contexts(
                _split_windows(initial_windows, F.lit(n_edits + 1), n_edits), n_edits
            )
        )
    )

    limit = max(2, round(_FAN_OUT ** (1 / n_edits)))
    width = F.array_max(F.array(*(f"size_{n}" for n in range(n_edits))))
    narrow_windows = [windows.filter(width <= limit)]
    while not (wide_windows := windows.filter(width > limit)).isEmpty():
        parts = F.least(F.ceil(width / limit), F.lit(limit))
        windows = materialize_as_table(
            _filter_shared_contexts(
                _split_windows(wide_windows, parts, n_edits), n_edits
            )
        )
        narrow_windows.append(windows.filter(width <= limit))
    other_windows = (
        F.expr(f"if(cell_{n} > cell_{n - 1}, window_{n}, null)")
        for n in range(1, n_edits)
    )
    window = F.concat_ws("\n", "window_0", *other_windows).alias("window")
    candidates = reduce(DataFrame.unionByName, narrow_windows)
    return candidates.select("place", "line_hash", "context", "check", window)


def _total_slack(n_edits: int) -> Column:
    return sum(F.col(f"slack_{n}") for n in range(n_edits))


def _split_windows(windows: DataFrame, parts: Column, n_edits: int) -> DataFrame:
    """Split the windows evenly, assign each edit a part, and hash the rest into the context."""
    windows = windows.withColumn("parts", parts.cast("int"))
    for n in range(n_edits):
        min_part = f"if(cell_{n} = cell_{n - 1}, part_{n - 1}, 0)" if n else "0"
        windows = windows.withColumn(
            f"part_{n}", F.expr(f"explode(sequence({min_part}, parts - 1))")
        )

    def part_offset(n: int, part: str) -> Column:
        earlier_flags = (
            f"int(cell_{m} = cell_{n} and part_{m} < {part})" for m in range(n_edits)
        )
        shifts = (
            f"slack_{m} * {is_earlier}" for m, is_earlier in enumerate(earlier_flags)
        )
        return F.expr(" + ".join([f"int(size_{n} * ({part}) div parts)", *shifts]))

    window_columns, context_columns = [], []
    for n in range(n_edits):
        window_name = f"window_{n}"
        start = part_offset(n, f"part_{n}")
        end = part_offset(n, f"part_{n} + 1")
        before = F.substr(window_name, F.lit(1), start)
        after = F.when(
            F.expr(f"part_{n} + 1 < parts"), F.substr(window_name, end + 1)
        ).otherwise("")
        window_columns += [
            _trim_ends(F.col(window_name), before, after).alias(window_name),
            F.expr(
                f"size_{n} * (part_{n} + 1) div parts - size_{n} * part_{n} div parts size_{n}"
            ),
            F.expr(f"cell_{n} * parts + part_{n} as cell_{n}"),
            f"slack_{n}",
        ]
        if n:
            prev_end = F.when(
                F.expr(f"cell_{n} = cell_{n - 1}"),
                part_offset(n - 1, f"part_{n - 1} + 1"),
            )
            before = F.substr(before, prev_end.otherwise(0) + 1)
        if n + 1 < n_edits:
            after = F.when(F.expr(f"cell_{n} = cell_{n + 1}"), "").otherwise(after)
        context_columns += [f"size_{n}", f"part_{n}", before, after]
    return windows.select(
        "place",
        "line_hash",
        F.xxhash64("context", *context_columns).alias("context"),
        F.xxhash64("check", *reversed(context_columns)).alias("check"),
        *window_columns,
    )


def _trim_ends(text: Column, before: Column, after: Column) -> Column:
    """Strip a prefix and a suffix. Slices by byte, since counting characters requires a scan."""
    start = F.octet_length(before)
    end = F.octet_length(text) - F.octet_length(after)
    return F.substr(text.cast("binary"), start + 1, end - start).cast("string")


def _filter_shared_contexts(windows: DataFrame, n_edits: int) -> DataFrame:
    """Keep rows whose context is shared by lines that differ in every window.

    At least one of those lines must have a total slack of at most ``n_edits // 2``.
    """
    # With one edit, the window differs whenever the lines do, so avoid shuffling its hash.
    windows_differ = (
        has_multiple_values(F.xxhash64(f"window_{n}"))
        for n in range(n_edits)
        if n_edits > 1
    )
    is_candidate = reduce(
        and_,
        windows_differ,
        has_multiple_values("line_hash")
        & (F.min(_total_slack(n_edits)) <= n_edits // 2),
    )
    return filter_groups_having(windows, "context", "place", is_candidate)


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    key_columns = [name for name in windows.columns if name != "place"]
    return windows.groupBy(*key_columns).agg(F.min("place").alias("place"))


def _near_repeats(variants: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line that is a near-duplicate of an earlier line.

    Each variant is joined to the earliest line that produces it for each number of plain
    (non-substitution) deletions, and matches are verified by edit distance.
    """
    occurrence = F.struct("place", "check", "window")
    earliest = [
        F.min(F.when(F.col("deleted") == n, occurrence)) for n in range(max_edits + 1)
    ]
    joined = filter_groups_having(
        variants,
        "variant",
        "place",
        has_multiple_values("line_hash"),
        F.array(*earliest).alias("earliest"),
    )

    def is_near_duplicate(candidate: Column) -> Column:
        is_comparable = (candidate["place"] < F.col("place")) & (
            candidate["check"] == F.col("check")
        )
        parts = F.split(candidate["window"], "\n"), F.split("window", "\n")
        distances = F.zip_with(*parts, lambda left, right: F.levenshtein(left, right))
        return is_comparable & (
            F.aggregate(distances, F.lit(0), lambda acc, x: acc + x) <= max_edits
        )

    return (
        joined.filter(F.exists("earliest", is_near_duplicate))
        .select("place")
        .distinct()
    )


def _generate_deletion_variants(windows: DataFrame, max_edits: int) -> DataFrame:
    """Generate every variant of each window with up to ``max_edits`` characters deleted.

    Each deletion is either plain or represents a substitution, whose position goes in ``holes``.
    """
    initial_columns = {"rest": F.col("window"), "at": F.lit(1), "deleted": F.lit(0)}
    levels = [
        windows.withColumns({**initial_columns, "holes": F.array().cast("array<int>")})
    ]
    position = F.col("at")
    is_substitution = F.col("hole")
    deletion_columns = {
        "rest": F.overlay("rest", F.lit(""), position, 1),
        "deleted": F.col("deleted") + (~is_substitution).cast("int"),
        "holes": F.when(is_substitution, F.array_append("holes", position)).otherwise(
            F.col("holes")
        ),
    }
    for _ in range(max_edits):
        exploded = (
            levels[-1]
            .filter(position <= F.length("rest"))
            .withColumn("at", F.explode(F.sequence(position, F.length("rest"))))
            .filter(F.substr("rest", position, F.lit(1)) != "\n")
            .withColumn("hole", F.explode(F.lit([False, True])))
        )
        levels.append(exploded.withColumns(deletion_columns).drop("hole"))
    variant_hash = F.xxhash64("context", "rest", "holes").alias("variant")
    return reduce(DataFrame.unionByName, levels).select(
        variant_hash, "deleted", "place", "line_hash", "check", "window"
    )
