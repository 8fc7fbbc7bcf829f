"""Test source divergence against a dense reference implementation. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hypsotile.llm import divergence, queries, queries_sql
from tests.llm.support import create_df, words
from tests.support.compare import assert_matches_sql, assert_rows

SCHEMA = "text string, lang string, source string"
TOP_K = 4


def brute_force(
    docs: list[tuple], min_documents: int, multiplier: int = 1
) -> tuple[list, list]:
    group_counts, doc_freq = {}, Counter()
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall(r"[a-z\x80-\U0010FFFF]+", lowered)
        group_counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        doc_freq.update({(lang or "", term) for term in terms})

    def compute_distribution(lang: str, counts: Counter) -> dict:
        vocabulary = [
            term
            for (term_lang, term), n in doc_freq.items()
            if term_lang == lang and n >= min_documents
        ]
        total = sum(multiplier * counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (multiplier * counts[term] + 5) // total
            for term in vocabulary
        }

    def rank_by_score(group_key: tuple, scores: dict) -> list[tuple]:
        ordered = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group_key, item, scores[item], rank)
            for rank, item in enumerate(ordered, 1)
        ]

    pairs, terms = [], []
    for (lang, source), counts in group_counts.items():
        peers = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in group_counts.items()
            if peer_lang == lang
        }
        source_dist, lang_dist = compute_distribution(
            lang, counts
        ), compute_distribution(lang, sum(peers.values(), Counter()))
        distances = {
            peer: sum(
                abs(source_dist[term] - share)
                for term, share in compute_distribution(lang, peer_counts).items()
            )
            for peer, peer_counts in peers.items()
            if peer != source
        }
        excess = {
            t: source_dist[t] - lang_dist[t]
            for t in source_dist
            if counts[t] and source_dist[t] > lang_dist[t]
        }
        pairs += rank_by_score((lang, source), distances)
        terms += rank_by_score((lang, source), excess)[:TOP_K]
    return pairs, terms


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(2)
    vocabulary = [*words(1, 60), "É", "é", "😀", "￮", "It's", "A1b", "no break"]

    def generate_text(source: int) -> str:
        return " ".join(rng.choices(vocabulary[3 * source :], k=rng.randint(0, 40)))

    sources = rng.choices(range(12), [20, *[1] * 11], k=150)
    return [
        *(
            (generate_text(source), rng.choice(["en", "de"]), f"s{source}")
            for source in sources
        ),
        *[
            (None, "en", "silent"),
            ("", "en", None),
            ("123", "en", ""),
            (generate_text(1), None, "s1"),
        ],
        *[
            ("rare", "xx", "one"),
            ("words", "xx", "other"),
            (generate_text(0) * 20_000, "de", "long"),
        ],
        *[("😀 ￮ tie", "", source) for source in ("twin", "twin", "😀", "￮")],
    ]


@pytest.mark.parametrize(("sources", "postings"), [(256, 250_000), (3, 40)])
def test_sparse_tiles_match_dense_reference(spark, monkeypatch, sources, postings):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(divergence, "POSTINGS_PER_SHARD", postings)
    docs = make_edge_case_corpus()
    conflicting_cols = {
        name: F.lit(name)
        for name in ("term", "terms", "uses", "salt", "count", "share")
    }
    profiles = divergence.profile_sources(
        create_df(spark, docs, SCHEMA).withColumns(conflicting_cols), 3
    )
    expected_pairs, expected_terms = brute_force(docs, 3)
    assert_rows(profiles.distances(), expected_pairs)
    assert_rows(profiles.distinctive_terms(TOP_K), expected_terms)


def test_skewed_source_shards_only_tiles_in_its_block(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 4)
    monkeypatch.setattr(divergence, "POSTINGS_PER_SHARD", 50)
    partial_sums = []
    original_map_cogroups = divergence.map_cogroups

    def capture_partial_sums(*args):
        partial_sums.append(original_map_cogroups(*args))
        return partial_sums[-1]

    monkeypatch.setattr(divergence, "map_cogroups", capture_partial_sums)
    docs = [(" ".join(words(n, 2 if n else 1500)), "en", f"s{n}") for n in range(60)]
    expected_pairs, _ = brute_force(docs, 1)
    assert_rows(
        divergence.profile_sources(create_df(spark, docs, SCHEMA), 1).distances(),
        expected_pairs,
    )
    # The skewed source needs over 20 shards. Each unordered pair appears twice in expected_pairs.
    assert partial_sums[0].count() < 5 * len(expected_pairs) / 2


def test_distributions_stay_exact_with_term_counts_in_trillions(spark, monkeypatch):
    multiplier = 10**12 + 1
    original_term_counts = divergence._term_counts
    scaled_cols = {"uses": F.col("uses") * multiplier}
    monkeypatch.setattr(
        divergence,
        "_term_counts",
        lambda df: original_term_counts(df).withColumns(scaled_cols),
    )
    docs = [("a a b c", "en", "one"), ("a b b b d d d", "en", "other")]
    profiles = divergence.profile_sources(create_df(spark, docs, SCHEMA), 1)
    assert_rows(profiles.distances(), brute_force(docs, 1, multiplier)[0])


def test_empty_input_returns_no_distances_or_terms(spark):
    profiles = divergence.profile_sources(create_df(spark, [], SCHEMA))
    assert (
        profiles.distances().collect() == profiles.distinctive_terms().collect() == []
    )


def test_query_matches_reference_sql(spark, given_dir):
    result_df = queries.source_divergence(spark, given_dir)
    assert_matches_sql(result_df, queries_sql.SOURCE_DIVERGENCE, given_dir)
