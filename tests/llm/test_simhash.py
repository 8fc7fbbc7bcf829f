"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import pytest
import xxhash

from hypsotile.llm import queries
from hypsotile.llm.components import find_connected_components
from hypsotile.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    assert_preserves_extra_columns,
    components,
    documents,
    create_df,
    read_input_rows,
    generate_prose,
)

ALL_BITS = (1 << 64) - 1
LONG_TEXT = generate_prose(1, 200_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, " \t\r\n\x0b\x0c"),
    (3, "Two\nWORDS"),
    (4, "two words"),
    (5, "É two words"),
    (6, "é two words"),
    (8, LONG_TEXT),
    (7, LONG_TEXT + " more"),
    (None, LONG_TEXT),
    (None, "nobody else has this"),
    *[(9, "one row twice")] * 2,
    (9, "the same id with another text"),
]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[n : n + 4]), 42):064b}"
        for n in shingle_starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def cluster_by_hamming_distance(
    fingerprints: set[int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    similar_pairs = (
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    )
    return components(fingerprints, similar_pairs)


def brute_force(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    roots = cluster_by_hamming_distance({value for _, value in fingerprints}, 4)
    min_id_by_root = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_id_by_root.setdefault(roots[value], doc_id)
    return sorted(
        ((i, value, min_id_by_root.get(roots[value])) for i, value in fingerprints),
        key=str,
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(4, 8192), (4, 16), (1, 50), (7, 200)]
)
def test_linked_components_match_pairwise_hamming_clusters(spark, distance, tile_size):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(700):
        bits_in_distinct_bytes = [
            8 * byte + rng.randrange(8) for byte in rng.sample(range(8), 8)
        ]
        bits_to_flip = bits_in_distinct_bytes[: distance + rng.randint(0, 1)]
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    values += [values[0] ^ rng.getrandbits(14) << 50 for _ in range(300)]
    signed_values = {value - (value >> 63 << 64) for value in values}
    fingerprints_df = create_df(
        spark, [(value,) for value in signed_values], "fingerprint bigint"
    )
    links = link_fingerprints(fingerprints_df, distance, tile_size).collect()
    assert components(signed_values, links) == cluster_by_hamming_distance(
        signed_values, distance
    )


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    shuffled = random.Random(4).sample(range(100, 140), 40)
    links = [*zip(range(40), range(1, 41)), *zip(shuffled, shuffled[1:])]
    links += [(999, leaf) for leaf in range(200, 500)]
    links_df = create_df(
        spark, [(max(link), min(link)) for link in links], "child bigint, parent bigint"
    )
    expected = components({node for link in links for node in link}, links)
    assert dict(find_connected_components(links_df).collect()) == {
        n: r for n, r in expected.items() if n != r
    }


def test_groups_edge_case_documents(spark):
    rows = group_near_duplicates(documents(spark, EDGE_CASE_DOCS)).collect()
    actual = [
        (doc_id, value & ALL_BITS, component) for doc_id, value, component in rows
    ]
    assert sorted(actual, key=str) == brute_force(EDGE_CASE_DOCS)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS)).collect()
    assert sorted((row.doc_id for row in rows), key=str) == [1, 3, 5, 6, 7, 9, 9, None]
    assert_preserves_extra_columns(rows)


def test_empty_table_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, given_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_input_rows(given_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", root) for doc_id, value, root in brute_force(docs)
    ]
    actual = queries.near_duplicate_groups(spark, given_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
