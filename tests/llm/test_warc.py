"""Test lossless WARC round trips and readability by an independent parser on synthetic pages."""

import gzip
from collections import Counter
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest

from hypsotile.llm import queries, queries_sql
from hypsotile.llm.capture_index import url_key
from hypsotile.llm.warc import Archive
from tests.llm.support import create_df
from tests.support.compare import assert_matches_sql

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    *(
        (n, f"http://host{n % 7}.example.org/{n}", f"<p>page {n} é</p>")
        for n in range(100)
    ),
    *((n, "https://www.example.com/hot", "<p>not found</p>") for n in range(100, 160)),
    (200, None, None),
    (201, "", ""),
    (202, "http://example.net/a b\r\nWARC-Type: forged é", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (203, "not a url", "x" * 3_000_000),
    *[(204, "http://example.net/twice", "twice")] * 2,
    (None, "http://example.net/unnamed", "twice"),
    (0, "http://example.net/same-id", "another text"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("web archive")
    pages_df = create_df(spark, PAGES, SCHEMA).selectExpr(
        "*", "1 as page", "2 as payload", "3 as salt"
    )
    capture_time = datetime(2024, 3, 1, 12, tzinfo=UTC)
    Archive(spark, str(path)).write(
        pages_df, capture_time, file_bytes=4000, entries_per_block=5
    )
    return path


def test_all_pages_round_trip_by_url(spark, folder):
    archive = Archive(spark, str(folder))
    rows = archive.resolve(archive.fetch(create_df(spark, PAGES, SCHEMA))).collect()
    actual = Counter((row.page_id, row.payload.decode()) for row in rows)
    assert actual == Counter((page_id, html or "") for page_id, _, html in PAGES)
    assert all(row.payload_bytes == len(row.payload) for row in rows)
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == {**dict.fromkeys(range(100, 159), 159), 200: 201, None: 204}


def test_fetch_distributes_small_captures_across_partitions(spark, folder):
    records_df = Archive(spark, str(folder)).fetch(
        create_df(spark, PAGES, SCHEMA), payloads=False
    )
    partition_ids = set(records_df.selectExpr("spark_partition_id()").collect())
    assert len(partition_ids) >= min(3, spark.sparkContext.defaultParallelism)


def test_output_files_are_valid_warc(folder):
    records = []
    for file in (folder / "records").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header, _, remaining = remaining.removeprefix(b"WARC/1.1\r\n").partition(
                b"\r\n\r\n"
            )
            records.append(fields := BytesHeaderParser().parsebytes(header))
            remaining = remaining[int(fields["Content-Length"]) + 4 :]
    record_types = {fields["WARC-Record-ID"]: fields["WARC-Type"] for fields in records}
    counts = Counter(record_types.values())
    assert (counts["response"], counts["revisit"]) == (len(PAGES) - 61, 61)
    assert counts["warcinfo"] > 8
    assert {
        record_types[r["WARC-Refers-To"]] for r in records if r["WARC-Refers-To"]
    } == {"response"}
    assert {fields["WARC-Date"] for fields in records} == {"2024-03-01T12:00:00Z"}


def test_index_is_sorted_with_sparse_block_index(folder):
    keys = []
    for block_index_path in sorted((folder / "index").glob("*.idx")):
        blocks = block_index_path.with_suffix(".cdxj.gz").read_bytes()
        for line in block_index_path.read_bytes().splitlines():
            first_key, last_key, offset, length = line.split(b"\t")
            block = gzip.decompress(blocks[int(offset) :][: int(length)]).splitlines()
            block_keys = [entry.split(b" ")[0] for entry in block]
            assert (block_keys[0], block_keys[-1]) == (first_key, last_key) and len(
                block_keys
            ) <= 5
            keys += block_keys
    assert keys == sorted(keys) and len(keys) == len(PAGES)


def test_key_and_prefix_lookups_return_only_matching_captures(spark, folder):
    index = Archive(spark, str(folder)).index
    keys = [
        "com,example)/hot",
        "org,example,host3)/3",
        "org,example,host3)/",
        "",
        "zz",
        None,
    ]
    captures = index.find(
        create_df(spark, [(key,) for key in keys * 2], "url_key string")
    ).collect()
    assert Counter(row.url_key for row in captures) == {keys[0]: 60, keys[1]: 1}
    assert (
        index.find(spark.sql("select 'org,example,' as url_key"), prefixes=True).count()
        == 100
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://user@WWW2.Example.org:80/A?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "https://blog.example.org:8443": "org,example,blog:8443)/",
        "example.org./a b?": "org,example)/a%20b",
        "http://[::1]:81/": "[::1]:81)/",
        None: ")/",
    }
    urls_df = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark, [(n, "u", "é" if n < 2 else "long") for n in range(4)], SCHEMA
    )
    archive = Archive(spark, str(tmp_path))
    archive.write(pages_df, min_revisit_bytes=3)
    actual = archive.fetch(pages_df).select("page_id", "refers_to").collect()
    assert dict(actual) == {0: None, 1: None, 2: 3, 3: None}


def test_empty_archive_returns_no_records_and_rejects_overwrite(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(create_df(spark, [], SCHEMA))
    assert archive.fetch(create_df(spark, PAGES[:3], SCHEMA)).collect() == []
    with pytest.raises(FileExistsError):
        archive.write(create_df(spark, [], SCHEMA))


def test_query_matches_reference_sql(spark, given_dir):
    archived_df = queries.archived_pages(spark, given_dir)
    assert_matches_sql(archived_df, queries_sql.ARCHIVED_PAGES, given_dir)
