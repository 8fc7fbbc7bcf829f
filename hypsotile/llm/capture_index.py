"""A two-level index from URLs to the byte ranges of their captures.

Entries are sorted by a key that starts with the reversed host, and written as CDXJ lines with one
gzip member per block. A sparse block index has one line per block. A lookup searches the block
index, then reads and searches only the blocks that may contain the key.

Both levels are sharded by key range, one shard per writer task, so no block index has to cover the
whole crawl. A URL with many captures can span several blocks or shards.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.folders import Folder
from hypsotile.operators.skew import with_range_slices
from hypsotile.operators.tasks import (
    Output,
    Record,
    map_groups,
    map_rows,
    map_partition_groups,
)
from hypsotile.sources.files import FileTree
from hypsotile.sources.parquet import save

ENTRIES_PER_BLOCK = 1000
CAPTURE_SCHEMA = (
    "url_key string, timestamp string, filename string, offset bigint, length bigint"
)

_SHARD_SCHEMA = "first_key string, last_key string, shard string"
# Scheme, user, host, port, path and query of a URL, any of which may be missing.
_URL = r"^(?:([a-z][a-z0-9+.-]*)://)?([^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column | str) -> Column:
    """The sort key of a URL: ``org,example)/a?x=1&y=2`` for ``http://www.Example.org/a?y=2&x=1``.

    Case, scheme, user, ``www``, default port, fragment, control characters and the order of the
    query do not count. Any string has a key, and null has that of the empty string.
    """
    cleaned = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"\p{Cntrl}", ""
    )
    scheme, _, host, port, path, query = (
        F.regexp_extract(cleaned, _URL, n) for n in range(1, 7)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    is_default_port = F.concat(scheme, port).isin("http:80", "https:443")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(is_default_port, "").otherwise(port),
        F.lit(")"),
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )
    return F.replace(key, F.lit(" "), F.lit("%20"))


class CaptureIndex:
    """A capture index stored in a folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark.sparkContext, folder)

    def write(
        self, captures: DataFrame, entries_per_block: int = ENTRIES_PER_BLOCK
    ) -> None:
        """Index rows matching ``CAPTURE_SCHEMA``. Extra columns are also stored in the entries."""
        fields = [
            name for name in captures.columns if name not in ("url_key", "timestamp")
        ]
        payload = F.concat_ws(" ", "timestamp", F.to_json(F.struct(*fields))).alias(
            "rest"
        )
        entries = with_range_slices(
            captures.select("url_key", payload), "url_key", "rest"
        )
        with self._folder.temporary_child("_drafts") as staging:
            uris = self._folder.uri, staging.uri

            def write_shard(rows: Iterator[Record]) -> Output:
                yield _write_shard(rows, *map(FileTree, uris), entries_per_block)

            shards = map_partition_groups(
                entries, ["slice"], write_shard, _SHARD_SCHEMA, ["url_key", "rest"]
            )
            save(shards, f"{self._folder.uri}/shards")

    def find(self, keys: DataFrame, prefixes: bool = False) -> DataFrame:
        """Look up captures for each distinct ``url_key``, by prefix if ``prefixes`` is set.

        The prefix ``org,example)`` matches a host, and ``org,example,`` all its subdomains. Null
        and unknown keys return no rows. Only each shard's key range is collected and broadcast.
        """
        uri = self._folder.uri
        suffix = chr(0x10FFFF) if prefixes else ""
        shard_rows = (
            self._spark.read.schema(_SHARD_SCHEMA).parquet(f"{uri}/shards").collect()
        )
        shards = self._spark.sparkContext.broadcast(sorted(map(tuple, shard_rows)))

        def route_to_shards(row: Record) -> Output:
            for _, _, shard in _find_overlapping_spans(
                shards.value, row.url_key, row.url_key + suffix
            ):
                yield {"shard": shard, "url_key": row.url_key}

        def search_shard(rows: Iterator[Record]) -> Output:
            first = next(rows)
            key_ranges = (
                (row.url_key, row.url_key + suffix) for row in chain([first], rows)
            )
            return _search_shard(FileTree(uri), first.shard, key_ranges)

        distinct_keys = keys.select("url_key").dropna().distinct()
        routed_keys = map_rows(
            distinct_keys, route_to_shards, "shard string, url_key string"
        )
        return map_groups(
            routed_keys, ["shard"], search_shard, CAPTURE_SCHEMA, ["url_key"]
        )


def _write_shard(
    rows: Iterator[Record], tree: FileTree, staging: FileTree, entries_per_block: int
) -> dict:
    first = next(rows)
    shard, block_index = f"part-{first.slice:05d}", []
    with tree.writing(f"{shard}.cdxj.gz", staging) as stream:
        for block in batched(chain([first], rows), entries_per_block):
            lines = "".join(f"{row.url_key} {row.rest}\n" for row in block)
            compressed = gzip.compress(lines.encode(), compresslevel=6, mtime=0)
            block_index.append(
                (block[0].url_key, block[-1].url_key, stream.tell(), len(compressed))
            )
            stream.write(compressed)
    lines = "".join("{}\t{}\t{}\t{}\n".format(*block) for block in block_index)
    tree.write(f"{shard}.idx", lines.encode(), staging)
    return {
        "first_key": block_index[0][0],
        "last_key": block_index[-1][1],
        "shard": shard,
    }


def _search_shard(
    tree: FileTree, shard: str, key_ranges: Iterator[tuple[str, str]]
) -> Output:
    """Yield the shard's captures in each key range.

    The ranges are sorted, so a block is read once however many keys fall in it.
    """
    block_index = [
        line.split("\t") for line in _decode_lines(tree.read(f"{shard}.idx"))
    ]
    with tree.open(f"{shard}.cdxj.gz") as stream:

        @lru_cache(maxsize=1)
        def read_block(offset: str, length: str) -> list[list[str]]:
            content = gzip.decompress(stream.read_at(int(length), int(offset)))
            return [line.split(" ", 2) for line in _decode_lines(content)]

        for low, high in key_ranges:
            for _, _, offset, length in _find_overlapping_spans(block_index, low, high):
                block = read_block(offset, length)
                for key, timestamp, fields in _find_overlapping_spans(
                    block, low, high, last=0
                ):
                    yield {**json.loads(fields), "url_key": key, "timestamp": timestamp}


def _find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str, last: int = 1
) -> Sequence:
    """Binary search sorted spans for those overlapping ``[low, high]``.

    Each span has its first key at index 0 and its last key at index ``last``.
    """
    start = bisect_left(spans, low, key=itemgetter(last))
    return spans[start : bisect_right(spans, high, key=itemgetter(0))]


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]
