"""Write crawled pages to WARC files with deduplicated payloads, and read them back by URL."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsotile.folders import Folder
from hypsotile.llm import warc_records
from hypsotile.llm.batches import sanitize_text
from hypsotile.llm.capture_index import (
    CAPTURE_SCHEMA,
    ENTRIES_PER_BLOCK,
    CaptureIndex,
    url_key,
)
from hypsotile.llm.joins import with_group_aggregates_where
from hypsotile.llm.warc_records import sha1_digest, record_id, target_uri
from hypsotile.operators.skew import salted_join
from hypsotile.operators.tasks import Output, Record, map_partition_groups, spread
from hypsotile.sources.files import FileTree
from hypsotile.sources.parquet import materialize_as_table

FILE_BYTES = 1 << 30

# Group reads into file splits of this size so that a large file is read by many tasks in parallel.
_STRETCH_BYTES = 1 << 20
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, refers_to_record string, refers_to_key string"
)


class Archive:
    """A directory on shared storage with WARC files in ``records`` and their index in ``index``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark.sparkContext, folder)
        self.index = CaptureIndex(spark, f"{self._folder.uri}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = FILE_BYTES,
        entries_per_block: int = ENTRIES_PER_BLOCK,
    ) -> None:
        """Write and index one record per input row (integer ``page_id``, ``url`` and ``html``).

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
        becomes a response record and the rest become revisits. Null ids sort lowest, ties are
        broken by URL, and identical rows get the same record type. Null html or URLs are treated
        as empty, and other columns are ignored. ``captured_at`` defaults to now.

        The folder must be new or empty. Empty input produces an empty archive. Pages are never
        split across records, so each one must fit in memory.
        """
        if self._folder.names():
            raise FileExistsError(f"{self._folder.uri} is not empty")
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        page = F.struct("page_id", sanitize_text("url").alias("url"))
        payloads_df = pages.select(
            page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
        )
        # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
        payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
        # Pages with a unique payload are written by the task that reads them, without a shuffle.
        original = F.max("page").alias("original")
        with_original_df = with_group_aggregates_where(
            payloads_df, "content", "page", F.count("*") > 1, original
        )
        is_revisit = F.expr(
            f"page != original and length(payload) >= {min_revisit_bytes:d}"
        )
        records_df = with_original_df.select(
            F.spark_partition_id().alias("task"),
            "page.*",
            url_key("page.url").alias("url_key"),
            "content",
            "payload",
            F.when(is_revisit, F.col("original")).alias("original"),
            F.when(is_revisit, url_key("original.url")).alias("original_key"),
        )
        with self._folder.temporary_child("_drafts") as staging_dir:
            uris = self._folder.uri, staging_dir.uri

            def write_partition(rows: Iterator[Record]) -> Output:
                return _write_files(
                    rows, *map(FileTree, uris), capture_time, file_bytes
                )

            schema = f"{CAPTURE_SCHEMA}, url string, digest string"
            sort_keys = ["content", "page_id", "url"]
            captures_df = materialize_as_table(
                map_partition_groups(
                    records_df, ["task"], write_partition, schema, sort_keys
                )
            )
        self.index.write(captures_df, entries_per_block)

    def fetch(self, urls: DataFrame, payloads: bool = True) -> DataFrame:
        """Look up each ``url`` by its URL key and `read` every matching record once."""
        keys_df = urls.select(url_key(sanitize_text("url")).alias("url_key"))
        return self.read(self.index.find(keys_df), payloads)

    def read(self, captures: DataFrame, payloads: bool = True) -> DataFrame:
        """Read the records for the given index entries, fetching only their byte ranges.

        ``payload_bytes`` and ``payload_digest`` are computed from the payload for responses and
        taken from the headers for revisits. A revisit has the original page id in ``refers_to``
        and a null ``payload``. If ``payloads`` is false, that column is dropped inside the tasks.
        """
        uri = self._folder.uri

        def read_split(rows: Iterator[Record]) -> Output:
            first_row = next(rows)
            with FileTree(uri).open(first_row.filename) as stream:
                for row in chain([first_row], rows):
                    yield _read_record(stream.read_at(row.length, row.offset))

        split_id = F.expr(f"offset div {_STRETCH_BYTES}").alias("stretch")
        partition_keys = ["filename", "stretch"]
        ranges_df = spread(
            captures.select("filename", "offset", "length", split_id), partition_keys
        )
        schema = f"{_RECORD_SCHEMA}, payload binary" if payloads else _RECORD_SCHEMA
        return map_partition_groups(
            ranges_df, partition_keys, read_split, schema, ["offset"]
        )

    def resolve(self, records: DataFrame) -> DataFrame:
        """Fill in the ``payload`` of each revisit from the response record it refers to."""
        records = materialize_as_table(records)
        captures_df = self.index.find(
            records.select(F.col("refers_to_key").alias("url_key"))
        )
        originals_df = self.read(captures_df).selectExpr(
            "record_id as refers_to_record", "payload as original"
        )
        revisits_df = records.filter("refers_to_record is not null")
        resolved_df = salted_join(
            revisits_df, originals_df, ["refers_to_record"], "record_id", "left"
        )
        resolved_df = resolved_df.withColumn("payload", F.col("original")).drop(
            "original"
        )
        return records.filter("refers_to_record is null").unionByName(resolved_df)


def _write_files(
    rows: Iterator[Record],
    output_tree: FileTree,
    staging_tree: FileTree,
    capture_time: datetime,
    file_bytes: int,
) -> Output:
    """Stream a partition's pages to WARC files and yield their index entries.

    Each file starts with a warcinfo record and rolls over once it reaches ``file_bytes``.
    """
    date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    timestamp = capture_time.strftime("%Y%m%d%H%M%S")
    duplicate_groups = groupby(rows, attrgetter("content", "page_id", "url"))
    indexed_rows = chain.from_iterable(
        enumerate(duplicates) for _, duplicates in duplicate_groups
    )
    for file_index, first_item in enumerate(indexed_rows):
        filename = f"part-{first_item[1].task:05d}-{file_index:03d}.warc.gz"
        with output_tree.writing(f"records/{filename}", staging_tree) as stream:
            stream.write(_info_record(filename, date))
            for duplicate_index, row in chain([first_item], indexed_rows):
                url, digest = target_uri(row.url), sha1_digest(row.payload)
                compressed = _page_record(row, duplicate_index, url, digest, date)
                location = {"filename": f"records/{filename}", "offset": stream.tell()}
                entry = {
                    "url_key": row.url_key,
                    "timestamp": timestamp,
                    "length": len(compressed),
                }
                stream.write(compressed)
                yield {**entry, **location, "url": url, "digest": digest}
                if stream.tell() >= file_bytes:
                    break


def _info_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.pack_record(
        headers, b"software: hypsotile\r\nformat: WARC File Format 1.1\r\n"
    )


def _page_record(
    row: Record, duplicate_index: int, url: str, digest: str, date: str
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(
            date, row.content, row.page_id, row.url, duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row.page_id,
    }
    http_headers = warc_records.http_head(len(row.payload))
    if row.original is None:
        return warc_records.pack_record(headers, http_headers + row.payload)
    page_id, url = row.original.values()
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_records.REVISIT_PROFILE,
        "WARC-Refers-To": record_id(date, row.content, page_id, url, 0),
        "WARC-Refers-To-Target-URI": target_uri(url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page_id,
        "Refers-To-Key": row.original_key,
    }
    return warc_records.pack_record(headers | revisit_headers, http_headers)


def _read_record(compressed: bytes) -> dict:
    headers, block = warc_records.unpack_record(compressed)
    http_headers, payload = warc_records.parse_message(block)
    is_response = headers["WARC-Type"] == "response"
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    declared_digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": sha1_digest(payload) if is_response else declared_digest,
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "refers_to_key": headers.get("Refers-To-Key"),
        "payload": payload if is_response else None,
    }
