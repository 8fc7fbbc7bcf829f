"""Keyed Parquet tables with atomic writes, built on Spark's commit protocol.

Every write goes to a new directory ``generation=G/write=V`` and is committed once Spark creates
``_SUCCESS`` there. Its rows have V as their ``version``, and reads filter out older versions of
upserted keys with an anti-join (merge-on-read). Creating or compacting a table starts a new
generation, and the latest committed generation is current. Files are never modified or deleted.
Concurrent writers are not supported.
"""

import json
import secrets
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hypsotile.folders import Folder
from hypsotile.operators.skew import broadcast_if_small

# Minimum number of writes in a generation before it is automatically compacted.
MIN_WRITES_TO_COMPACT = 16

# Approximate cost of opening a directory, in bytes read. Also small enough to auto-broadcast.
_SMALL_BYTES = 4 << 20
_MARKS_FILE = "_marks.json"
_WRITER = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Commit metadata that tracks a writer's progress. It is committed atomically with the data.
Marks = Mapping[str, int]


@dataclass(eq=False)
class VersionedTable:
    """A table that supports upserts by ``key``. Tables with mismatched ``sizes`` are rejected."""

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    partition_by: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)
    sizes: Marks = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._root = Folder(self.spark.sparkContext, self.path)
        self._fields = StructType.fromDDL(
            f"{self.schema}, deleted boolean, version int"
        )

    def marks(self) -> Marks:
        """Return the latest value of each commit metadata entry since version ``created``.

        The ``table`` entry is a random table ID.
        """
        return self._checked(_last_marks(self._writes()))

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist."""
        return self.marks().get("version", 0)

    def location(self) -> str:
        """Return the current generation's path, readable as plain Parquet until an upsert."""
        return f"{self.path}/generation={self.marks()['generation']}"

    def read(self) -> DataFrame:
        """Read the current snapshot, with each row's ``version``. Later writes are not visible."""
        return self._latest().filter("deleted is not true").drop("deleted")

    def changed_keys(self, since: int) -> DataFrame:
        """Return keys appended, upserted or deleted after a version. May contain duplicates."""
        return (
            self._scan(list(self._writes()))
            .filter(f"version > {since}")
            .select(*self.key)
        )

    def side_table(self, name: str, schema: str, key: list[str]) -> "VersionedTable":
        """Return an auxiliary table, such as a quarantine, stored in a subdirectory of this one."""
        return VersionedTable(self.spark, f"{self.path}/{name}", schema, key)

    def create(
        self, rows: DataFrame | None = None, metadata: Marks | None = None
    ) -> None:
        """Create or replace the table, either empty or with the given rows."""
        table_id = _last_marks(self._writes()).get("table", secrets.randbits(48))
        metadata = {**self.sizes, "table": table_id, **(metadata or {})}
        self._write(
            (rows or self._scan([])).drop("version"),
            metadata,
            ["generation", "created"],
        )

    def append(self, rows: DataFrame, metadata: Marks | None = None) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._add(rows, metadata, [])

    def upsert(self, rows: DataFrame, metadata: Marks | None = None) -> None:
        """Insert or replace all rows for each input key. A true ``deleted`` marks a tombstone."""
        self._add(rows, metadata, ["upserted"])

    def delete(self, rows: DataFrame) -> None:
        """Delete the keys of the given rows by writing tombstones."""
        self.upsert(rows.select(*self.key, F.lit(True).alias("deleted")))

    def compact(self) -> None:
        """Rewrite each key's latest version, including tombstones, so that reads need no join."""
        self._write(self._cluster(self._latest()), self.marks(), ["generation"])

    def superseded_folders(self) -> list[str]:
        """List older generations for a retention job to delete. New readers do not need them."""
        current_generation = self.marks().get("generation", 0)
        return [
            folder.uri
            for folder in self._root.numbered("generation")
            if folder.number < current_generation
        ]

    def _complete(self, rows: DataFrame) -> DataFrame:
        """Hook for adding derived columns and sorting rows before each write."""
        return rows

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Distribute rows across output files during compaction."""
        return rows.hint("rebalance")

    def _add(
        self, rows: DataFrame, metadata: Marks | None, version_keys: list[str]
    ) -> None:
        """Write rows, and compact once the cumulative cost of reading deltas rivals a rewrite."""
        if not (previous_metadata := self.marks()):
            return self.create(rows, metadata)
        self._write(
            rows.drop("version"),
            {**previous_metadata, **(metadata or {})},
            version_keys,
        )
        if (
            previous_metadata["version"] - previous_metadata["generation"]
            >= MIN_WRITES_TO_COMPACT
        ):
            *deltas, base = self._writes()
            if (
                sum(map(Folder.size, deltas)) + len(deltas) ** 2 * _SMALL_BYTES
                >= base.size()
            ):
                self.compact()

    def _write(self, rows: DataFrame, metadata: Marks, version_keys: list[str]) -> None:
        """Commit rows under the next unused version.

        The version is also assigned to the ``version_keys`` metadata entries and unversioned rows.
        """
        for version in count(_last_marks(self._writes()).get("version", 0) + 1):
            metadata = {
                **metadata,
                **dict.fromkeys(["version", *version_keys], version),
            }
            write_dir = self._root.child(
                f"generation={metadata['generation']}/write={version}"
            )
            if not write_dir.exists():
                break
        write_dir.create_file(_MARKS_FILE, json.dumps(metadata).encode())
        rows = self._conform(self._complete(rows), version=version)
        writer = rows.write.options(**_WRITER, **self.options).partitionBy(
            *self.partition_by
        )
        writer.parquet(write_dir.uri, mode="append")

    def _latest(self) -> DataFrame:
        writes = list(self._writes())
        last_upsert_version = self._checked(_last_marks(writes)).get("upserted", 0)
        df = self._scan(writes)
        if not (
            deltas := [
                write for write in writes[:-1] if write.number <= last_upsert_version
            ]
        ):
            return df
        updates_df = self._scan(deltas).select(*self.key, "version")
        if sum(map(Folder.size, deltas)) > _SMALL_BYTES:
            # Spark would estimate the keys' size from the full files and shuffle all rows.
            updates_df = broadcast_if_small(updates_df, updates_df.count())
        key_conditions = [df[name].eqNullSafe(updates_df[name]) for name in self.key]
        return df.join(
            updates_df,
            [*key_conditions, updates_df["version"] > df["version"]],
            "left_anti",
        )

    def _scan(self, writes: Sequence[Folder]) -> DataFrame:
        if not writes:
            return self._conform(self.spark.range(1).limit(0))
        reader = self.spark.read.schema(self._fields).option("basePath", self._root.uri)
        return reader.parquet(*(write.uri for write in writes)).drop(
            "generation", "write"
        )

    def _conform(self, rows: DataFrame, **defaults: int) -> DataFrame:
        """Cast rows to the table schema, filling missing columns with ``defaults`` or nulls."""
        exprs = defaults | {name: name for name in rows.columns}
        types = {column.name: column.dataType.simpleString() for column in self._fields}
        return rows.selectExpr(
            *(f"cast({exprs.get(n, 'null')} as {types[n]}) {n}" for n in types)
        )

    def _checked(self, metadata: Marks) -> Marks:
        for name, expected in self.sizes.items():
            if metadata and (actual := metadata.get(name)) != expected:
                raise ValueError(
                    f"{self.path} was written with {name} {actual}, not {expected}"
                )
        return metadata

    def _writes(self) -> Iterator[Folder]:
        """Return the committed writes of the current generation, newest first."""
        for generation in self._root.numbered("generation"):
            if generation.holds(f"write={generation.number}/_SUCCESS"):
                return (
                    write
                    for write in generation.numbered("write")
                    if write.holds("_SUCCESS")
                )
        return iter(())


def _last_marks(writes: Iterable[Folder]) -> Marks:
    return next((json.loads(write.read_file(_MARKS_FILE)) for write in writes), {})
