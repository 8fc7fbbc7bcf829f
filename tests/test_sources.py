"""Tests for versioned tables, the tile store, and file I/O."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hypsotile.grid import FULL_GRID
from hypsotile.operators.pyramid import render_map
from hypsotile.operators.tiles import with_pixels
from hypsotile.plans.exports import export_files, export_xyz
from hypsotile.sources import versioned
from hypsotile.sources.files import FileTree, write_files
from hypsotile.sources.landing import list_files, read_folder, with_contents
from hypsotile.sources.staging import Staging
from hypsotile.sources.tile_store import TileStore
from hypsotile.sources.versioned import VersionedTable
from tests.support.compare import assert_rows
from tests.support.frames import TINY_GRID, create_granules_df, split_into_squares
from tests.support.sample_world import generate_terrain


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(
        spark, str(tmp_path / "a table"), "name string, value int", ["name"]
    )


def rows(table: VersionedTable, **values: int):
    pairs = ", ".join(f"('{name}', {value})" for name, value in values.items())
    return table.spark.sql(f"select * from values {pairs} as t(name, value)")


def content(df) -> dict:
    records = df.select("name", "value").collect()
    assert len(records) == len(dict(records))
    return dict(records)


@pytest.mark.parametrize("most_broadcast", [0, 100], ids=["shuffled", "broadcast"])
def test_upsert_replaces_matching_keys_and_preserves_others(
    table, monkeypatch, most_broadcast
):
    monkeypatch.setattr("hypsotile.operators.skew.MAX_BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr(versioned, "_SMALL_BYTES", 0)
    table.create(rows(table, a=1, b=1))
    snapshot_df = table.read()
    table.upsert(rows(table, b=2, c=2))
    assert content(table.read()) == {"a": 1, "b": 2, "c": 2}
    assert content(snapshot_df) == {"a": 1, "b": 1}


def test_deleted_key_can_be_reinserted(table):
    table.append(rows(table, a=1, b=1))
    table.delete(rows(table, a=0, b=0, unknown=0))
    assert content(table.read()) == {}
    table.append(rows(table, a=3))
    assert content(table.read()) == {"a": 3}
    assert_rows(table.changed_keys(since=2), [("a",)])


def test_missing_or_recreated_table_reads_as_empty(table):
    assert table.version() == 0 and content(table.read()) == {}
    table.create(rows(table, a=1), {"load": 4})
    assert table.marks().get("load") == 4
    table.create()
    assert table.marks().get("load") is None and content(table.read()) == {}


@pytest.mark.parametrize("write", [VersionedTable.upsert, VersionedTable.create])
def test_failed_write_leaves_table_unchanged(table, write):
    table.create(rows(table, a=1))
    failing_df = table.spark.range(4).selectExpr(
        "'a' as name", "int(1 div (id - 3)) as value"
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert content(table.read()) == {"a": 1}
    table.upsert(rows(table, b=2))
    assert content(table.read()) == {"a": 1, "b": 2}
    table.compact()
    assert content(table.read()) == {"a": 1, "b": 2}


@pytest.mark.parametrize("write", [VersionedTable.upsert, VersionedTable.create])
def test_rows_and_marks_are_visible_only_after_commit(table, write):
    table.create(rows(table, a=1), {"feed": 1})
    write(table, rows(table, a=2), {"feed": 2})
    # Simulate a job that failed after its last task but before committing.
    next(Path(table.location()).glob("write=2/_SUCCESS")).unlink()
    assert (content(table.read()), table.marks()["feed"]) == ({"a": 1}, 1)
    write(table, rows(table, a=3), {"feed": 2})
    assert (content(table.read()), table.marks()["feed"], table.version()) == (
        {"a": 3},
        2,
        3,
    )


def test_compaction_preserves_rows_marks_and_existing_files(table, tmp_path):
    table.create(rows(table, a=1, b=1))
    table.upsert(rows(table, b=2), {"feed": 7, "other": 1})
    files_before = set(tmp_path.rglob("*"))
    table.compact()
    assert content(table.read()) == {"a": 1, "b": 2} and table.marks().get("feed") == 7
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "generation=1"
    ]
    assert files_before < set(tmp_path.rglob("*"))


def test_auto_compaction_preserves_change_history(table, monkeypatch):
    monkeypatch.setattr(versioned, "MIN_WRITES_TO_COMPACT", 2)
    table.create(rows(table, a=1, b=1, c=1, d=1))
    table.append(rows(table, e=2))
    table.delete(rows(table, a=0, b=0))
    table.upsert(rows(table, c=4, e=4))
    table.append(rows(table, a=6))
    assert content(table.read()) == {"a": 6, "c": 4, "d": 1, "e": 4}
    assert table.read().filter("value != version").isEmpty()
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "write=5",
        "write=6",
    }
    assert {name for (name,) in table.changed_keys(since=1).collect()} == set("abce")


def test_random_writes_and_failures_match_dict_model(table, monkeypatch):
    monkeypatch.setattr(versioned, "MIN_WRITES_TO_COMPACT", 3)
    rng, expected = random.Random(8), {}
    operations = (
        ["upsert"] * 6 + ["delete", "append", "fail"] * 3 + ["compact", "create"]
    )
    for value, op in enumerate(rng.sample(operations, len(operations))):
        changes = dict.fromkeys(rng.sample("abcdefgh", 3), value)
        if op == "append":
            changes = {
                name: value for name in [*changes, f"n{value}"] if name not in expected
            }
        if op == "fail":
            with pytest.raises(PySparkException):
                rng.choice([table.upsert, table.create])(
                    table.spark.sql("select map() value")
                )
        elif op == "compact":
            table.compact()
        else:
            getattr(table, op)(rows(table, **changes))
            retained = (
                {}
                if op == "create"
                else {n: expected[n] for n in expected.keys() - changes}
            )
            expected = retained if op == "delete" else retained | changes
        assert content(table.read()) == expected


def test_read_is_isolated_from_concurrent_upsert(table, monkeypatch):
    table.create(rows(table, a=1))
    original_last_marks = versioned._last_marks

    def upsert_during_read(writes):
        marks = original_last_marks(writes)
        monkeypatch.undo()
        table.upsert(rows(table, a=2))
        return marks

    monkeypatch.setattr(versioned, "_last_marks", upsert_during_read)
    assert content(table.read()) == {"a": 1}


def test_small_writes_do_not_compact_large_table(table, monkeypatch):
    monkeypatch.setattr(versioned, "MIN_WRITES_TO_COMPACT", 1)
    monkeypatch.setattr(versioned, "_SMALL_BYTES", 1000)
    table.create(table.spark.range(10_000).selectExpr("md5(string(id)) as name"))
    for value in range(3):
        table.upsert(rows(table, a=value))
    assert not table.superseded_folders()


def test_read_after_small_upsert_triggers_no_spark_job(spark, table):
    table.create(rows(table, a=1))
    table.upsert(rows(table, a=2))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup("reading", "")
    table.read()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not get_job_ids("reading")


def test_writes_are_visible_across_instances_after_failed_write(spark, table, tmp_path):
    other = VersionedTable(
        spark, str(tmp_path / "a table"), "name string, value int", ["name"]
    )
    table.create(rows(table, a=1))
    assert content(other.read()) == {"a": 1}
    with pytest.raises(PySparkException):
        table.upsert(table.spark.sql("select array(1) as value"))
    assert other.version() == 1
    table.upsert(rows(table, a=2))
    assert content(other.read()) == {"a": 2}
    other.create(rows(table, b=3))
    assert content(table.read()) == {"b": 3}


def test_full_size_granules_are_staged_in_small_compressed_row_groups(spark, tmp_path):
    sea = F.rpad(
        F.col("id").cast("string").cast("binary"), FULL_GRID.granule_bytes, F.lit(b"\0")
    )
    granules_df = spark.range(0, 30, 1, 1).select(
        F.col("id").alias("path"), sea.alias("heights")
    )
    Staging(spark, str(tmp_path), FULL_GRID).create(granules_df)
    (file,) = tmp_path.rglob("*.parquet")
    assert file.stat().st_size < 100_000 and pq.read_metadata(file).num_row_groups == 2


def test_tile_range_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, capsys
):
    store = TileStore(spark, str(tmp_path), TINY_GRID)
    store.create(
        spark.range(32).selectExpr("7 + id div 16 z", "id % 4 x", "id div 4 % 4 y")
    )
    tiles_df = store.tiles(z=8, x=(1, 2), y=(3, 3)).select("tile_key", "position_path")
    assert_rows(tiles_df, [("8/1/3", "8/1/3"), ("8/2/3", "8/2/3")])
    tiles_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(z" in plan and "GreaterThanOrEqual(x,1)" in plan
    )


def test_around_tiles_uses_predicate_pushdown(spark, tmp_path, capsys):
    store = TileStore(spark, str(tmp_path), TINY_GRID)
    store.create(
        spark.range(128).selectExpr("7 + id div 64 z", "id % 8 x", "id div 8 % 8 y")
    )
    tiles_df = store.around_tiles([5], [2]).select("z", "x", "y")
    assert_rows(
        tiles_df, [*product([8], [4, 5], [2, 3]), *product([7], [2, 3], [0, 1])]
    )
    tiles_df.explain("formatted")
    assert "In(x, [4,5])" in capsys.readouterr().out


def test_store_rejects_mismatched_grid_until_recreated(spark, tmp_path):
    TileStore(spark, str(tmp_path), TINY_GRID).create()
    mismatched_store = TileStore(spark, str(tmp_path), FULL_GRID)
    with pytest.raises(ValueError, match="granule_side 13, not 1201"):
        mismatched_store.read()
    with pytest.raises(ValueError, match="granule_side 13, not 1201"):
        mismatched_store.upsert(spark.sql("select 0 as z, 0 as x, 0 as y"))
    mismatched_store.create()
    assert mismatched_store.read().isEmpty()


def test_exported_tiles_are_readable_by_spark_image_source(spark, tmp_path):
    tiles_df = render_map(
        create_granules_df(
            spark, split_into_squares(generate_terrain(1, 13, 13), 5, 5)
        ),
        TINY_GRID,
    )
    export_xyz(tiles_df, str(tmp_path))
    images_df = (
        spark.read.format("image")
        .option("recursiveFileLookup", True)
        .load(str(tmp_path))
    )
    actual = {
        tuple(map(int, Path(image.origin).with_suffix("").parts[-3:])): image.data
        for (image,) in images_df.collect()
    }
    assert actual == {
        (tile.z, tile.x, tile.y): np.frombuffer(tile.rgb, "u1")
        .reshape(-1, 3)[:, ::-1]
        .tobytes()
        for tile in with_pixels(tiles_df, TINY_GRID).collect()
    }


def test_files_of_any_name_size_and_depth_round_trip(spark, tmp_path):
    files = [
        ("empty", b""),
        ("_a/.b", b"1"),
        ("50% [x]/y.gz", b"2"),
        ("1/2/3/4/5/6", b"3"),
    ]
    write_files(
        spark.createDataFrame(files, "path string, content binary"), str(tmp_path)
    )
    assert_rows(read_folder(spark, str(tmp_path)).select("path", "content"), files)


@pytest.mark.parametrize(
    "layout", ["{}.hgt", "a/b/c/d/{0}/{0}.hgt"], ids=["flat", "lopsided"]
)
def test_listing_runs_on_executors_and_splits_large_subtrees(
    spark, tmp_path, monkeypatch, layout
):
    paths = [layout.format(i) for i in range(60)]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    monkeypatch.setattr("hypsotile.sources.landing._ENTRIES_PER_TASK", 20)
    monkeypatch.delattr(FileTree, "entries")
    listing_df = list_files(spark, str(tmp_path))
    assert_rows(listing_df.select("path"), [(path,) for path in paths])
    assert (len(listing_df.inputFiles()) > 2) == ("/" in layout)


def test_file_missing_at_read_time_has_null_content(spark, tmp_path):
    (tmp_path / "listed").write_bytes(b"1")
    listing_df = list_files(spark, str(tmp_path)).withColumn("path", F.lit("gone"))
    assert_rows(
        with_contents(listing_df, str(tmp_path)).select("length", "content"),
        [(1, None)],
    )


def test_write_files_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        write_files(
            spark.sql("select 'precious' as path, x'00' as content"), str(tmp_path)
        )
    assert (tmp_path / "precious").read_text() == "keep"


def test_export_resumes_after_partial_write_and_rejects_conflicting_content(
    spark, tmp_path
):
    files_df = spark.range(4).selectExpr(
        "concat('a/', id) as path", "binary(string(id)) as content"
    )
    export_files(files_df.limit(2), str(tmp_path))
    with pytest.raises(FileExistsError):
        export_files(files_df.withColumn("content", F.lit(b"other")), str(tmp_path))
    export_files(files_df, str(tmp_path))
    assert [file.read_text() for file in sorted(tmp_path.glob("*/*"))] == list("0123")


@pytest.mark.parametrize("path", ["../outside", "/outside", "a/../../outside", ""])
def test_file_tree_rejects_path_traversal(tmp_path, path):
    tree = FileTree(f"file:{tmp_path}/inside")
    with pytest.raises(ValueError):
        tree.write(path, b"", drafts=tree)
