"""Tests that intermediate results go to the session's shared directory rather than node-local disk."""

from types import SimpleNamespace

import pytest

from hypsotile.folders import Folder
from hypsotile.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
    setting,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        first != second
        and checkpoint_dir.rstrip("/").rpartition(":")[2].lstrip("/") in first
    )


def test_scratch_scope_cleans_up_only_its_own_paths(spark):
    unscoped_dir = Folder(spark.sparkContext, new_scratch_path(spark, "kept"))
    with scratch_scope(spark):
        scoped_dir = Folder(spark.sparkContext, new_scratch_path(spark, "interim"))
        unscoped_dir.create()
        scoped_dir.create()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_scope_cleans_up_paths_from_concurrent_actions(spark):
    with scratch_scope(spark):
        (path,) = run_concurrently(spark, lambda: new_scratch_path(spark, "interim"))
        Folder(spark.sparkContext, path).create()
    assert not Folder(spark.sparkContext, path).exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=cluster_context, conf={}), "job")


def test_setting_is_restored_after_exception(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(KeyError), setting(spark, conf_key, 3):
        raise KeyError(spark.conf.get(conf_key))
    assert spark.conf.get(conf_key) == original_value


def test_run_concurrently_returns_results_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 // 0)
