from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import java_method, lit, raise_error, upper

from assayer.sources.scratch import (
    run_concurrently,
    literal_table,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from assayer.sources.workspace import Append, Replace, Upsert, Workspace
from tests.support import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, rows, "key string, value int")


def test_changes_accumulate_and_are_visible_to_new_workspaces(spark, store, pairs):
    workspace = Workspace(spark, None, store)
    workspace.publish(notes=Append(pairs(("a", 1), (None, 2)), ["key"]))
    workspace.publish(notes=Append(pairs(("a", 9), (None, 9), ("b", 3)), ["key"]))
    workspace.publish({"progress": 3}, notes=Upsert(pairs(("b", 4), ("c", 5)), ["key"]))
    new_workspace = Workspace(spark, None, store)
    assert collect_sorted_rows(new_workspace.table("notes")) == [
        (None, 2),
        ("a", 1),
        ("b", 4),
        ("c", 5),
    ]
    assert new_workspace.mark("progress") == 3


def test_upserts_do_not_rewrite_table_until_compaction_threshold(spark, store, pairs):
    workspace = Workspace(spark, None, store)
    base_rows = [(f"key {i**3}", i) for i in range(20_000)]
    workspace.publish(notes=Replace(pairs(*base_rows)))
    base_paths = workspace.paths("notes")
    for rows in ([("key 0", -1)], [("key 0", -2), ("new", 1)], base_rows[1:]):
        workspace.publish(notes=Upsert(pairs(*rows), ["key"]))
        assert workspace.paths("notes") == base_paths
    workspace.publish(notes=Append(pairs(("added", 3), ("new", 9)), ["key"]))
    workspace.publish(notes=Upsert(pairs(("added", 4)), ["key"]))
    assert len(workspace.paths("notes")) == 1 and workspace.paths("notes") != base_paths
    assert collect_sorted_rows(workspace.table("notes")) == sorted(
        [("added", 4), ("key 0", -2), *base_rows[1:], ("new", 1)]
    )


def test_appended_directories_are_compacted_above_limit(
    spark, store, pairs, monkeypatch
):
    monkeypatch.setattr("assayer.sources.workspace.MOST_FOLDERS", 3)
    workspace = Workspace(spark, None, store)
    for i in range(8):
        workspace.publish(notes=Append(pairs(("n", i))))
        assert len(workspace.paths("notes")) <= 3
    assert collect_sorted_rows(workspace.table("notes"), "value") == list(zip(range(8)))


def test_scratch_scope_cleans_up_only_its_own_tables(spark, small_dir):
    outer_df = materialize(spark.range(3))
    source_df = Workspace(spark, small_dir).table("model_runs")
    with scratch_scope():
        inner_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(source_df)
        )
        paths = [
            Path(path.removeprefix("file://"))
            for df in inner_dfs
            for path in df.inputFiles()
        ]
        assert all(map(Path.exists, paths))
    assert (
        not any(map(Path.exists, paths))
        and outer_df.count() == 3
        and not source_df.isEmpty()
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store, pairs):
    Workspace(spark, None, store).publish(notes=Replace(pairs(("old", 1))))
    snapshot_df = Workspace(spark, None, store).table("notes")
    Workspace(spark, None, store).publish(notes=Replace(pairs(("new", 2))))
    assert collect_sorted_rows(snapshot_df) == [("old", 1)]
    assert collect_sorted_rows(Workspace(spark, None, store).table("notes")) == [
        ("new", 2)
    ]


def test_failed_publish_commits_no_changes(spark, store, pairs):
    workspace = Workspace(spark, None, store)
    workspace.publish(notes=Replace(pairs(("old", 1))))
    failing_df = spark.range(1).select(
        raise_error("stopped midway").cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="stopped midway"):
        workspace.publish(
            {"done": True}, notes=Replace(pairs(("new", 2))), other=Replace(failing_df)
        )
    new_workspace = Workspace(spark, None, store)
    assert collect_sorted_rows(new_workspace.table("notes")) == [("old", 1)]
    assert not new_workspace.has("other") and new_workspace.mark("done") is None


def test_stale_writer_fails_on_commit_conflict(spark, store, pairs):
    stale_writer = Workspace(spark, None, store)
    first_writer = Workspace(spark, None, store)
    first_writer.publish(notes=Replace(pairs(("quick", 1))))
    with pytest.raises(FileExistsError):
        stale_writer.publish(notes=Replace(pairs(("slow", 2))))
    assert collect_sorted_rows(Workspace(spark, None, store).table("notes")) == [
        ("quick", 1)
    ]


def test_append_does_not_modify_source_export(spark, small_dir, store):
    workspace = Workspace(spark, small_dir, store)
    exported_df = workspace.table("model_versions")
    workspace.publish(
        model_versions=Append(exported_df.withColumn("model_name", upper("model_name")))
    )
    assert (
        workspace.table("model_versions").count()
        == 2 * Workspace(spark, small_dir).table("model_versions").count()
    )


def test_append_rejects_mismatched_columns(spark, store, pairs):
    workspace = Workspace(spark, None, store)
    workspace.publish(notes=Append(pairs(("a", 1))))
    with pytest.raises(ValueError, match="has the columns"):
        workspace.publish(notes=Append(pairs(("a", 1)).drop("value")))


def test_materialize_avoids_recomputation_and_writes_to_scratch_root(spark):
    uuids_df = materialize(
        spark.range(5).select(
            java_method(lit("java.util.UUID"), lit("randomUUID")).alias("id")
        )
    )
    assert collect_sorted_rows(uuids_df) == collect_sorted_rows(uuids_df)
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in uuids_df.inputFiles()
    )


def _make_fake_session(conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_on_cluster_requires_shared_checkpoint_dir():
    assert (
        get_scratch_root(_make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(_make_fake_session({}))
