"""Test atomic publishing to the store, and scratch directory management."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from canteiro import scratch
from canteiro.operators.merge import Delta
from canteiro.sources import store as store_module
from canteiro.sources.store import (
    ConcurrentPublish,
    ExistingParquet,
    MissingTable,
    Store,
)
from tests.support import assert_rows


def list_store_files(store):
    return {
        path
        for path in Path(store.root.removeprefix("file:")).rglob("*")
        if path.is_file()
    }


def test_failed_publish_rolls_back_without_orphan_files(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(2)})
    files_before = list_store_files(store)
    with pytest.raises(PySparkException):
        store.publish(
            {
                "a": spark.range(5),
                "b": spark.range(5).filter(raise_error("no space").isNull()),
            }
        )
    assert list_store_files(store) == files_before
    assert [store.read(name).count() for name in "ab"] == [1, 2]


def test_replace_table_does_not_affect_other_tables_or_open_snapshots(spark, store):
    first_snapshot = store.publish({"a": spark.range(1), "b": spark.range(2)})
    store.replace_table("a", spark.range(7))
    latest_snapshot = Store(spark, store.root).snapshot()
    assert [
        (latest_snapshot.read(name).count(), latest_snapshot.published_in(name))
        for name in "ab"
    ] == [(7, 2), (2, 1)]
    assert first_snapshot.read("a").count() == 1


def test_rejects_publish_from_stale_snapshot(spark, store):
    stale_snapshot = store.publish({"a": spark.range(1)})
    store.replace_table("a", spark.range(2))
    files_before = list_store_files(store)
    with pytest.raises(ConcurrentPublish):
        store.publish({"a": spark.range(3)}, stale_snapshot)
    assert list_store_files(store) == files_before


def test_ensure_tables_creates_missing_and_preserves_existing(spark, store):
    store.replace_table("a", spark.range(2))
    schema = StructType.fromDDL("id bigint, day date")
    snapshot = store.ensure_tables({"a": schema, "b": schema})
    assert_rows(snapshot.read("a"), [(0,), (1,)])
    assert snapshot.read("b").isEmpty() and snapshot.read("b").schema == schema
    assert store.ensure_tables({"a": schema, "b": schema}).version == snapshot.version


def test_external_parquet_files_are_never_modified(spark, store, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "given").iterdir()
    }
    store.publish(
        {"a": ExistingParquet(str(tmp_path / "given"), spark.range(0).schema)}
    )
    store.publish({"a": Delta(spark.range(5, 6), ["id"], drops=spark.range(1))})
    assert_rows(store.compact("a").read("a"), [(1,), (2,), (5,)])
    assert {
        path: path.read_bytes() for path in (tmp_path / "given").iterdir()
    } == original_contents
    assert len(store.unused_folders()) == 1


def test_rejects_deltas_with_mismatched_schema_or_merge_keys(spark, store):
    df = spark.range(2).withColumn("other", lit(1))
    store.replace_table("a", df)
    store.publish({"a": Delta(df, ["id"])})
    with pytest.raises(ValueError, match="no columns"):
        store.publish({"a": Delta(df.withColumn("other", lit("text")))})
    with pytest.raises(ValueError, match="merged by"):
        store.publish({"a": Delta(df, ["other"])})
    with pytest.raises(MissingTable):
        store.read("missing")


def test_merging_many_deltas_preserves_rows_and_bounds_part_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 6)
    rng, expected = random.Random(5), []
    for step in range(16):
        start = rng.randrange(12)
        dropped_id = rng.randrange(12)
        delta_kind = step % 3
        df = spark.range(start, start + 2, 1, 1).withColumn("step", lit(step))
        delta = [
            Delta(df),
            Delta(df, ["id"]),
            Delta(df, ["id"], spark.range(dropped_id, dropped_id + 1)),
        ][delta_kind]
        removed_ids = [(), (start, start + 1), (dropped_id,)][delta_kind]
        expected = [row for row in expected if row[0] not in removed_ids] + [
            (start, step),
            (start + 1, step),
        ]
        snapshot = store.merge({"a": delta})
    assert_rows(snapshot.read("a"), expected)
    assert 1 < len(snapshot.part_versions("a")) <= 6


def test_discard_unused_deletes_only_folders_written_by_same_instance(spark, store):
    Store(spark, store.root).replace_table("a", spark.range(1))
    for size in (2, 3):
        store.replace_table("a", spark.range(size))
    store.discard_unused()
    assert [folder.rpartition("/")[2][:2] for folder in store.unused_folders()] == [
        "v1"
    ]
    assert store.read("a").count() == 3


def test_store_root_may_contain_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "my store [2025] {a} 100%"))
    store.replace_table("a", spark.range(3))
    assert Store(spark, store.root).read("a").count() == 3


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(outer_df, "passing").inputFiles()
    assert not any(Path(path.removeprefix("file://")).exists() for path in scoped_files)
    assert outer_df.count() == 3
    assert (
        scratch.get_scratch_root(spark).removeprefix("file:")
        in outer_df.inputFiles()[0]
    )


def session_without_shared_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_local_mode_creates_and_reuses_temporary_scratch_root():
    session = session_without_shared_folder("local[4]")
    root = scratch.get_scratch_root(session)
    assert Path(root).is_dir() and scratch.get_scratch_root(session) == root


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session_without_shared_folder(master))
