"""Test that table writes are atomic and scratch tables use the cluster's configured directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, raise_error

from fieldlore import scratch
from fieldlore.operators.patches import DELETED_COLUMN
from fieldlore.sources import store as storage
from fieldlore.sources import tasks
from tests.support.compare import collect_tuples


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "key STRING, text STRING")


def test_reads_use_snapshot_isolation(store, table):
    store.replace("t", table(("a", "old")))
    snapshot_df = store.read("t")
    store.replace("t", snapshot_df.withColumn("text", lit("new")))
    assert (collect_tuples(snapshot_df), collect_tuples(store.read("t"))) == (
        [("a", "old")],
        [("a", "new")],
    )
    load_records = collect_tuples(
        store.load_log(), "target_id", "source_count", "written_count"
    )
    assert load_records == [("t", 1, 1)] * 2


def test_failed_or_rejected_write_is_not_committed(store, table):
    store.replace("t", table(("a", "old")))
    with pytest.raises(PySparkException, match="planned"):
        store.replace(
            "t", table(("a", "new")).withColumn("key", raise_error("planned"))
        )
    with pytest.raises(storage.EmptyTableError):
        store.replace("t", table(), allow_empty=False)
    assert (store.version("t"), collect_tuples(store.read("t"))) == (1, [("a", "old")])


def test_write_conflict_fails_the_later_commit(store, table):
    with pytest.raises(FileExistsError), store.new_version("t"):
        store.replace("t", table(("a", "faster")))
    assert collect_tuples(store.read("t")) == [("a", "faster")]


def test_finds_latest_version_after_old_versions_expire(store, table):
    for text in ("first", "second", "third"):
        store.replace("t", table(("a", text)))
    records_dir = Path(store.root, "load_records/t")
    (records_dir / "000001.json").unlink()
    assert (store.version("t"), collect_tuples(store.read("t"))) == (
        3,
        [("a", "third")],
    )
    for version in (999_999, 1_000_000):
        (records_dir / f"{version}.json").touch()
        assert store.version("t") == version


def test_key_lookup_prunes_buckets(spark, store, table):
    initial_df = spark.range(500).selectExpr("string(id) AS key", "'old' AS text")
    store.rewrite("t", initial_df, ["key"], buckets=16)
    store.merge("t", table(("7", "new"), ("8", "new")), ["key"], "batch 1")
    keys_df = table(("7", None), ("400", None))
    pruned_df = store.read_around("t", keys_df)
    assert collect_tuples(pruned_df.join(keys_df, "key", "left_semi")) == [
        ("400", "old"),
        ("7", "new"),
    ]
    assert len([file for file in pruned_df.inputFiles() if "/000001-" in file]) <= 2
    assert collect_tuples(store.read_around("t", table())) == []


def test_replayed_write_is_skipped(store, table):
    for text in ("first", "replayed"):
        store.replace("t", table(("a", text)), write_id="batch 1")
    assert collect_tuples(store.read("t")) == [("a", "first")]


def test_changes_are_merged_on_read_and_compacted_later(store, table, monkeypatch):
    monkeypatch.setattr(storage, "CHANGES_PER_REWRITE", 2)
    batches = [
        (table(("a", "1"), ("a", "1"), ("b", "1"), ("c", "1")), 0),
        (table(("a", "2"), ("b", None)), 1),
        (table(("a", "3"), ("d", "3")), 2),
        (table(("c", None)), 0),
    ]
    expected = []
    for batch_id, (batch_df, expected_delta_count) in enumerate(batches):
        store.merge(
            "t",
            batch_df.withColumn(DELETED_COLUMN, isnull("text")),
            ["key"],
            f"batch {batch_id}",
        )
        changes_by_key = dict(collect_tuples(batch_df))
        unchanged_rows = [row for row in expected if row[0] not in changes_by_key]
        expected = sorted(
            unchanged_rows + [row for row in collect_tuples(batch_df) if row[1]]
        )
        assert collect_tuples(store.read("t")) == expected
        assert len(store.load("t").earlier_folders) == expected_delta_count


def test_null_patch_values_preserve_existing_values(store, table):
    store.replace("t", table(("a", "old"), ("b", "old")), row_key="key", buckets=2)
    store.patch("t", table(("a", "new"), ("c", "new")), "key", "batch 1")
    store.patch("t", table(("a", None), ("b", "")), "key", "batch 2")
    assert collect_tuples(store.read("t")) == [("a", "new"), ("b", ""), ("c", "new")]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, table):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = scratch.materialize(table(("a", "kept")))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        snapshot = scratch.write_snapshot(
            table(("a", "x"), ("b", "y")), last=F.max("key")
        )
        assert (snapshot.count, snapshot.metrics) == (2, {"last": "b"})
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths and collect_tuples(
        existing_df
    ) == [("a", "kept")]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cluster_tasks_reject_executor_local_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tasks, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="this machine's disk"):
        tasks.resolve_task_folder(spark, str(tmp_path))
    for shared_path in (scratch.new_scratch_path(spark), f"file:{tmp_path}"):
        assert tasks.resolve_task_folder(spark, shared_path).startswith("file:")
