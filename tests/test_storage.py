"""Tests for the shared workspace directory and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keelgap.storage import versioned, workspace
from keelgap.storage.files import Folder
from keelgap.storage.versioned import NO_PARTITION, VersionedTable
from tests.comparing import assert_rows_equal
from tests.stopping import stopped_at_write


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    versioned_table = VersionedTable(spark, tmp_path, expr("key div 10"))
    versioned_table.append(rows(spark, (1, 1), (11, 1), (-21, 1), (None, 1)))
    return versioned_table


def rows(spark, *values):
    return workspace.create_local_table(spark, list(values), "key long, n long")


def test_merge_rewrites_only_affected_partitions(spark, table):
    previous_version = table.version()
    total = F.sum("n").alias("n")
    table.merge(
        rows(spark, (11, 2), (12, 5)),
        lambda combined_df: combined_df.groupBy("key").agg(total),
    )
    assert_rows_equal(table.read(), [(1, 1), (11, 3), (12, 5), (-21, 1), (None, 1)])
    assert table.version().changed_since(previous_version.number) == {1}
    assert table.version().folders[0] == previous_version.folders[0]


def test_sync_inserts_updates_and_deletes(spark, table):
    snapshot_df = table.read()
    table.sync(rows(spark, (1, 1), (11, 2), (31, 1)))
    assert_rows_equal(table.read(), [(1, 1), (11, 2), (31, 1)])
    assert table.version().changed_since(1) == {1, 3, -2, NO_PARTITION}
    assert snapshot_df.count() == 4


def test_partition_is_compacted_after_many_appends(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PIECES", 3)
    for key in (2, 3):
        table.append(rows(spark, (key, 1)), mark=key)
    assert (len(table.version().folders[0]), table.version().notes) == (1, {"mark": 3})
    assert_rows_equal(table.read([0]), [(1, 1), (2, 1), (3, 1)])


def test_scoped_sync_preserves_out_of_scope_keys(spark, table):
    scope_df = rows(spark, (1, 0), (11, 0), (12, 0)).select("key")
    table.append(rows(spark, (13, 1)))
    table.sync(rows(spark, (11, 2), (12, 1)), scope_df)
    assert_rows_equal(table.read(), [(11, 2), (12, 1), (13, 1), (-21, 1), (None, 1)])
    assert_rows_equal(table.changes_since(2), [(1, 1), (11, 1), (11, 2), (12, 1)])


def test_retention_bounds_disk_usage_and_preserves_files_from_other_runs(spark, table):
    def list_data_files() -> set[Path]:
        return set(Path(table.path).rglob("*.parquet"))

    previous_run_files = list_data_files()
    file_counts = []
    reopened = VersionedTable(spark, table.path, expr("key div 10"))
    reopened.replace(rows(spark, (1, 0), (11, 0)), [0, 1])
    for n in range(1, versioned.RETAINED_VERSIONS + 3):
        reopened.replace(rows(spark, (1, n)), [0])
        file_counts.append(len(list_data_files()))
    assert (
        file_counts[-1] == file_counts[-3] and previous_run_files <= list_data_files()
    )
    oldest_version = reopened.version().number - versioned.RETAINED_VERSIONS + 1
    assert_rows_equal(
        reopened.read([0, 1], reopened.version(oldest_version)), [(1, 3), (11, 0)]
    )
    assert reopened.changes_since(oldest_version - 1) is None


def test_append_rejects_mismatched_partitioning(spark, table):
    with pytest.raises(ValueError, match="split otherwise"):
        VersionedTable(spark, table.path, expr("key div 5")).append(rows(spark, (7, 1)))


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = workspace.IterationCheckpoint("counting")
    latest_df = checkpoint.store(spark.range(3))
    for _ in range(2):
        latest_df = checkpoint.store(latest_df.selectExpr("id + 1 AS id"))
    assert_rows_equal(latest_df, [(2,), (3,), (4,)])
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("counting-*"))) == 1
    )


def test_interrupted_write_leaves_rows_and_metadata_unchanged(spark, table):
    with stopped_at_write(1):
        table.replace(rows(spark, (5, 5)), mark=1)
    assert (table.read().count(), table.version().notes) == (4, {})
    table.replace(rows(spark), mark=1)
    assert (table.read().count(), table.version().notes) == (0, {"mark": 1})


def test_resolves_latest_of_many_versions(table):
    versions_dir = Path(table.path, "versions")
    first_manifest = (versions_dir / "000000001.json").read_text()
    for number in range(2, 40):
        manifest = first_manifest.replace('"number": 1', f'"number": {number}')
        (versions_dir / f"{number:09d}.json").write_text(manifest)
        assert table.version().number == number


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path).read()


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("a", "første")
    with pytest.raises(FileExistsError):
        folder.publish_text("a", "second")
    assert folder.read_text("a") == "første"


def test_scratch_cleans_up_only_its_own_results(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    outside_df = workspace.materialise(spark.range(3), "outside")
    paths_before = set(root.iterdir())
    with workspace.scratch(spark):
        workspace.materialise(spark.range(2), "inside")
        assert len(set(root.iterdir()) - paths_before) == 1
    assert set(root.iterdir()) == paths_before
    assert outside_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))
