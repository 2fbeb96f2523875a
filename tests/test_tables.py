"""Tests for atomic commits, merges and partition overwrites."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from platelens.errors import CommitConflict
from platelens.sinks.tables import (
    DELETED_COLUMN,
    AppendTable,
    KeyedTable,
    PartitionedTable,
)
from platelens.sinks.versions import VersionedFolder
from tests.support import collect_tuples


def rows(spark, keys, value):
    return spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
        "value", F.lit(value)
    )


def test_versioned_folder_loads_latest_commit(spark, tmp_path):
    for version in range(1, 20):
        VersionedFolder(spark, tmp_path).commit(number=version)
        assert VersionedFolder(spark, tmp_path).record == {"number": version}


def test_concurrent_writer_raises_commit_conflict(spark, tmp_path):
    first_writer = VersionedFolder(spark, tmp_path)
    second_writer = VersionedFolder(spark, tmp_path)
    first_writer.commit(current="first")
    with pytest.raises(CommitConflict):
        second_writer.commit(current="second")
    assert VersionedFolder(spark, tmp_path).current_path().endswith("first")


def test_merge_upserts_and_deletes_across_compaction(spark, tmp_path):
    expected = {}
    for step in range(6):
        keys = range(step, step + 4)
        changes_df = rows(spark, keys, step).withColumn(
            DELETED_COLUMN, F.col("id") == 2 * step
        )
        KeyedTable(spark, tmp_path, ["id"], max_change_sets=2).merge(changes_df)
        expected.update(dict.fromkeys(keys, step))
        if 2 * step in keys:
            del expected[2 * step]
        table = KeyedTable(spark, tmp_path, ["id"])
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
        assert len(table.folder.record["changes"]) <= 2


def test_unused_paths_lists_only_unreferenced_data_dirs(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], max_change_sets=1)
    for step in range(4):
        table.merge(rows(spark, range(step + 1), step))
    (tmp_path / "notes").mkdir()
    referenced_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    unreferenced_dirs = (
        {path.name for path in tmp_path.iterdir()}
        - referenced_dirs
        - {"_commits", "notes"}
    )
    assert (
        {Path(path).name for path in table.folder.unused_paths()}
        == unreferenced_dirs
        != set()
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.replace(rows(spark, range(2), 0))
    failing_expr = F.when(F.col("id") < 7, 1).otherwise(F.raise_error("lost"))
    with pytest.raises(PySparkException):
        table.merge(spark.range(8, numPartitions=4).withColumn("value", failing_expr))
    assert sorted(collect_tuples(KeyedTable(spark, tmp_path, ["id"]).read())) == [
        (0, 0),
        (1, 0),
    ]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in ("a/0", "a/0", "a/1", "b/1"):
        AppendTable(spark, tmp_path).append(rows(spark, range(1), batch_id), batch_id)
    appended = collect_tuples(AppendTable(spark, tmp_path).read(), "value")
    assert sorted(appended) == [("a/0",), ("a/1",), ("b/1",)]


def test_replaces_only_specified_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "id")
    table.replace_partitions(rows(spark, range(3), "old"), range(3))
    table.replace_partitions(rows(spark, range(1, 2), "new"), [1, 2])
    assert sorted(collect_tuples(table.read())) == [(0, "old"), (1, "new")]


def test_merge_reads_and_compacts_only_affected_partition(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, ["id"], max_change_sets=1, period=F.floor(F.col("id") / 10)
    )
    table.replace(rows(spark, range(30), 0))
    unaffected_files = set(tmp_path.glob("*/period=[02]/*.parquet"))
    for step in range(1, 5):
        table.merge(rows(spark, range(14, 16), step))
        files = table.read(periods_of=rows(spark, range(14, 16), step)).inputFiles()
        assert len(files) <= 2 and all("/period=1/" in file for file in files)
    assert set(tmp_path.glob("*/period=[02]/*.parquet")) == unaffected_files
    table.merge(rows(spark, range(30, 31), 0))
    assert sorted(collect_tuples(table.read())) == [
        (key, 4 * (key in (14, 15))) for key in range(31)
    ]


def test_repeated_appends_are_compacted(spark, tmp_path):
    table = AppendTable(spark, tmp_path, fan_in=3)
    for step in range(10):
        table.append(rows(spark, range(step, step + 1), step))
    assert sorted(table.folder.record["parts"].values()) == [1, 9]
    assert sorted(collect_tuples(table.read())) == [(step, step) for step in range(10)]
