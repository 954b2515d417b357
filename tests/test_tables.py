"""Tests that table writes are atomic and scratch tables use the configured checkpoint directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, nullif

from tillwatch.errors import MissingSourceError
from tillwatch.scratch import CHECKPOINT_DIR, materialize, temporary_steps
from tillwatch.session import concurrently
from tillwatch.sources.catalog import find_table, read_table
from tillwatch.sources.partitioned import PartitionedTable
from tillwatch.sources.tables import AppendTable, SnapshotTable


def _collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def _make_failing_df(spark):
    return spark.range(0, 10, 1, 2).filter(assert_true(col("id") < 7).isNull())


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    first_version_df = table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(_make_failing_df(spark))
    assert _collect_ids(table.read()) == [0, 1]

    assert _collect_ids(table.replace(spark.range(5, 7))) == [5, 6]
    assert _collect_ids(first_version_df) == [0, 1]


def test_table_is_not_found_after_failed_initial_write(spark, tmp_path):
    with pytest.raises(PySparkException):
        SnapshotTable(spark, tmp_path / "features").replace(_make_failing_df(spark))
    assert find_table(spark, tmp_path, "features") is None


def test_versions_are_sorted_numerically(spark, tmp_path):
    for version in (2, 9, 10):
        (tmp_path / f"version={version}").mkdir()
    assert SnapshotTable(spark, tmp_path).version() == 10


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    table.append(spark.range(2), batch_id=0)
    with pytest.raises(PySparkException):
        table.append(_make_failing_df(spark), batch_id=1)
    for _ in range(2):
        table.append(spark.range(2, 4), batch_id=1)
    assert _collect_ids(spark.read.parquet(str(tmp_path))) == [0, 1, 2, 3]


def test_add_counts_is_idempotent_per_batch(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    for batch_id, size in [(0, 1), (1, 2), (1, 2)]:
        table.add_counts(
            spark.range(size).withColumn("n", col("id") + 10), ["id"], batch_id
        )
    assert sorted(table.read().collect()) == [(0, 20), (1, 11)]


def test_partitioned_append_compacts_and_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1, *range(2, 7)):
        table = PartitionedTable(spark, tmp_path, nullif(-(col("id") % 2), lit(0)))
        table.append(spark.range(2 * batch_id, 2 * batch_id + 2), batch_id)
    assert _collect_ids(table.read()) == list(range(14)) and _collect_ids(
        table.read([-1, 5])
    ) == list(range(1, 14, 2))
    assert len(table.locations()) == 2 * (7).bit_count()


def test_failed_partition_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, col("id") % 2)
    table.replace(spark.range(4))
    with pytest.raises(PySparkException):
        table.replace(_make_failing_df(spark), [0, 1])
    assert _collect_ids(PartitionedTable(spark, tmp_path).read()) == [0, 1, 2, 3]

    table.replace(spark.range(0), [1])
    assert (
        _collect_ids(table.read()),
        _collect_ids(table.read([1])),
        table.parts_changed_since(0),
    ) == ([0, 2], [], [1])


def test_missing_source_error_includes_table_and_path(spark, tmp_path):
    with pytest.raises(
        MissingSourceError, match=f"till_transactions is missing: {tmp_path}"
    ):
        read_table(spark, tmp_path, "till_transactions")


def test_temporary_steps_removes_only_checkpoints_created_in_scope(spark):
    def create_checkpoint() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path).parent

    retained_dir = create_checkpoint()
    with temporary_steps(spark):
        temp_dirs = [create_checkpoint(), *concurrently(spark, create_checkpoint)]
    root_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert (
        retained_dir.is_relative_to(urlparse(root_dir).path) and retained_dir.exists()
    )
    assert not any(temp_dir.exists() for temp_dir in temp_dirs)
