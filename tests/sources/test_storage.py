"""Tests for table storage, snapshots and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from modelyard import filesystem
from modelyard.sources.snapshots import SnapshotTable
from modelyard.sources.tables import read_companion, read_table, replace_table
from modelyard.upkeep import superseded_folders
from modelyard.workspace import materialize, shared_folder, staged
from tests.support import assert_rows, stopping_at, table


def test_replace_table_overwrites_schema(spark, output_dir):
    replace_table(spark.range(3), output_dir, "things")
    replace_table(table(spark, [("x",)], "word string"), output_dir, "things")
    assert_rows(read_table(spark, output_dir, "things"), [("x",)])


def replace_with_companion(spark, folder, df, code):
    return replace_table(df, folder, "things", {"codes": spark.range(code, code + 1)})


def assert_table_contents(spark, folder, expected_rows, expected_code):
    assert_rows(read_table(spark, folder, "things"), expected_rows)
    assert_rows(read_companion(spark, folder, "things", "codes"), [(expected_code,)])


def test_failed_write_preserves_existing_table_and_companion(spark, output_dir):
    replace_with_companion(spark, output_dir, spark.range(4), 1)
    failing_col = (
        F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise(9).alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        replace_with_companion(spark, output_dir, spark.range(8).select(failing_col), 2)
    assert_table_contents(spark, output_dir, spark.range(4), 1)


@pytest.mark.parametrize(("rename", "survivor"), [(1, 1), (2, 1), (3, 2)])
def test_crash_during_swap_leaves_consistent_table(spark, output_dir, rename, survivor):
    replace_with_companion(spark, output_dir, spark.range(1), 1)
    with stopping_at(filesystem, "rename", rename):
        replace_with_companion(spark, output_dir, spark.range(2), 2)
    assert_table_contents(spark, output_dir, spark.range(survivor), survivor)

    replace_with_companion(
        spark, output_dir, read_table(spark, output_dir, "things").filter("id = 0"), 3
    )
    assert_table_contents(spark, output_dir, [(0,)], 3)
    assert superseded_folders(spark, output_dir).count() == survivor


def test_failed_replace_preserves_previous_snapshot(spark, output_dir):
    snapshot_table = SnapshotTable(spark, output_dir)
    assert not snapshot_table.exists()
    snapshot_table.replace(spark.range(4))
    failing_col = (
        F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise(9).alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        snapshot_table.replace(snapshot_table.read().select(failing_col))
    assert_rows(snapshot_table.read(), spark.range(4))

    snapshot_table.replace(snapshot_table.read().filter("id > 1"))
    assert_rows(snapshot_table.read(), [(2,), (3,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert files and not any(filesystem.exists(spark, path) for path in files)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn"))


def test_read_bytes_rejects_oversized_file(spark, output_dir):
    path = f"{output_dir}/blob"
    filesystem.write_bytes(spark, path, b"\x00\xff" * 10)
    assert filesystem.read_bytes(spark, path) == b"\x00\xff" * 10
    with pytest.raises(ValueError, match="20 bytes"):
        filesystem.read_bytes(spark, path, max_bytes=19)
