"""Find obsolete data in an output directory. Deletion is left to the operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard import filesystem
from modelyard.sources.tables import list_replaced_folders
from modelyard.streaming.sinks import list_obsolete_folders
from modelyard.tracking.store import registry_table
from modelyard.workspace import create_local_df

__all__ = ["superseded_folders"]


def superseded_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the superseded tables, snapshots and streaming batches that no job will read again.

    Age is not a safe criterion: an old batch that others were compacted into is still live data.
    """
    batch_dirs = filesystem.glob_paths(spark, f"{output_dir}/{{*,*/*}}/batch-*")
    table_dirs = sorted({folder.rpartition("/")[0] for folder in batch_dirs})
    folders = [
        folder
        for table_dir in table_dirs
        for folder in list_obsolete_folders(spark, table_dir)
    ]
    folders += registry_table(spark, output_dir).superseded()
    for glob_suffix in ("", "/*", "/*/*", "/*/*/*"):
        folders += list_replaced_folders(spark, output_dir + glob_suffix)
    return create_local_df(
        spark, ({"folder": folder} for folder in folders), "folder string"
    )
