"""Named Parquet tables, stored at ``folder/name.parquet``.

A table is replaced by writing to a staging directory and renaming it into place, so a failed or
interrupted job leaves the old table intact. Previous versions are kept under ``_versions``.
Assumes a single writer and a filesystem with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard import filesystem
from modelyard.workspace import create_local_df

# Spark readers skip directories whose names start with an underscore.
_VERSIONS = "_versions"
_COMPANIONS = "_companions"


def table_path(folder: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def _backup_path(folder: str, name: str) -> str:
    """Return the path that holds the old table during a swap, or after an interrupted one."""
    return f"{folder}/{_VERSIONS}/{name}/outgoing"


def _resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    path = table_path(folder, name)
    backup_path = _backup_path(folder, name)
    use_backup = not filesystem.exists(spark, path) and filesystem.exists(
        spark, backup_path
    )
    return backup_path if use_backup else path


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists."""
    return filesystem.exists(spark, _resolve_table_path(spark, folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, raising an error if it does not exist."""
    return spark.read.parquet(_resolve_table_path(spark, folder, name))


def read_or_empty(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table with the given ``schema``, or return an empty DataFrame if it does not exist."""
    if not has_table(spark, folder, name):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(_resolve_table_path(spark, folder, name))


def read_companion(
    spark: SparkSession, folder: str, name: str, companion: str
) -> DataFrame | None:
    """Read a companion (sidecar) table of ``name``, or return ``None`` if it does not exist."""
    root = f"{_resolve_table_path(spark, folder, name)}/{_COMPANIONS}"
    return (
        read_table(spark, root, companion)
        if has_table(spark, root, companion)
        else None
    )


def _swap_in(spark: SparkSession, staging_path: str, folder: str, name: str) -> None:
    path = table_path(folder, name)
    backup_path = _backup_path(folder, name)

    def archive_backup() -> None:
        if filesystem.exists(spark, backup_path):
            archive_path = f"{folder}/{_VERSIONS}/{name}/replaced-{uuid.uuid4().hex}"
            filesystem.rename(spark, backup_path, archive_path)

    if filesystem.exists(spark, path):
        archive_backup()
        filesystem.rename(spark, path, backup_path)
    filesystem.rename(spark, staging_path, path)
    archive_backup()


def replace_table(
    df: DataFrame,
    folder: str,
    name: str,
    companions: Mapping[str, DataFrame] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table's data and schema, and return the new table.

    ``companions`` are sidecar tables tied to this version of the data, such as category encodings.
    They are stored inside the table's directory, so they are replaced atomically with it.
    """
    spark = df.sparkSession
    with filesystem.temporary_folder(
        spark, f"{folder}/{_VERSIONS}/{name}", "new-"
    ) as temp_dir:
        staging_path = f"{temp_dir}/table"
        df.write.parquet(staging_path, partitionBy=list(partition_by))
        for companion, companion_df in (companions or {}).items():
            companion_df.write.parquet(
                table_path(f"{staging_path}/{_COMPANIONS}", companion)
            )
        _swap_in(spark, staging_path, folder, name)
    return spark.read.schema(df.schema).parquet(table_path(folder, name))


def list_replaced_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of archived table versions in ``folder``, which may be a glob pattern."""
    return filesystem.glob_paths(spark, f"{folder}/{_VERSIONS}/*/replaced-*")


def append_to_table(df: DataFrame, folder: str, name: str) -> None:
    """Append ``df`` to a table, creating the table if it does not exist."""
    df.write.mode("append").parquet(table_path(folder, name))
