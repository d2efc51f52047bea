"""Storage for intermediate results, mostly in a shared directory that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard import filesystem
from modelyard.session import setting

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Save = Callable[[DataFrame], DataFrame]


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory, which Python removes on exit."""
    return tempfile.TemporaryDirectory(prefix="modelyard-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(_local_folder().name).as_uri()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    if output_dir:
        return output_dir
    folder = f"{shared_folder(spark)}/modelyard-output-{uuid.uuid4().hex}"
    logger.info("no output folder was given, so results go to %s", folder)
    return folder


@cache
def _scratch_folder(spark: SparkSession) -> str:
    return filesystem.create_temp_dir(spark, shared_folder(spark), "modelyard-scratch-")


def _materialize(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so Spark can drop upstream shuffle files."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and gives the planner size statistics.
    It is kept until the application ends.
    """
    return _materialize(
        rows, f"{_scratch_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with filesystem.temporary_folder(
        spark, shared_folder(spark), "modelyard-staged-"
    ) as folder:
        yield lambda rows: _materialize(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit, as long-running streams require."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(
        spark, shared_folder(spark), "modelyard-staged-"
    ) as folder:
        yield _materialize(rows, f"{folder}/rows", partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Create a DataFrame from a small number of Python records. Missing fields become null.

    Converting through Arrow embeds the rows in the query plan, so no Python task is needed to
    read them and the planner knows the row count.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
