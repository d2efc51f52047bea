"""Helpers for reading a table as a file stream and processing it in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.session import setting
from modelyard.sources.tables import has_table, table_path
from modelyard.workspace import staged

# Cap the micro-batch size so that little work is lost if the stream stops during a backlog.
MAX_BATCH_BYTES = 256 << 30

# Spark ignores files that are this much older than the newest one. Moved or restored files keep
# their original modification time, so the limit must be high enough never to exclude a file.
_MAX_FILE_AGE = "36500d"

# Use RocksDB because the default state store would keep all historical state on the JVM heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def read_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table as a stream. Raise ``FileNotFoundError`` if it does not exist."""
    if not has_table(spark, folder, name):
        raise FileNotFoundError(table_path(folder, name))
    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=_MAX_FILE_AGE
    )
    # The file source accepts a single-file table only if the path is a glob pattern.
    return reader.schema(schema).parquet(table_path(folder, f"{{{name}}}"))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` with no watermark. Rows that share a key are assumed identical."""
    return stream.dropDuplicates([key])


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    name: str,
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID until the stream ends or fails.

    Each batch is staged, so ``process_batch`` can read it repeatedly without recomputation. The
    checkpoint is stored in ``folder`` with the job's tables, as their batch IDs must stay in sync.
    """

    def process_staged(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. Processing after
        # staging is stateless and relies on AQE to size its tasks and split skewed joins.
        with staged(batch_df) as df, setting(
            df.sparkSession, _ADAPTIVE_SETTING, aqe_enabled
        ):
            process_batch(df, batch_id)

    spark = stream.sparkSession
    aqe_enabled = spark.conf.get(_ADAPTIVE_SETTING)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_staged).trigger(**trigger)
    with setting(spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
        query = writer.option(
            "checkpointLocation", f"{folder}/checkpoints/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
