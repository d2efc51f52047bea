"""Parquet sinks with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import filesystem
from modelyard.functions.dates import to_date_ntz
from modelyard.operators.columns import columns_except
from modelyard.operators.duplicates import keep_last
from modelyard.sources.tables import table_path
from modelyard.workspace import create_local_df

# Parquet skips whole pages using min/max statistics, so this sets how many rows a lookup reads.
PAGE_ROWS = 2_000

# Reduces rows to one per key. Must be associative, since partial results are merged again.
Merge = Callable[[DataFrame], DataFrame]

# Every 16th batch of a merged table compacts the previous 15, every 256th the previous 255, etc.
_FOLD_SPANS = (4096, 256, 16, 1)


def merge_latest(key: Sequence[str], order_by: Sequence[str]) -> Merge:
    """Return an upsert merge function that keeps the last row per ``key`` by ``order_by``."""
    return lambda df: keep_last(df, key, order_by)


def merge_sum(key: Sequence[str]) -> Merge:
    """Return a merge function for counters that sums all non-key columns per ``key``."""
    return lambda df: df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in columns_except(df, *key))
    )


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table partitioned by the ``day`` of ``time_column``, if set, then ``batch_id``."""

    spark: SparkSession
    folder: str
    name: str
    time_column: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, rebalancing it to minimize the number of files per day.

        A replayed batch overwrites the partitions written by the previous attempt.
        """
        partition_cols = (
            {"day": to_date_ntz(self.time_column)} if self.time_column else {}
        )
        (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols, "batch_id")
            .parquet(table_path(self.folder, self.name))
        )


def _folder(path: str, batch_id: int) -> str:
    return f"{path}/batch-{batch_id:010d}"


def _batch_span(batch_id: int) -> int:
    """Return the number of batches compacted into this batch's folder, including itself."""
    return next(span for span in _FOLD_SPANS if (batch_id + 1) % span == 0)


def _covering_batch_ids(start: int, end: int) -> Iterator[int]:
    """Yield the IDs of the batches whose folders together cover the range ``[start, end)``."""
    while end > start:
        yield end - 1
        end -= _batch_span(end - 1)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, written by a single stream.

    Each batch writes only its own changes, which ``merge`` resolves at read time, so the cost of
    an upsert scales with batch size rather than table size. Periodic compaction keeps the number
    of folders to read small. Files are sorted by ``sort_by`` so that filters on those columns can
    skip irrelevant Parquet pages.

    Use ``before`` to read a snapshot from before a given batch. If a batch fails partway through
    writing several tables, its replay therefore sees the same state as the first attempt.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Merge
    sort_by: Sequence[str] = ()

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes, skipping the write if the batch is already committed."""
        folder = _folder(self.path, batch_id)
        if filesystem.is_committed(self.spark, _folder(self.path, batch_id + 1)):
            raise RuntimeError(
                f"{self.path} is ahead of its stream; has the checkpoint been lost?"
            )
        if filesystem.is_committed(self.spark, folder):
            return
        to_compact = self.changes(
            before=batch_id, since=batch_id + 1 - _batch_span(batch_id)
        )
        merged = self.merge(changes.to(to_compact.schema).union(to_compact))
        if self.sort_by:
            merged = merged.orderBy(*self.sort_by)
        merged.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            folder, "overwrite"
        )
        filesystem.commit(self.spark, folder)

    def changes(self, before: int, since: int = 0) -> DataFrame:
        """Read the folders that cover batches ``[since, before)`` without merging them."""
        folders = [
            _folder(self.path, batch_id)
            for batch_id in _covering_batch_ids(since, before)
        ]
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(
        self, before: int | None = None, key_filter: Column | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` a batch, optionally filtered by key."""
        if before is None:
            committed_ids = filesystem.list_committed_numbers(
                self.spark, f"{self.path}/batch"
            )
            before = max(committed_ids, default=-1) + 1
        df = (
            self.changes(before)
            if key_filter is None
            else self.changes(before).filter(key_filter)
        )
        return self.merge(df) if len(list(_covering_batch_ids(0, before))) > 1 else df


def list_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders no longer needed to read a merged table or replay its last batch."""
    committed_ids = filesystem.list_committed_numbers(spark, f"{path}/batch")
    last_id = max(committed_ids, default=0)
    required_ids = {last_id, *_covering_batch_ids(0, last_id)}
    return [
        _folder(path, batch_id)
        for batch_id in sorted(set(committed_ids) - required_ids)
    ]
