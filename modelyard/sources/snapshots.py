"""Atomically replaced snapshot tables, for state that cannot be rebuilt from other tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelyard import filesystem


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as versioned Parquet snapshots. The latest with a commit marker is current.

    Writes never modify the current snapshot, so a new snapshot can be derived from it and an
    interrupted job leaves the table unchanged. Assumes a single writer.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return self._current() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.spark.read.parquet(self._folder(self._current()))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new snapshot and commit it."""
        snapshot_path = self._folder(self._current() + 1)
        df.write.mode("overwrite").parquet(snapshot_path)
        filesystem.commit(self.spark, snapshot_path)

    def superseded(self) -> list[str]:
        """Return the paths of all committed snapshots except the current one."""
        return [self._folder(version) for version in sorted(self._committed())[:-1]]

    def _committed(self) -> list[int]:
        return filesystem.list_committed_numbers(self.spark, f"{self.path}/snapshot")

    def _current(self) -> int:
        return max(self._committed(), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/snapshot-{version:08d}"
