"""Partitioning for compute-bound stages, where per-row cost matters more than data size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from modelyard import filesystem

MAX_PARTITION_ROWS = 500_000
MAX_PARTITION_FILE_BYTES = 16_000_000

_SMALL_FIT_PARTITIONS = 8


def _cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from only a few files, ahead of expensive per-row work.

    Spark sizes scan tasks by bytes, so a small file would keep one core busy and the rest idle.
    Large files get more partitions than there are cores, which keeps task size bounded.
    A DataFrame read from many files is returned unchanged.
    """
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < _cores(df) / 2:
        return df
    total_bytes = sum(
        filesystem.file_size(df.sparkSession, unquote(uri)) for uri in files
    )
    return df.repartition(
        max(_cores(df), math.ceil(total_bytes / MAX_PARTITION_FILE_BYTES))
    )


def partition_for_fit(
    df: DataFrame,
    key: Sequence[str],
    row_count: int,
    least_rows: int,
    max_rows: int = MAX_PARTITION_ROWS,
) -> DataFrame:
    """Repartition by ``key`` for an iterative fit, regardless of the storage layout.

    Each iteration runs one task per partition, so partitions target at least ``least_rows`` rows.
    Each task scans its whole partition, so partitions are capped at about ``max_rows`` rows.
    MLlib seeds its sampling per partition, so the partition count must not depend on the cluster.
    """
    min_partitions = min(_SMALL_FIT_PARTITIONS, math.ceil(row_count / least_rows))
    return df.repartition(max(min_partitions, math.ceil(row_count / max_rows)), *key)


def sort_partitions_by_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sort each partition by ``features``, with discrete features first.

    Adjacent rows then follow the same paths in a tree ensemble, improving CPU cache locality.
    """
    continuous = {
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    }
    return df.sortWithinPartitions(
        *sorted(features, key=lambda name: name in continuous)
    )
