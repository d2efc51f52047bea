"""Tests for repartitioning inputs with few files to increase parallelism."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelyard.operators.partitioning import ensure_min_parallelism
from tests.support import assert_rows

ROW_BYTES = 100_000


@pytest.mark.parametrize(("megabytes", "tasks"), [(1, 4), (90, 6)])
def test_partition_count_is_at_least_core_count_and_scales_up(
    spark, tmp_path, megabytes, tasks
):
    ids = range(megabytes * 1_000_000 // ROW_BYTES)
    # Use synthetic random bytes so that compression does not shrink the file.
    payloads = [random.Random(row_id).randbytes(ROW_BYTES) for row_id in ids]
    path = str(tmp_path / "50% off+more%20.parquet")
    pq.write_table(pa.table({"id": ids, "filling": payloads}), path)
    repartitioned_df = ensure_min_parallelism(spark.read.parquet(path))
    assert repartitioned_df.rdd.getNumPartitions() == tasks
    assert_rows(repartitioned_df.select("id"), zip(ids))
