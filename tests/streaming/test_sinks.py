"""Tests for streaming sinks."""

from datetime import date, datetime
from pathlib import Path

import pytest

from modelyard.sources.tables import read_table
from modelyard.streaming import sinks
from modelyard.streaming.sinks import AppendTable, MergedTable, merge_sum
from tests.support import assert_rows, table


def test_merged_table_compacts_old_batches_and_ignores_replays(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(sinks, "_FOLD_SPANS", (4, 2, 1))
    counters = MergedTable(spark, output_dir, "k string, n bigint", merge_sum(["k"]))
    assert_rows(counters.read(), [])
    for batch_id in [*range(7), 6]:
        counters.add(table(spark, [("all", 10**batch_id)], counters.schema), batch_id)
        assert_rows(counters.read(), [("all", int("1" * (batch_id + 1)))])
    assert_rows(counters.read(before=3), [("all", 111)])
    assert len({Path(file).parent for file in counters.read().inputFiles()}) == 3
    with pytest.raises(RuntimeError, match="checkpoint"):
        counters.add(table(spark, [("all", 1)], counters.schema), 0)


def test_append_table_writes_each_batch_once_with_one_file_per_day(spark, output_dir):
    sink = AppendTable(spark, output_dir, "log", "time")
    timestamps = [datetime(2025, 1, day) for day in (1, 2)] * 4
    for batch_id in (0, 1, 1):
        batch_df = table(
            spark, [(batch_id, ts) for ts in timestamps], "n int, time timestamp_ntz"
        )
        sink.append(batch_df.repartition(4), batch_id)
    stored_df = read_table(spark, output_dir, "log")
    days = [date(2025, 1, 1), date(2025, 1, 2)]
    assert_rows(
        stored_df.groupBy("n", "day").count(),
        [(n, day, 4) for n in (0, 1) for day in days],
    )
    assert len(stored_df.inputFiles()) == 4
