"""Tests that folders listed as superseded are safe to delete."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

from modelyard.streaming import sinks
from modelyard.streaming.sinks import MergedTable, merge_sum
from modelyard.tracking.records import Run
from modelyard.tracking.store import TrackingStore
from modelyard.upkeep import superseded_folders
from tests.support import assert_rows, table


def test_tables_remain_usable_after_deleting_superseded_folders(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(sinks, "_FOLD_SPANS", (3, 1))
    counters = MergedTable(
        spark, f"{output_dir}/job/counts", "k int, n bigint", merge_sum(["k"])
    )
    increment_df = table(spark, [(0, 1)], counters.schema)
    for batch_id in range(6):
        counters.add(increment_df, batch_id)
    store = TrackingStore(spark, output_dir)
    for data_version in ("monday", "tuesday"):
        store.register(Run("trial", "daily", {}, data_version), "model")

    superseded_rows = superseded_folders(spark, output_dir).collect()
    folders = [Path(urlparse(row.folder).path) for row in superseded_rows]
    expected_names = ["batch-0000000000", "batch-0000000001", "snapshot-00000001"]
    assert [folder.name for folder in folders] == expected_names
    for folder in folders:
        assert folder.is_relative_to(output_dir)
        shutil.rmtree(folder)

    assert_rows(counters.read(before=5), [(0, 5)])
    counters.add(increment_df, 6)
    assert_rows(counters.read(), [(0, 7)])
    assert store.register(Run("trial", "daily", {}, "wednesday"), "model").number == 3
