"""Tests that tracking store writes are idempotent."""

import pytest
from pyspark.sql.types import StructType

from modelyard.plans.history import run_details
from modelyard.tracking.loading import UnknownModelError, load_model
from modelyard.tracking.records import Run
from modelyard.tracking.store import TrackingStore
from tests.support import assert_rows


def test_run_is_recorded_once_and_can_be_queried(spark, output_dir):
    store = TrackingStore(spark, output_dir)
    run = Run("trial", "first", {"depth": "3"}, "data-1")
    for _ in range(2):
        store.record_run(run, {"f1": 0.5, "r2": None}, StructType.fromDDL("age double"))
    details = run_details(spark, output_dir).select(
        "experiment_name", "params", "metrics"
    )
    assert_rows(details, [("trial", {"depth": "3"}, {"f1": 0.5})])
    assert store.table("run_metrics").count() == 1


def test_changed_metric_is_logged_at_next_step(spark, output_dir):
    store = TrackingStore(spark, output_dir)
    for value in (0.9, 0.9, 0.4):
        store.log_metrics("run", {"f1": value})
    assert_rows(
        store.table("run_metrics").select("metric_value", "step"), [(0.9, 0), (0.4, 1)]
    )


def test_register_creates_new_version_only_for_new_data(spark, output_dir):
    store = TrackingStore(spark, output_dir)
    runs = [
        Run("trial", "daily", {}, data_version)
        for data_version in ("monday", "tuesday", "monday")
    ]
    assert [store.register(run, "model").number for run in runs] == [1, 2, 1]
    assert store.register(runs[1], "Model").number == 1


def test_unresolved_model_uri_raises(spark, small_dir):
    with pytest.raises(UnknownModelError):
        load_model(spark, small_dir, "models:/absent/1")
