"""Tests for idempotency, failure recovery and boundary cases in jobs that update run history."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from modelyard import filesystem
from modelyard.plans import history, monitoring
from modelyard.tracking.store import read_registry
from tests.support import assert_rows, stopping_at

NOON = datetime(2025, 1, 1, 12)

FINISHED_RUN = {
    "status": "FINISHED",
    "lifecycle_stage": "active",
    "start_time": NOON,
    "model_path": "fit",
    "registered_name": "m",
}


def test_pending_runs_are_registered_once_with_their_tags(spark, tables, output_dir):
    tables.add(
        "model_versions", [{"model_name": "m", "model_version": 4, "stage": "Staging"}]
    )
    tables.add(
        "training_runs", [{"run_id": "b", "tags": {"team": "x"}}], **FINISHED_RUN
    )
    history.register_pending_models(spark, tables.dir, output_dir)

    tables.add("training_runs", [{"run_id": "a"}], **FINISHED_RUN)
    with stopping_at(filesystem, "commit"):
        history.register_pending_models(spark, tables.dir, output_dir)
    assert read_registry(spark, output_dir).count() == 2

    merged_df = history.register_pending_models(spark, tables.dir, output_dir)
    assert_rows(merged_df.filter("is_new").select("source_uri"), [("runs:/a/fit",)])
    assert (
        history.register_pending_models(spark, tables.dir, output_dir)
        .filter("is_new")
        .isEmpty()
    )
    assert_rows(
        read_registry(spark, output_dir).select("model_version", "run_id", "tags"),
        [(4, None, None), (5, "b", {"team": "x"}), (6, "a", None)],
    )


def test_promotion_uses_inclusive_threshold_and_is_persisted(spark, tables, output_dir):
    scores = {"on": 0.75, "under": 0.7499}
    versions = [{"model_name": name, "run_id": name} for name in scores]
    tables.add("model_versions", versions, model_version=1, stage="None")
    metrics = [
        {"run_id": name, "metric_value": score} for name, score in scores.items()
    ]
    tables.add("run_metrics", metrics, metric_key="f1_score", step=0, logged_at=NOON)

    assert (
        history.promote_versions(spark, tables.dir, output_dir)
        .filter("promoted")
        .count()
        == 1
    )
    assert (
        history.promote_versions(spark, tables.dir, output_dir)
        .filter("promoted")
        .isEmpty()
    )
    stages_df = read_registry(spark, output_dir).select("model_name", "stage")
    assert_rows(stages_df, [("on", "Production"), ("under", "None")])


def test_serving_metrics_are_appended_once(spark, small_dir, output_dir):
    with stopping_at(filesystem, "rename"):
        monitoring.append_run_metrics(spark, small_dir, output_dir)
    for _ in range(2):
        metrics_df = monitoring.append_run_metrics(spark, small_dir, output_dir)
    assert_rows(metrics_df, monitoring.append_run_metrics(spark, small_dir))


def test_experiments_can_be_searched_by_name_or_any_tag(spark, tables):
    experiments = [
        {"experiment_id": "1", "experiment_name": "Default"},
        {"experiment_id": "2", "tags": {"team": "x"}},
        {"experiment_id": "3", "tags": {"team": "X"}},
        {"experiment_id": "4", "tags": {"team": "x"}, "lifecycle_stage": "deleted"},
    ]
    tables.add("experiments", experiments, lifecycle_stage="active")
    tables.add("training_runs", [])

    def search_ids(**criteria):
        matches = history.search_experiments(spark, tables.dir, **criteria).collect()
        return "".join(sorted(row.experiment_id for row in matches))

    assert (search_ids(), search_ids(name="Default")) == ("123", "1")
    assert (search_ids(tag_key="team"), search_ids(tag_key="team", tag_value="x")) == (
        "23",
        "2",
    )


def test_strict_mode_raises_on_unparseable_parameter(spark, tables):
    tables.add("training_runs", [{"run_id": "a", "params": {"n_estimators": "auto"}}])
    with pytest.raises(SparkRuntimeException, match="auto"):
        history.typed_run_params(spark, tables.dir, strict=True).collect()
