"""Tests for ties, NaN and thresholds in reports, using synthetic rows and hand-computed results."""

import math
from datetime import datetime, timedelta

import pytest

from modelyard.plans import history, monitoring, serving
from tests.support import NAN, assert_rows

NOON = datetime(2025, 1, 1, 12)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
LATER = NOON + HOUR


def add(tables, name, columns, rows, **defaults):
    tables.add(name, [dict(zip(columns.split(), row)) for row in rows], **defaults)


def add_runs(tables, columns, rows):
    defaults = {"experiment_id": "e", "lifecycle_stage": "active", "status": "FINISHED"}
    add(
        tables,
        "training_runs",
        columns,
        rows,
        model_path="fit",
        start_time=NOON,
        **defaults
    )


def add_metric(tables, key, rows):
    add(
        tables,
        "run_metrics",
        "run_id metric_value step",
        rows,
        metric_key=key,
        logged_at=NOON,
    )


@pytest.fixture
def tested_runs(tables):
    """Add runs where ``a``, ``b`` and ``c`` tie and NaN supersedes the higher score of ``nan``."""
    add(
        tables,
        "experiments",
        "experiment_id experiment_name",
        ["ex"],
        lifecycle_stage="active",
    )
    params = {"trees": "100", "unset": None}
    runs = [
        ("a", params, NOON),
        ("c", params, LATER),
        ("b", params, LATER),
        ("nan", params),
    ]
    add_runs(tables, "run_id params start_time", [*runs, ("low", {"trees": "100.0"})])
    tied_metrics = [("a", 0.8, 0), ("a", 0.8, 0), ("b", 0.8, 0), ("c", 0.8, 0)]
    add_metric(
        tables, "test_accuracy", [*tied_metrics, ("nan", 0.9, 1), ("nan", NAN, 1)]
    )
    add_metric(tables, "test_accuracy", [("low", 0.99, 0), ("low", 0.5, 1)])
    return tables


def test_best_run_prefers_latest_on_ties_and_excludes_nan(spark, tested_runs):
    best_runs_df = history.best_run_per_experiment(spark, tested_runs.dir)
    assert_rows(best_runs_df, [("e", "x", "b", 0.8, "runs:/b/fit", 4)])


def test_parameter_values_are_compared_as_strings(spark, tested_runs):
    assert_rows(
        history.parameter_comparison(spark, tested_runs.dir),
        [
            ("e", "trees", "100", 3, 0.8, 0.8, "b"),
            ("e", "trees", "100.0", 1, 0.5, 0.5, "low"),
        ],
    )


def test_only_strictly_better_non_archived_version_outperforms_production(
    spark, tested_runs
):
    versions = [
        ("tied", 1, "Production", "a"),
        ("tied", 2, "Staging", "b"),
        ("beaten", 1, "Production", "b"),
        ("beaten", 2, "Production", "low"),
        ("unknown", 1, "Archived", "a"),
        ("unknown", 2, "Production", "nan"),
        ("imported", 1, "Production", None),
        ("unreleased", 1, "None", "a"),
    ]
    add(
        tested_runs, "model_versions", "model_name model_version stage run_id", versions
    )
    assert_rows(
        history.production_lineage(spark, tested_runs.dir),
        [
            ("tied", 1, "a", NOON, "x", 0.8, 2, 0.8, False),
            ("beaten", 2, "low", NOON, "x", 0.5, 1, 0.8, True),
            ("unknown", 2, "nan", NOON, "x", None, None, None, False),
            ("imported", 1, None, None, None, None, None, None, False),
        ],
    )


def test_experiment_tag_search_accepts_name_filter(spark, tested_runs):
    result_df = history.search_experiments_by_tag(spark, tested_runs.dir, name="x")
    assert_rows(
        result_df.select("experiment_id", "active_runs", "last_run_at"),
        [("e", 5, LATER)],
    )


def test_drift_score_at_threshold_does_not_alert(spark, tables):
    add_runs(tables, "run_id", [("on",), ("over",), ("nan",)])
    above_threshold = math.nextafter(0.1, 1)
    drift_scores = [
        ("on", 0.1, 0),
        ("over", above_threshold, 0),
        ("nan", 0.9, 0),
        ("nan", NAN, 1),
    ]
    add_metric(tables, "data_drift_score", drift_scores)
    add_metric(tables, "prediction_drift_score", [("on", 0.2, 0), ("over", 0.3, 0)])
    assert_rows(
        monitoring.drift_alerts(spark, tables.dir).select(
            "run_id", "alert", "drift_score"
        ),
        [
            ("over", "DATA_DRIFT_ALERT", above_threshold),
            ("over", "PREDICTION_DRIFT_ALERT", 0.3),
        ],
    )


def test_shadow_scoring_classifies_zero_score_as_negative(spark, tables):
    models = [("live", -40.0, {"age": 1.0}), ("shadow", -2.0, {"tenure": 1.0})]
    add_runs(tables, "run_id intercept weights", models)
    stages = [
        (1, "Production", "shadow"),
        (2, "Production", "live"),
        (3, "Staging", "shadow"),
    ]
    add(
        tables,
        "model_versions",
        "model_version stage run_id",
        stages,
        model_name="churn_model",
    )
    log = [
        (1, 41, 3),
        (1, 41, 3),
        (2, 41, 2),
        (3, 40, 3),
        (4, 40, 2),
        (5, NAN, 3),
        (6, 41, None),
    ]
    add(tables, "prediction_log", "prediction_id age tenure", log, predicted_at=NOON)
    expected = (NOON.date(), 2, 3, 1, 1, 1, 1, 2)
    assert_rows(serving.shadow_score_staging(spark, tables.dir), [expected])


def test_prediction_drift_starts_after_24_clock_hours(spark, tables):
    next_day = NOON + 24 * HOUR
    log = [
        (1, LATER - TICK, 0),
        (2, next_day - TICK, 1),
        (3, next_day, 1),
        (3, next_day, 1),
    ]
    log += [(4, next_day, None), (5, NOON - HOUR, None)]
    add(
        tables,
        "prediction_log",
        "prediction_id predicted_at prediction",
        log,
        model_version=1,
    )
    expected_psi = (1 - 0.5) * math.log(1 / 0.5) + (0.0001 - 0.5) * math.log(
        0.0001 / 0.5
    )
    drift_df = monitoring.hourly_prediction_drift(spark, tables.dir)
    assert_rows(drift_df, [(1, next_day, 1, 1.0, 0.5, expected_psi, True)])


def test_hourly_accuracy_uses_latest_outcome_and_prefers_larger_on_ties(spark, tables):
    log = [(1, NOON, 1), (2, LATER - TICK, 1), (3, NOON, None), (4, LATER, 0)]
    add(
        tables,
        "prediction_log",
        "prediction_id predicted_at prediction",
        log,
        model_version=1,
    )
    outcomes = [
        (1, NOON, 0),
        (1, NOON, 1),
        (1, LATER, None),
        (2, NOON, 1),
        (2, LATER, 0),
    ]
    add(tables, "prediction_outcomes", "prediction_id observed_at outcome", outcomes)
    accuracy_df = monitoring.hourly_accuracy(spark, tables.dir)
    assert_rows(accuracy_df, [(NOON, 1, 3, 1, 2, 0.5), (LATER, 1, 1, 0, 0, None)])
