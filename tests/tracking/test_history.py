"""Tests for latest metric lookup, best run selection and model URI resolution."""

from datetime import datetime

from modelyard.tracking.addresses import resolve_model_uri, resolve_model_uris
from modelyard.tracking.history import get_best_runs, get_latest_metric
from tests.support import NAN, assert_rows, table

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)

METRICS_SCHEMA = "run_id string, metric_key string, metric_value double, step int, logged_at timestamp_ntz"


def test_latest_metric_orders_by_step_then_time_then_value(spark):
    entries_by_run = {
        "step": [(0.9, 0, LATE), (0.1, 1, EARLY)],
        "time": [(0.9, 0, EARLY), (0.2, 0, LATE)],
        "value": [(0.3, 0, LATE), (0.1, 0, LATE)],
        "nan": [(0.9, 0, LATE), (NAN, 0, LATE)],
    }
    rows = [
        (run_id, "m", *entry)
        for run_id, entries in entries_by_run.items()
        for entry in entries
    ]
    latest_df = get_latest_metric(table(spark, rows, METRICS_SCHEMA), "m")
    assert_rows(latest_df, [("step", 0.1), ("time", 0.2), ("value", 0.3)])


def test_best_runs_break_ties_by_latest_start_then_lowest_id(spark):
    entries = [("a", EARLY, 0.8), ("c", LATE, 0.8), ("b", LATE, 0.8), ("d", EARLY, 0.9)]
    runs = table(spark, entries, "run_id string, start_time timestamp_ntz")
    metrics = table(
        spark,
        [(run_id, "m", value, 0, LATE) for run_id, _, value in entries],
        METRICS_SCHEMA,
    )
    assert [run.run_id for run in get_best_runs(runs, metrics, "m", 3).collect()] == [
        "d",
        "b",
        "c",
    ]


def test_resolves_model_uris(spark):
    versions = table(
        spark,
        [
            ("m", 2, "r2", "Production"),
            ("m", 10, None, "Production"),
            ("M", 1, "r1", "None"),
        ],
        "model_name string, model_version bigint, run_id string, stage string",
    )
    runs = table(
        spark, [("r1", "fit"), ("r2", None)], "run_id string, model_path string"
    )
    unresolved = (False, None, None)
    expected = {
        "models:/m/002": ("version", True, 2, "r2"),
        "models:/m/Production": ("stage", True, 10, None),
        "models:/M/None": ("stage", True, 1, "r1"),
        "runs:/r1/fit": ("run", True, None, "r1"),
        "models:/m/1": ("version", *unresolved),
        f"models:/m/{2**70}": ("version", *unresolved),
        "models:/m/production": ("stage", *unresolved),
        "models:/m/2\n": ("stage", *unresolved),
        "runs:/r2/fit": ("run", *unresolved),
        "runs:/r1/fit/": ("invalid", *unresolved),
        "models:/m": ("invalid", *unresolved),
    }
    uris_df = table(spark, [(uri,) for uri in expected], "model_uri string")
    result = resolve_model_uris(uris_df, versions, runs)
    assert_rows(result, [(uri, *resolution) for uri, resolution in expected.items()])
    for uri, (_, is_resolved, *target) in expected.items():
        assert_rows(
            resolve_model_uri(uri, versions, runs), [target] if is_resolved else []
        )
