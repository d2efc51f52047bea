"""Queries over runs and their logged metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.dates import epoch
from modelyard.operators.duplicates import keep_last

ACTIVE = "active"
FINISHED = "FINISHED"


def active(df: DataFrame) -> DataFrame:
    """Return the runs or experiments that have not been deleted."""
    return df.filter(F.col("lifecycle_stage") == ACTIVE)


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the active runs with status ``FINISHED``."""
    return active(runs).filter(F.col("status") == FINISHED)


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest row per run and metric key, ranked by step, then timestamp, then value."""
    return keep_last(
        metrics, ["run_id", "metric_key"], ["step", "logged_at", "metric_value"]
    )


def get_latest_metric(metrics: DataFrame, key: str) -> DataFrame:
    """Return ``run_id`` and a metric's latest value aliased as ``key``, dropping NaN results."""
    latest = latest_metrics(metrics.filter(F.col("metric_key") == key))
    return latest.filter(~F.isnan("metric_value")).select(
        "run_id", F.col("metric_value").alias(key)
    )


def with_metrics(
    runs: DataFrame, metrics: DataFrame, pivot_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the latest metric values to each run.

    ``metrics`` maps each key to its value, ``metric_keys`` counts the keys, and each key in
    ``pivot_keys`` also gets its own column. The map is built only if the query selects it.
    """
    key = F.col("metric_key")
    value = F.col("metric_value")
    metrics_by_run = (
        latest_metrics(metrics)
        .groupBy("run_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(key, value))).alias("metrics"),
            F.count("*").alias("metric_keys"),
            *(F.max(F.when(key == name, value)).alias(name) for name in pivot_keys),
        )
    )
    return runs.join(metrics_by_run, "run_id", "left").withColumns(
        {
            "metrics": F.ifnull("metrics", F.create_map()),
            "metric_keys": F.zeroifnull("metric_keys"),
        }
    )


def run_sort_key(metric: str) -> Column:
    """Build an ascending sort key: highest ``metric`` first, then latest start, then lowest ID."""
    negated_start = epoch() - F.col("start_time")
    return F.struct(
        (-F.col(metric)).alias("shortfall"), negated_start.alias("age"), "run_id"
    )


def get_best_runs(
    runs: DataFrame, metrics: DataFrame, metric: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` runs by their latest ``metric`` value, in descending order."""
    runs_with_metric = runs.join(get_latest_metric(metrics, metric), "run_id")
    return runs_with_metric.orderBy(run_sort_key(metric)).limit(limit)
