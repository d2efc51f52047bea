"""Searching and comparing experiments and their runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from modelyard.functions.dates import from_epoch_millis
from modelyard.functions.parsing import is_unparseable, parse_as
from modelyard.operators.joins import lookup_join
from modelyard.sources.tables import read_table
from modelyard.tracking.addresses import run_model_uri
from modelyard.tracking.history import (
    active,
    filter_finished_runs,
    get_latest_metric,
    run_sort_key,
    with_metrics,
)

_HEADLINE_METRICS = ("accuracy", "f1_score", "test_accuracy", "rmse", "loss")

_PARAMETER_TYPES = {"n_estimators": LongType(), "data_cutoff": TimestampNTZType()}


def run_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active runs with their experiment and ``params``, ``tags`` and ``metrics`` maps."""
    runs = active(read_table(spark, data_dir, "training_runs")).select(
        "run_id", "experiment_id", "run_name", "status", "start_time", "params", "tags"
    )
    experiments = read_table(spark, data_dir, "experiments").select(
        "experiment_id", "experiment_name"
    )
    joined = lookup_join(runs, experiments, ["experiment_id"])
    return with_metrics(
        joined, read_table(spark, data_dir, "run_metrics"), _HEADLINE_METRICS
    )


def runs_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active runs with their model type, team and latest headline metrics."""
    return run_details(spark, data_dir).select(
        "run_id",
        "experiment_name",
        "run_name",
        "status",
        "start_time",
        F.col("params")["model_name"].alias("model_type"),
        F.col("tags")["team"].alias("team"),
        "metric_keys",
        *_HEADLINE_METRICS,
    )


def best_run_per_experiment(
    spark: SparkSession, data_dir: str, metric: str = "test_accuracy"
) -> DataFrame:
    """Return the URI of the best saved model for each active experiment."""
    runs = active(read_table(spark, data_dir, "training_runs")).dropna(
        subset=["model_path"]
    )
    scores = get_latest_metric(read_table(spark, data_dir, "run_metrics"), metric)
    run_struct = F.struct("run_id", metric, run_model_uri().alias("model_uri"))
    best_runs = (
        runs.join(scores, "run_id")
        .groupBy("experiment_id")
        .agg(
            F.min_by(run_struct, run_sort_key(metric)).alias("best"),
            F.count("*").alias("candidates"),
        )
    )
    experiments = active(read_table(spark, data_dir, "experiments"))
    return experiments.join(best_runs, "experiment_id").select(
        "experiment_id", "experiment_name", "best.*", "candidates"
    )


def parameter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the test accuracy of finished runs by experiment, parameter and value."""
    metric = "test_accuracy"
    runs = filter_finished_runs(read_table(spark, data_dir, "training_runs"))
    joined = runs.join(
        get_latest_metric(read_table(spark, data_dir, "run_metrics"), metric), "run_id"
    )
    return (
        joined.select("*", F.explode("params").alias("param_key", "param_value"))
        .dropna(subset=["param_value"])
        .groupBy("experiment_id", "param_key", "param_value")
        .agg(
            F.count("*").alias("runs"),
            F.avg(metric).alias("mean_accuracy"),
            F.max(metric).alias("best_accuracy"),
            F.min(run_sort_key(metric))["run_id"].alias("best_run_id"),
        )
    )


def search_experiments(
    spark: SparkSession,
    data_dir: str,
    tag_key: str | None = None,
    tag_value: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """List active experiments with their team and run activity.

    Optionally filter by exact name, by tag key, or by tag key and value.
    """
    if tag_value is not None and tag_key is None:
        raise ValueError("a tag value needs a tag key")
    experiments = active(read_table(spark, data_dir, "experiments"))
    if name is not None:
        experiments = experiments.filter(F.col("experiment_name") == name)
    if tag_key is not None:
        tag = F.col("tags")[tag_key]
        experiments = experiments.filter(
            tag.isNotNull() if tag_value is None else tag == tag_value
        )
    activity = (
        active(read_table(spark, data_dir, "training_runs"))
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("active_runs"), F.max("start_time").alias("last_run_at")
        )
    )
    return experiments.join(activity, "experiment_id", "left").select(
        "experiment_id",
        "experiment_name",
        "artifact_location",
        F.col("tags")["team"].alias("team"),
        from_epoch_millis("creation_time").alias("created_at"),
        F.zeroifnull("active_runs").alias("active_runs"),
        "last_run_at",
    )


def search_experiments_by_tag(
    spark: SparkSession,
    data_dir: str,
    tag_key: str = "project_name",
    tag_value: str = "shelf-planning",
    name: str | None = None,
) -> DataFrame:
    """Find active experiments by tag (project by default), or by exact ``name`` instead if set."""
    if name is not None:
        return search_experiments(spark, data_dir, name=name)
    return search_experiments(spark, data_dir, tag_key, tag_value)


def typed_run_params(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse string run parameters into typed columns and flag unparseable values.

    With ``strict``, unparseable values raise an error instead.
    """
    parsed_cols, error_flags = [], []
    for name, data_type in _PARAMETER_TYPES.items():
        raw_value = F.trim(F.col("params")[name])
        parsed_value = parse_as(raw_value, data_type, strict=strict)
        parsed_cols.append(parsed_value.alias(name))
        error_flags.append(is_unparseable(raw_value, parsed_value).alias(f"bad_{name}"))
    return read_table(spark, data_dir, "training_runs").select(
        "run_id", *parsed_cols, *error_flags
    )
