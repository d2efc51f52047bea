"""Evaluation of live predictions against ground-truth outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.dates import to_date_ntz, hour_of
from modelyard.operators.metrics import (
    BINARY_METRICS,
    accuracy,
    binary_metrics,
    confusion_matrix,
)
from modelyard.schemas import CHURN_MODEL
from modelyard.sources.prediction_log import read_predictions, read_with_outcomes
from modelyard.sources.tables import read_table
from modelyard.tracking.registry import GATE_THRESHOLD
from modelyard.tracking.store import TrackingStore, read_registry
from modelyard.workspace import output_folder


def distinct_outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the outcome feed. Corrections are distinct rows and are kept."""
    return read_table(spark, data_dir, "prediction_outcomes").distinct()


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to its delayed ground-truth label, keeping unlabelled predictions."""
    columns = ["subscriber_id", "predicted_at", "prediction"]
    is_correct = (F.col("prediction") == F.col("outcome")).alias("correct")
    labelled = read_with_outcomes(spark, data_dir, *columns)
    return labelled.select(
        "prediction_id", *columns, "outcome", "observed_at", is_correct
    )


def binary_metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each served version on live outcomes and flag those that meet the F1 threshold."""
    labelled = read_with_outcomes(spark, data_dir, "model_version", "prediction")
    metrics = binary_metrics(labelled, "outcome", by=["model_version"])
    meets_gate = (F.col("f1") >= GATE_THRESHOLD).alias("meets_gate")
    return metrics.select(
        "model_version", "tp", "fp", "fn", "tn", *BINARY_METRICS, meets_gate
    )


def hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly accuracy per served version from the outcomes received so far."""
    hour = hour_of("predicted_at").alias("hour_start")
    has_prediction = F.col("prediction").isNotNull()
    return (
        read_with_outcomes(spark, data_dir, hour, "model_version", "prediction")
        .groupBy("hour_start", "model_version")
        .agg(
            F.count("*").alias("predictions"),
            F.count_if(~has_prediction).alias("failed"),
            F.count_if(has_prediction & F.col("outcome").isNotNull()).alias("labelled"),
            accuracy("outcome").alias("accuracy"),
        )
    )


def confusion_matrix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live confusion matrix for each contract type in the subscribers table.

    Counts are pre-aggregated per subscriber to avoid join skew: the guest account is a hot key
    and is reduced to a few rows before the join.
    """
    labelled = read_with_outcomes(spark, data_dir, "subscriber_id", "prediction")
    cell_counts = confusion_matrix(labelled, "outcome", by=["subscriber_id"])
    subscribers = read_table(spark, data_dir, "subscribers").select(
        "subscriber_id", "contract_type"
    )
    segment = F.coalesce(F.col("contract_type").cast("string"), F.lit("unknown")).alias(
        "segment"
    )
    outcome_total = F.sum("cell_count").over(Window.partitionBy("segment", "outcome"))
    return (
        cell_counts.join(subscribers, "subscriber_id", "left")
        .groupBy(segment, "outcome", "prediction")
        .agg(F.sum("cell_count").alias("cell_count"))
        .withColumn("share_of_outcome", F.col("cell_count") / outcome_total)
    )


def append_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the daily prediction count and positive rate to each served run's metric history.

    The history is stored in the output folder, initialized from ``data_dir``, and returned in
    full. The job is idempotent: a rerun does not append duplicates.
    """
    day = to_date_ntz("predicted_at").alias("day")
    predictions = read_predictions(
        spark, data_dir, "model_version", day, "prediction"
    ).dropna()
    daily_stats = predictions.groupBy("model_version", "day").agg(
        F.count("*").cast("double").alias("served_rows"),
        (F.count_if(F.col("prediction") == 1) / F.count("*")).alias("positive_rate"),
    )
    versions = read_registry(spark, data_dir).filter(F.col("model_name") == CHURN_MODEL)
    run_stats = daily_stats.join(
        versions.select("model_version", "run_id").dropna(), "model_version"
    )
    step = F.unix_date("day").cast("long").alias("step")
    day_end = F.date_add("day", 1).cast("timestamp_ntz").alias("logged_at")
    metrics = run_stats.unpivot(
        ["run_id", step, day_end],
        ["served_rows", "positive_rate"],
        "metric_key",
        "metric_value",
    )
    store = TrackingStore(spark, output_folder(spark, output_dir))
    store.import_history(data_dir, ["run_metrics"])
    store.append_metrics(metrics)
    return store.table("run_metrics")
