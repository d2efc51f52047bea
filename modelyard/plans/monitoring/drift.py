"""Feature and prediction drift detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.dates import to_date_ntz, hour_of
from modelyard.functions.expressions import recode
from modelyard.functions.numeric import nan_to_null
from modelyard.operators.drift import count_bins, population_stability_index
from modelyard.plans.monitoring.baseline import (
    ALERTS,
    DATA_DRIFT_THRESHOLD,
    PREDICTION_DRIFT_THRESHOLD,
    Baseline,
    feature_bins,
)
from modelyard.schemas import CHURN_CATEGORICAL_FEATURES, CHURN_FEATURES
from modelyard.sources.prediction_log import deduplicate_predictions, read_predictions
from modelyard.sources.tables import read_table
from modelyard.tracking.history import active, latest_metrics
from modelyard.workspace import materialize

_BASELINE_PERIOD = timedelta(hours=24)


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) against the training data."""
    baseline = Baseline.fit(read_table(spark, data_dir, "subscribers"))
    log_date = to_date_ntz("predicted_at").alias("log_date")
    predictions = read_predictions(spark, data_dir, log_date, *CHURN_FEATURES)
    counts = count_bins(
        predictions,
        feature_bins(baseline.edges, CHURN_CATEGORICAL_FEATURES),
        by=["log_date"],
    )
    return (
        population_stability_index(
            counts, baseline.counts, on=["feature"], by=["log_date"]
        )
        .withColumnRenamed("count", "predictions")
        .withColumn("drifted", F.col("drift_score") > DATA_DRIFT_THRESHOLD)
    )


def hourly_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's hourly predicted class distribution with its first 24 hours."""
    log = read_table(spark, data_dir, "prediction_log").dropna(subset=["prediction"])
    hour = hour_of("predicted_at").alias("hour_start")
    predictions = deduplicate_predictions(
        log, "model_version", hour, F.col("prediction").alias("bin")
    )
    first_hour = F.min("hour_start").over(Window.partitionBy("model_version"))
    counts = materialize(
        predictions.groupBy("model_version", "hour_start", "bin")
        .count()
        .withColumn(
            "is_baseline", F.col("hour_start") < first_hour + F.lit(_BASELINE_PERIOD)
        )
    )
    first_day = counts.filter("is_baseline")
    post_baseline = counts.filter(~F.col("is_baseline"))
    baseline = first_day.groupBy("model_version", "bin").agg(
        F.sum("count").alias("count")
    )

    positive_rate = F.sum(
        F.when(F.col("bin") == 1, F.col("count")).otherwise(0)
    ) / F.sum("count")
    hourly_rates = post_baseline.groupBy("model_version", "hour_start").agg(
        positive_rate.alias("positive_share")
    )
    baseline_rates = baseline.groupBy("model_version").agg(
        positive_rate.alias("baseline_share")
    )
    return (
        population_stability_index(
            post_baseline, baseline, on=["model_version"], by=["hour_start"]
        )
        .join(hourly_rates, ["model_version", "hour_start"])
        .join(baseline_rates, "model_version")
        .select(
            "model_version",
            "hour_start",
            F.col("count").alias("predictions"),
            "positive_share",
            "baseline_share",
            "drift_score",
            (F.col("drift_score") > PREDICTION_DRIFT_THRESHOLD).alias("drifted"),
        )
    )


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for active runs whose latest logged drift score exceeds its threshold."""
    alerts = {metric: alert for alert, (metric, _) in ALERTS.items()}
    threshold = recode("metric_key", dict(ALERTS.values()))
    metrics = read_table(spark, data_dir, "run_metrics").filter(
        F.col("metric_key").isin(*alerts)
    )
    breaches = latest_metrics(metrics).filter(nan_to_null("metric_value") > threshold)
    return breaches.join(
        active(read_table(spark, data_dir, "training_runs")), "run_id"
    ).select(
        "run_id",
        recode("metric_key", alerts).alias("alert"),
        "experiment_id",
        F.col("metric_value").alias("drift_score"),
        "logged_at",
    )
