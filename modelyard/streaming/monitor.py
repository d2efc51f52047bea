"""Hourly monitoring of the served model: accuracy, drift and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import filesystem
from modelyard.functions.dates import from_epoch_hour, to_epoch_hour
from modelyard.operators.drift import population_stability_index
from modelyard.operators.duplicates import keep_last
from modelyard.operators.joins import build_range_filter
from modelyard.plans.monitoring.baseline import (
    ALERTS,
    CLASS_DISTRIBUTION,
    Baseline,
    count_bins_and_classes,
    feature_bins,
)
from modelyard.schemas import CHURN_NUMERIC_FEATURES
from modelyard.sources.tables import read_table
from modelyard.streaming.accuracy import OutcomeMatcher, filter_predictions, read_events
from modelyard.streaming.runner import run_stream
from modelyard.streaming.sinks import AppendTable, MergedTable, merge_latest, merge_sum
from modelyard.tracking.records import Run
from modelyard.tracking.store import TrackingStore
from modelyard.workspace import output_folder, staged

_BIN_SCHEMA = "hour bigint, feature string, bin bigint, count bigint"

_METRIC_SCHEMA = """
    hour bigint, hour_start timestamp_ntz, predictions bigint, accuracy double,
    data_drift_score double, prediction_drift_score double, alerted array<string>, batch_id bigint
"""


class HourlyMonitor:
    """Maintains hourly counters and derives metrics and alerts for the hours a batch affects.

    Counter storage grows with the number of hours rather than with traffic, and late rows update
    their hour like any other row. An alert is written the first time an hour exceeds its threshold.
    """

    def __init__(self, spark: SparkSession, folder: str, baseline: Baseline) -> None:
        self.baseline = baseline
        self.matcher = OutcomeMatcher(spark, f"{folder}/matches")
        sum_by_bin = merge_sum(["hour", "feature", "bin"])
        self.bins = MergedTable(
            spark, f"{folder}/hourly_bins", _BIN_SCHEMA, sum_by_bin, ["hour"]
        )
        latest_by_hour = merge_latest(["hour"], ["batch_id"])
        self.metrics = MergedTable(
            spark, f"{folder}/hourly_metrics", _METRIC_SCHEMA, latest_by_hour
        )
        self.alerts = AppendTable(spark, folder, "alerts")

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Update all monitoring tables from one micro-batch of predictions and outcomes."""
        self.matcher.record(events, batch_id)
        predictions = filter_predictions(events).withColumn(
            "hour", to_epoch_hour("predicted_at")
        )
        bins = feature_bins(self.baseline.edges, codes=())
        self.bins.add(
            count_bins_and_classes(predictions, bins, "prediction", ["hour"]), batch_id
        )

        with staged(self._measure(self._changed_hours(batch_id), batch_id)) as metrics:
            new_alerts = self._new_alerts()
            alerted = F.concat("alerted", new_alerts["alert"])
            self.metrics.add(
                metrics.withColumns({"alerted": alerted, "batch_id": F.lit(batch_id)}),
                batch_id,
            )
            self.alerts.append(
                metrics.select("hour_start", F.inline(new_alerts)), batch_id
            )

    def _changed_hours(self, batch_id: int) -> Column:
        if not batch_id:
            return F.lit(True)
        bin_hours, match_hours = (
            table.changes(batch_id + 1, since=batch_id).select("hour")
            for table in (self.bins, self.matcher.hourly)
        )
        return build_range_filter(bin_hours.union(match_hours), "hour")

    def _measure(self, hour_filter: Column, batch_id: int) -> DataFrame:
        counts = self.bins.read(batch_id + 1, hour_filter)
        scores = population_stability_index(
            counts, self.baseline.counts, on=["feature"], by=["hour"]
        )
        is_class_dist = F.col("feature") == CLASS_DISTRIBUTION
        drift = scores.groupBy("hour").agg(
            F.max("count").alias("predictions"),
            F.max(F.when(~is_class_dist, F.col("drift_score"))).alias(
                "data_drift_score"
            ),
            F.max(F.when(is_class_dist, F.col("drift_score"))).alias(
                "prediction_drift_score"
            ),
        )
        matches = self.matcher.hourly.read(batch_id + 1, hour_filter)
        previous_alerts = self.metrics.read(batch_id, hour_filter).select(
            "hour", "alerted"
        )
        joined = drift.join(matches, "hour", "left").join(
            previous_alerts, "hour", "left"
        )
        return joined.withColumns(
            {
                "hour_start": from_epoch_hour("hour"),
                "accuracy": F.try_divide("correct", "matched"),
                "alerted": F.coalesce("alerted", F.array()),
            }
        )

    @staticmethod
    def _new_alerts() -> Column:
        """Build an array of alerts for an hour's threshold breaches, except any already raised."""
        alerts = []
        for alert, (score_col, threshold) in ALERTS.items():
            is_new = (F.col(score_col) > threshold) & ~F.array_contains(
                "alerted", alert
            )
            details = F.col(score_col).alias("drift_score"), F.lit(threshold).alias(
                "limit"
            )
            alerts.append(
                F.when(is_new, F.struct(F.lit(alert).alias("alert"), *details))
            )
        return F.array_compact(F.array(*alerts))


def _load_pinned_baseline(
    spark: SparkSession, data_dir: str, folder: str, baseline_dir: str | None
) -> Baseline:
    """Load the baseline, pinning it on first use because the stored counters depend on it."""
    pinned_path = f"{folder}/monitored_baseline"
    if not filesystem.is_committed(spark, pinned_path):
        if baseline_dir:
            Baseline.load(spark, baseline_dir).save(pinned_path)
        else:
            Baseline.fit(read_table(spark, data_dir, "subscribers")).save(pinned_path)
    return Baseline.load(spark, pinned_path)


def hourly_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Monitor the served model by the hour: accuracy, data drift, prediction drift and alerts.

    Traffic is compared with the baseline saved by the churn cycle in ``baseline_dir``, or by
    default with one fitted on ``subscribers``. Alerts are appended to the ``alerts`` table.
    """
    folder = output_folder(spark, output_dir)
    monitor = HourlyMonitor(
        spark, folder, _load_pinned_baseline(spark, data_dir, folder, baseline_dir)
    )
    events = read_events(spark, data_dir, CHURN_NUMERIC_FEATURES)
    run_stream(events, monitor.process, folder, "monitor", every)
    alert_flags = {
        alert.lower(): F.coalesce(F.col(score_col) > threshold, F.lit(False))
        for alert, (score_col, threshold) in ALERTS.items()
    }
    return (
        monitor.metrics.read()
        .drop("hour", "alerted", "batch_id")
        .withColumns(alert_flags)
    )


def log_monitoring_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the monitor and log its metrics to a run in the tracking store.

    The step is the number of hours since the Unix epoch. The monitoring run appears alongside the
    training runs in the history, where ``drift_alerts`` reads its latest hour. Corrected hours are
    logged again; the result contains the latest value per metric and step.
    """
    store = TrackingStore(spark, output_folder(spark, output_dir))
    hourly_metrics = hourly_monitor_stream(spark, data_dir, store.folder)
    step = to_epoch_hour("hour_start").alias("step")
    metric_cols = ["accuracy", *(score_col for score_col, _ in ALERTS.values())]
    series = hourly_metrics.unpivot(
        step, metric_cols, "metric_key", "metric_value"
    ).dropna()
    run = Run("model_monitoring", "hourly_monitor", params={}, data_version="live")
    store.log_series(run.run_id, series)
    store.record_run(run, metrics={})
    run_metrics = store.table("run_metrics").filter(F.col("run_id") == run.run_id)
    latest = keep_last(run_metrics, ["metric_key", "step"], ["logged_at"])
    return latest.select("metric_key", "step", "metric_value")
