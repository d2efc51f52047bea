"""Join streaming predictions to their outcomes, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import from_epoch_hour, to_epoch_hour
from modelyard.operators.joins import build_range_filter, salted_join
from modelyard.schemas import PREDICTION_LOG, PREDICTION_OUTCOMES
from modelyard.streaming.runner import deduplicate_stream, read_stream, run_stream
from modelyard.streaming.sinks import MergedTable, merge_sum
from modelyard.workspace import output_folder

_PREDICTION_COLUMNS = ("prediction_id", "predicted_at", "prediction")
_OUTCOME_COLUMNS = ("prediction_id", "observed_at", "outcome")

_EVENT_SCHEMA = """
    prediction_id bigint, predicted_at timestamp_ntz, prediction bigint,
    observed_at timestamp_ntz, outcome bigint
"""
_MATCH_SCHEMA = "hour bigint, matched bigint, correct bigint"


def read_events(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ()
) -> DataFrame:
    """Union deduplicated predictions and non-null outcomes so that they share one checkpoint."""
    log = read_stream(spark, data_dir, "prediction_log", PREDICTION_LOG)
    outcomes = read_stream(
        spark, data_dir, "prediction_outcomes", PREDICTION_OUTCOMES
    ).dropna()
    predictions = deduplicate_stream(
        log.select(*_PREDICTION_COLUMNS, *features), "prediction_id"
    )
    return predictions.unionByName(outcomes, allowMissingColumns=True)


def filter_predictions(events: DataFrame) -> DataFrame:
    """Return only the prediction events."""
    return events.dropna(subset=["predicted_at"])


class OutcomeMatcher:
    """Maintains counts of matched and correct predictions by prediction hour.

    Each prediction is matched to its latest outcome, with ties going to the larger value. If
    ``max_delay`` is set, only outcomes observed within that interval after the prediction are
    eligible. Events are stored sorted by ID, and each batch reads only the ID ranges it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta | None = None
    ) -> None:
        self.max_delay = max_delay
        dedup = methodcaller("distinct")
        self.events = MergedTable(
            spark, f"{folder}/events", _EVENT_SCHEMA, dedup, ["prediction_id"]
        )
        self.hourly = MergedTable(
            spark, f"{folder}/hourly", _MATCH_SCHEMA, merge_sum(["hour"])
        )

    def record(self, events: DataFrame, batch_id: int) -> None:
        """Store a batch of events and apply the resulting deltas to the hourly counts."""
        self.events.add(events, batch_id)
        self.hourly.add(self._corrections(self._pairs(events, batch_id)), batch_id)

    def _pairs(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Join new and stored outcomes to their predictions within the batch's ID ranges."""
        stored = self.events.changes(batch_id)
        combined = events.select(stored.columns).withColumn("is_old", F.lit(False))
        if batch_id:
            in_range = stored.filter(build_range_filter(events, "prediction_id"))
            combined = combined.union(in_range.withColumn("is_old", F.lit(True)))
        is_old = F.col("is_old")
        return salted_join(
            combined.dropna(subset=["outcome"]).select(
                *_OUTCOME_COLUMNS, is_old.alias("old_outcome")
            ),
            filter_predictions(combined).select(
                *_PREDICTION_COLUMNS, is_old.alias("old_prediction")
            ),
            ["prediction_id"],
        )

    def _corrections(self, pairs: DataFrame) -> DataFrame:
        """Compute hourly deltas: counts over all ``pairs`` minus counts over existing pairs."""
        predicted_at = F.col("predicted_at")
        observed_at = F.col("observed_at")
        valid = pairs.dropna(subset=["prediction"])
        if self.max_delay is not None:
            valid = valid.filter(
                observed_at.between(predicted_at, predicted_at + F.lit(self.max_delay))
            )
        observation = F.struct("observed_at", "outcome")
        is_existing_pair = F.col("old_outcome") & F.col("old_prediction")
        latest_outcomes = valid.groupBy(*_PREDICTION_COLUMNS).agg(
            F.max(observation)["outcome"].alias("now"),
            F.max(F.when(is_existing_pair, observation))["outcome"].alias("before"),
        )

        def count_correct(outcome_col: str) -> Column:
            return F.count_if(F.col(outcome_col) == F.col("prediction"))

        deltas = latest_outcomes.groupBy(to_epoch_hour(predicted_at).alias("hour")).agg(
            (F.count("now") - F.count("before")).alias("matched"),
            (count_correct("now") - count_correct("before")).alias("correct"),
        )
        return deltas.filter("matched != 0 OR correct != 0")


def outcome_accuracy_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay_hours: int = 24,
) -> DataFrame:
    """Track hourly accuracy from outcomes observed within ``max_delay_hours`` of the prediction.

    The fixed delay gives every hour the same window to collect labels, which makes older and
    recent hours comparable.
    """
    folder = output_folder(spark, output_dir)
    matcher = OutcomeMatcher(
        spark, f"{folder}/timely_matches", timedelta(hours=max_delay_hours)
    )
    run_stream(
        read_events(spark, data_dir), matcher.record, folder, "timely_matches", every
    )
    return matcher.hourly.read().select(
        from_epoch_hour("hour").alias("hour_start"),
        "matched",
        "correct",
        F.try_divide("correct", "matched").alias("accuracy"),
    )
