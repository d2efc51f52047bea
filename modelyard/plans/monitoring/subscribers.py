"""Subscriber-level prediction log reports. The log may be heavily skewed by one guest account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.duplicates import keep_first, keep_last
from modelyard.operators.missing import nans_to_null
from modelyard.operators.ordering import top_rows, with_previous
from modelyard.sources.tables import read_table

_TIME_ORDER_COLUMNS = ("predicted_at", "prediction_id")


def first_prediction_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's earliest prediction. Null subscriber IDs form a single group."""
    log_df = read_table(spark, data_dir, "prediction_log").select(
        "prediction_id",
        "subscriber_id",
        "model_version",
        "predicted_at",
        "score",
        "prediction",
    )
    return keep_first(log_df, ["subscriber_id"], _TIME_ORDER_COLUMNS)


def _read_subscriber_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log").filter(
        F.col("subscriber_id").isNotNull()
    )
    return nans_to_null(log_df.select("subscriber_id", *_TIME_ORDER_COLUMNS, *columns))


def top_churn_risks(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` subscribers by latest churn score, to prioritise outreach."""
    latest_df = keep_last(
        _read_subscriber_predictions(spark, data_dir, "score"),
        ["subscriber_id"],
        _TIME_ORDER_COLUMNS,
    )
    risk_order = [F.desc_nulls_last("score"), F.asc("subscriber_id")]
    top_df = top_rows(latest_df, count, risk_order, rank="risk_rank")
    return top_df.select(
        "subscriber_id", "risk_rank", "prediction_id", "predicted_at", "score"
    )


def subscriber_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with the subscriber's previous score and a class change flag."""
    lag_columns = ["score", "prediction"]
    predictions_df = _read_subscriber_predictions(
        spark, data_dir, *lag_columns
    ).distinct()
    lagged_df = with_previous(
        predictions_df, lag_columns, by=["subscriber_id"], order_by=_TIME_ORDER_COLUMNS
    )
    is_flipped = F.coalesce(
        F.col("prediction") != F.col("previous_prediction"), F.lit(False)
    )
    return lagged_df.select(
        "prediction_id",
        "subscriber_id",
        "score",
        "previous_score",
        is_flipped.alias("flipped"),
    )
