"""Readers that deduplicate the prediction log and apply corrections from the outcome feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.expressions import ColumnOrName
from modelyard.operators.duplicates import keep_last
from modelyard.sources.tables import read_table


def deduplicate_predictions(log_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``prediction_id`` and ``columns``, deduplicated by ``prediction_id``.

    Redelivered records are exact duplicates, so only the requested columns need to be shuffled.
    """
    return log_df.select("prediction_id", *columns).dropDuplicates(["prediction_id"])


def read_predictions(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read the ``prediction_log`` table and apply :func:`deduplicate_predictions`."""
    return deduplicate_predictions(
        read_table(spark, data_dir, "prediction_log"), *columns
    )


def get_latest_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the latest non-null outcome per prediction, breaking ties by the larger outcome."""
    non_null_df = outcomes_df.dropna(subset=["outcome"])
    return keep_last(non_null_df, ["prediction_id"], ["observed_at", "outcome"])


def read_with_outcomes(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Left-join :func:`read_predictions` to the latest ``outcome`` and ``observed_at``, if any."""
    outcomes_df = get_latest_outcomes(
        read_table(spark, data_dir, "prediction_outcomes")
    )
    return read_predictions(spark, data_dir, *columns).join(
        outcomes_df, "prediction_id", "left"
    )
