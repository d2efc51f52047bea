"""Distribution statistics for the features in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import to_date_ntz
from modelyard.operators.columns import unpivot_features
from modelyard.operators.missing import nans_to_null
from modelyard.operators.outliers import filter_by_fences, quartile_fences
from modelyard.operators.quantiles import DECILES, approximate_quantiles
from modelyard.operators.statistics import add_missing_feature_rows, profile_features
from modelyard.schemas import CHURN_FEATURES, CHURN_NUMERIC_FEATURES
from modelyard.sources.prediction_log import read_predictions
from modelyard.workspace import materialize


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each logged feature per model version: counts, mean, standard deviation and range."""
    predictions = read_predictions(spark, data_dir, "model_version", *CHURN_FEATURES)
    return profile_features(predictions, CHURN_FEATURES, by=["model_version"])


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for the prediction log's continuous columns."""
    columns = [*CHURN_NUMERIC_FEATURES, "score"]
    predictions = materialize(
        read_predictions(spark, data_dir, *columns).select(columns)
    )
    fences = quartile_fences(
        unpivot_features(predictions, columns), "value", by=["feature"]
    )
    column_stats = add_missing_feature_rows(fences, columns).fillna({"value_count": 0})
    return column_stats.withColumnRenamed("feature", "column_name")


def approx_daily_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily deciles per numeric feature, with a rank error of at most 0.001."""
    log_date = to_date_ntz("predicted_at").alias("log_date")
    predictions = read_predictions(spark, data_dir, log_date, *CHURN_NUMERIC_FEATURES)
    unpivoted = unpivot_features(predictions, CHURN_NUMERIC_FEATURES, keep=["log_date"])
    quantiles = approximate_quantiles(
        unpivoted, "value", DECILES, by=["log_date", "feature"]
    )
    deciles = quantiles.select(
        "*", F.posexplode("quantiles").alias("position", "decile_value")
    )
    decile = (F.col("position") + 1).alias("decile")
    return deciles.select("log_date", "feature", decile, "value_count", "decile_value")


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop predictions whose total charges fall outside the IQR fences of the full log."""
    predictions = read_predictions(spark, data_dir, "subscriber_id", "total_charges")
    return filter_by_fences(materialize(nans_to_null(predictions)), "total_charges")
