"""Preprocessing and feature engineering for churn models."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import nan_to_null
from modelyard.models.preparation import MinMaxScaling, OutlierImputer, one_hot_flags
from modelyard.operators.columns import unpivot_features
from modelyard.operators.missing import drop_missing, fill_constant, fill_mean
from modelyard.operators.outliers import quartile_fences
from modelyard.operators.splitting import TEST, TRAIN, split_rows
from modelyard.operators.statistics import summarise_features
from modelyard.schemas import CHURN_FEATURES, CHURN_NUMERIC_FEATURES
from modelyard.sources.tables import read_table, replace_table
from modelyard.workspace import output_folder

# Known levels of the two non-binary categorical features. They are hardcoded to keep the feature
# table's schema stable when a level is absent from a day's data.
CODE_LEVELS = {"contract_type": (0, 1, 2), "payment_method": (0, 1, 2, 3)}


def labelled_subscribers(subscribers: DataFrame) -> DataFrame:
    """Select the key, features and label of subscribers whose churn label is 0 or 1."""
    labelled_df = subscribers.filter(F.col("churn").isin(0, 1))
    return labelled_df.select("subscriber_id", *CHURN_FEATURES, "churn")


def scaling_stages(if_constant: float | None = None) -> list[Estimator]:
    """Return the outlier imputation and min-max scaling stages.

    Outliers in ``total_charges`` are imputed first, as they would compress the other scaled values.
    """
    return [
        OutlierImputer(["total_charges"]),
        MinMaxScaling(CHURN_NUMERIC_FEATURES, if_constant),
    ]


def interaction_stage() -> Transformer:
    """Return a stage that adds two interaction features. Numeric inputs must already be scaled."""
    return SQLTransformer(statement="""
            SELECT *,
                   tenure * contract_type AS tenure_contract,
                   try_divide(monthly_charges, total_charges + 1) AS charges_ratio
            FROM __THIS__
        """)


def churn_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the churn feature table: impute outliers, scale, add interactions and one-hot encode.

    Writes the intermediate scaled data to ``churn_scaled`` and the result to ``churn_features``.
    """
    output_path = output_folder(spark, output_dir)
    subscribers = read_table(spark, data_dir, "subscribers")
    scaling_model = Pipeline(stages=scaling_stages()).fit(subscribers)
    transformed_df = scaling_model.transform(subscribers).select(subscribers.columns)
    scaled_df = replace_table(transformed_df, output_path, "churn_scaled")
    feature_pipeline = PipelineModel([interaction_stage(), one_hot_flags(CODE_LEVELS)])
    return replace_table(
        feature_pipeline.transform(scaled_df), output_path, "churn_features"
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute selected columns with zero or the mean, then drop rows that still have missing values."""
    subscribers = read_table(spark, data_dir, "subscribers")
    zero_filled_df = fill_constant(
        subscribers, {"total_charges": 0, "tech_support": 0, "online_backup": 0}
    )
    return drop_missing(fill_mean(zero_filled_df, ["age", "tenure", "monthly_charges"]))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per numeric feature in two passes, using approximate IQR fences."""
    subscribers = read_table(spark, data_dir, "subscribers")
    unpivoted_df = unpivot_features(subscribers, CHURN_NUMERIC_FEATURES)
    fences_df = quartile_fences(unpivoted_df, "value", ["feature"], exact=False).drop(
        "median_value"
    )
    fences_by_feature = {row.feature: row.asDict() for row in fences_df.collect()}

    def build_outlier_aggs(feature: str) -> list[Column]:
        value = nan_to_null(feature)
        fences = fences_by_feature.get(feature, {})
        bounds = ("q1", "q3", "lower_fence", "upper_fence")
        return [
            F.count(value).alias("value_count"),
            *(F.lit(fences.get(bound)).cast("double").alias(bound) for bound in bounds),
            F.count_if(value < fences.get("lower_fence")).alias("below_count"),
            F.count_if(value > fences.get("upper_fence")).alias("above_count"),
        ]

    return summarise_features(subscribers, CHURN_NUMERIC_FEATURES, build_outlier_aggs)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Write a deterministic split of the subscribers to ``churn_train`` and ``churn_test``."""
    output_path = output_folder(spark, output_dir)
    subscribers = read_table(spark, data_dir, "subscribers")
    split = split_rows(subscribers, ["subscriber_id"], test_share, seed)
    train_df = replace_table(split.train, output_path, "churn_train").withColumn(
        "split", F.lit(TRAIN)
    )
    test_df = replace_table(split.test, output_path, "churn_test").withColumn(
        "split", F.lit(TEST)
    )
    return train_df.union(test_df).select("subscriber_id", "split", "churn")
