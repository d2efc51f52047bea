"""Categorical encoding and feature matrix assembly for the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.expressions import count_true
from modelyard.operators.columns import (
    columns_except,
    drop_columns,
    feature_array,
    text_columns,
)
from modelyard.operators.encoding import (
    UNKNOWN_CODE,
    encode,
    fit_vocabulary,
    with_codes,
    with_one_hot_flags,
)
from modelyard.operators.missing import drop_missing
from modelyard.operators.selection import select_top_features
from modelyard.sources.tables import read_table, replace_table
from modelyard.workspace import materialize, output_folder


def surname_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode surnames in sorted order. The vocabulary size grows with the table."""
    names = read_table(spark, data_dir, "bank_customers").select("row_no", "surname")
    return with_codes(
        names, materialize(fit_vocabulary(names, ["surname"])), ["surname"]
    )


def bank_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode geography, gender and card tier using the categories found in the data."""
    columns = ["geography", "gender", "card_tier"]
    customers = read_table(spark, data_dir, "bank_customers").select("row_no", *columns)
    vocabulary = materialize(fit_vocabulary(customers, columns))
    return with_one_hot_flags(customers, vocabulary, columns).drop(*columns)


def encode_with_saved_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on labelled customers, then encode the unlabelled customers.

    ``unseen_values`` counts each row's out-of-vocabulary values, which indicate that a model's
    score for that row is less reliable.
    """
    columns = ["card_tier", "branch", "joined_on"]
    customers = read_table(spark, data_dir, "bank_customers")
    is_labelled = F.col("exited").isNotNull()
    fitted = fit_vocabulary(customers.filter(is_labelled), columns)
    vocabulary = replace_table(fitted, output_folder(spark, output_dir), "vocabulary")

    unlabelled = customers.filter(~is_labelled).select("row_no", *columns)
    encoded = with_codes(unlabelled, vocabulary, columns)
    codes = {name: F.col(f"{name}_code") for name in columns}
    unseen = count_true(
        F.col(name).isNotNull() & (code == UNKNOWN_CODE) for name, code in codes.items()
    )
    return encoded.select(
        "row_no",
        *(code.alias(name) for name, code in codes.items()),
        unseen.alias("unseen_values"),
    )


def _load_encoded_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return complete, labelled customers with string columns encoded, and the feature names."""
    customers = read_table(spark, data_dir, "bank_customers")
    complete = drop_missing(drop_columns(customers, ["customer_id", "surname"]))
    string_cols = text_columns(complete)
    encoded = encode(
        complete, materialize(fit_vocabulary(complete, string_cols)), string_cols
    )
    return encoded, columns_except(encoded, "row_no", "exited")


def bank_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numeric feature matrix and labels for customers with no missing features or label.

    Feature names are stored in matrix order in the metadata of the ``features`` column.
    """
    df, features = _load_encoded_customers(spark, data_dir)
    return df.select("row_no", feature_array(features), F.col("exited").alias("label"))


def select_k_best(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Reduce the feature matrix to the ``count`` features with the highest ANOVA F scores."""
    df, features = _load_encoded_customers(spark, data_dir)
    top_features = select_top_features(df, features, "exited", count)
    feature_names = F.lit(",".join(top_features)).alias("feature_names")
    return df.select("row_no", feature_names, feature_array(top_features), "exited")
