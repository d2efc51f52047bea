"""Training pipelines for bank customer churn models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.coefficients import logistic_coefficients
from modelyard.models.learners import TrainingLimits, classifier, logistic_regression
from modelyard.models.recipe import TrainingRecipe
from modelyard.operators.columns import columns_except, text_columns
from modelyard.operators.encoding import encode, fit_vocabulary
from modelyard.operators.metrics import BINARY_METRICS, classification_scores
from modelyard.operators.missing import drop_missing
from modelyard.operators.splitting import split_rows
from modelyard.plans.bank.feature_store import (
    CODES,
    FEATURE_TABLE,
    FIXED_CODES,
    bank_feature_store,
    with_fixed_codes,
)
from modelyard.plans.results import empty_without_training_rows
from modelyard.sources.tables import read_companion, read_table
from modelyard.tracking.loading import load_model
from modelyard.tracking.store import TrackingStore, read_registry
from modelyard.tracking.trials import Experiment
from modelyard.workspace import materialize, output_folder

EXPERIMENT = "bank_exits"

NUMERIC_FEATURES = (
    "credit_score",
    "age",
    "tenure",
    "balance",
    "products",
    "has_card",
    "is_active",
    "salary",
)

_REPORT_SCHEMA = """
    row_no bigint, split string, exited bigint, prediction int,
    accuracy double, precision double, recall double, f1 double
"""


def _filter_labelled(customers: DataFrame) -> DataFrame:
    return drop_missing(customers).filter(F.col("exited").isin(0, 1))


def _load_encoded_examples(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled rows with remaining string columns encoded, and the full vocabulary."""
    df = _filter_labelled(read_table(spark, data_dir, table_name))
    string_cols = text_columns(df)
    vocabulary = fit_vocabulary(df, string_cols)
    if string_cols:
        vocabulary = materialize(vocabulary)
        df = encode(df, vocabulary, string_cols)
    stored_vocabulary = read_companion(spark, data_dir, table_name, CODES)
    return df, (
        vocabulary
        if stored_vocabulary is None
        else vocabulary.unionByName(stored_vocabulary)
    )


def train_exit_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table_name: str = FEATURE_TABLE,
    model_type: str = "RandomForest",
    feature_count: int = 10,
    max_depth: int = TrainingLimits.max_depth,
    max_bins: int = TrainingLimits.max_bins,
    max_iterations: int = TrainingLimits.max_iterations,
    landmarks: int = TrainingLimits.landmarks,
) -> DataFrame:
    """Train a classifier on the top features of a stored feature table and log the run.

    ``model_type`` is RandomForest, LogisticRegression or SVC. Feature selection uses only the
    training set. The model is saved with the table's vocabulary so it can score raw customer
    records. Raises an error if the table has no labelled rows.
    """
    learner = classifier(
        model_type, TrainingLimits(max_depth, max_bins, max_iterations, landmarks)
    )
    encoded_df, vocabulary = _load_encoded_examples(spark, data_dir, table_name)
    feature_cols = columns_except(encoded_df, "row_no", "exited")
    recipe = TrainingRecipe(
        feature_cols, "exited", learner, keep_best=feature_count, vocabulary=vocabulary
    )
    store = TrackingStore(spark, output_dir)
    experiment = Experiment(
        store, EXPERIMENT, split_rows(encoded_df, ["row_no"]), classification_scores
    )
    return experiment.run("best_features", recipe).report(*BINARY_METRICS)


@empty_without_training_rows(_REPORT_SCHEMA)
def bank_train_and_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = TrainingLimits.max_depth,
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Build the feature table, train a random forest on its top ten features and log the run."""
    output_path = output_folder(spark, output_dir)
    bank_feature_store(spark, data_dir, output_path)
    return train_exit_classifier(
        spark, output_path, output_path, max_depth=max_depth, max_bins=max_bins
    )


@empty_without_training_rows(
    "row_no bigint, split string, exited bigint, probability double, prediction int, "
    "model_version bigint"
)
def bank_train_register_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "my_model",
) -> DataFrame:
    """Train and register a logistic regression, then score all customers with that version.

    The model is loaded by its registry URI, as a downstream consumer would load it.
    Unlabelled customers are assigned to the ``serve`` split.
    """
    feature_cols = [*NUMERIC_FEATURES, *FIXED_CODES]
    customers = with_fixed_codes(read_table(spark, data_dir, "bank_customers"))
    valid_df = drop_missing(
        customers.select("row_no", *feature_cols, "exited"), feature_cols
    )
    split = split_rows(_filter_labelled(valid_df), ["row_no"])

    store = TrackingStore(
        spark, output_folder(spark, output_dir), read_registry(spark, data_dir)
    )
    experiment = Experiment(
        store, EXPERIMENT, split, classification_scores, score_training=False
    )
    trial = experiment.run(
        "daily", TrainingRecipe(feature_cols, "exited", logistic_regression())
    )
    version = store.register(
        trial.run, model_name, tags={"trigger": "daily", "label": "exited"}
    )

    serving_model = load_model(spark, store.folder, version.model_uri).model
    unlabelled_df = valid_df.filter(
        F.col("exited").isNull() | ~F.col("exited").isin(0, 1)
    )
    combined_df = split.rows.unionByName(
        unlabelled_df.withColumn("split", F.lit("serve"))
    )
    scored_df = serving_model.score(combined_df).withColumn(
        "model_version", F.lit(version.number).cast("long")
    )
    return scored_df.select(
        "row_no", "split", "exited", "probability", "prediction", "model_version"
    )


def bank_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's coefficient: the change in churn log-odds per unscaled unit."""
    customers = read_table(spark, data_dir, "bank_customers")
    labelled_df = _filter_labelled(
        customers.select("row_no", *NUMERIC_FEATURES, "exited")
    )
    return logistic_coefficients(
        labelled_df, ["row_no"], NUMERIC_FEATURES, "exited"
    ).drop("exited")
