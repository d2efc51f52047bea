"""Batch scoring of subscribers and re-evaluation of stored models on labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.draws import KeyedRandom
from modelyard.functions.numeric import sigmoid
from modelyard.functions.rules import churn_log_odds
from modelyard.models.linear import predict_with_models
from modelyard.operators.metrics import BINARY_METRICS, binary_metrics
from modelyard.sources.csv_files import read_parquet_or_csv
from modelyard.sources.tables import read_table, table_path
from modelyard.tracking.history import active, get_best_runs
from modelyard.tracking.loading import linear_model_from_run, with_linear_model
from modelyard.workspace import create_local_df

_SCORE_SCHEMA = "run_id string, probability double, prediction int"


def churn_risk_score(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Compute each subscriber's rule-based churn risk and sample a reproducible label from it.

    These synthetic labels have a known generating process, so training and monitoring can be
    tested before real labels exist.
    """
    log_odds = churn_log_odds()
    sampled_label = KeyedRandom(["subscriber_id"], seed).bernoulli(
        "churn", sigmoid(log_odds)
    )
    return read_table(spark, data_dir, "subscribers").select(
        "subscriber_id",
        F.round(log_odds, 9).alias("log_odds"),
        sigmoid(log_odds).alias("probability"),
        sampled_label.alias("drawn_label"),
    )


def _get_best_linear_runs(spark: SparkSession, data_dir: str, count: int) -> list[Row]:
    runs = with_linear_model(active(read_table(spark, data_dir, "training_runs")))
    candidate_runs = runs.select("run_id", "start_time", "intercept", "weights")
    metrics_df = read_table(spark, data_dir, "run_metrics")
    return get_best_runs(candidate_runs, metrics_df, "test_accuracy", count).collect()


def best_model_batch_score(
    spark: SparkSession,
    data_dir: str,
    input_path: str | None = None,
    key: str = "subscriber_id",
) -> DataFrame:
    """Score a table using the logged linear model with the highest test accuracy.

    ``input_path`` points to Parquet or CSV data and defaults to the subscribers table. The output
    includes the ``key`` column, or all input columns if ``key`` is absent. Returns an empty
    DataFrame if no evaluated model exists.
    """
    input_df = read_parquet_or_csv(
        spark, input_path or table_path(data_dir, "subscribers")
    )
    passthrough_cols = [key] if key in input_df.columns else input_df.columns
    best_runs = _get_best_linear_runs(spark, data_dir, 1)
    if not best_runs:
        return create_local_df(
            spark,
            [],
            f"{input_df.select(passthrough_cols).schema.toDDL()}, {_SCORE_SCHEMA}",
        )
    scored_df = linear_model_from_run(best_runs[0]).score(input_df)
    return scored_df.select(
        *passthrough_cols,
        F.lit(best_runs[0].run_id).alias("run_id"),
        "probability",
        "prediction",
    )


def revalidate_top_runs(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Re-evaluate the top ``count`` logged linear models on the same subscribers.

    Each run used its own holdout set, so the logged accuracies are not directly comparable.
    All models are applied in one pass.
    """
    runs = _get_best_linear_runs(spark, data_dir, count)
    run_records = (
        {
            "model_index": index,
            "run_id": run.run_id,
            "logged_accuracy": run.test_accuracy,
        }
        for index, run in enumerate(runs)
    )
    ranking_df = create_local_df(
        spark, run_records, "model_index int, run_id string, logged_accuracy double"
    )
    subscribers = read_table(spark, data_dir, "subscribers")
    scored_df = predict_with_models(
        subscribers, [linear_model_from_run(run) for run in runs]
    )
    metrics_df = binary_metrics(scored_df, "churn", by=["model_index"])
    metric_cols = ["scored_rows", *BINARY_METRICS]
    report_df = ranking_df.join(metrics_df, "model_index", "left").fillna(
        0, metric_cols
    )
    return report_df.select("run_id", "logged_accuracy", *metric_cols)
