"""Validation of models, loaded by URI, on labelled holdout sets."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.learners import TrainingLimits
from modelyard.operators.metrics import BINARY_METRICS, binary_metrics
from modelyard.operators.splitting import TRAIN
from modelyard.plans.churn.training import (
    EXPERIMENT,
    split_complete_cases,
    build_forest_recipe,
)
from modelyard.plans.results import empty_without_training_rows
from modelyard.schemas import CHURN_CATEGORICAL_FEATURES, CHURN_MODEL
from modelyard.sources.csv_files import write_csv
from modelyard.sources.tables import read_table
from modelyard.tracking.loading import (
    ResolvedModel,
    find_linear_model,
    find_model,
    load_model,
    read_inputs,
)
from modelyard.tracking.registry import PRODUCTION, gate_scores
from modelyard.tracking.store import TrackingStore
from modelyard.tracking.trials import Experiment
from modelyard.workspace import create_local_df, materialize, output_folder

logger = logging.getLogger(__name__)

_PRODUCTION_MODEL_URI = f"models:/{CHURN_MODEL}/{PRODUCTION}"

_REPORT_METRICS = ("accuracy", "precision", "recall", "f1_score")

_SEGMENT_SCHEMA = """
    feature string, segment string, scored_rows bigint, skipped_rows bigint,
    accuracy double, precision double, recall double, f1 double
"""

_REPORT_SCHEMA = """
    run_id string, model_version bigint, scored_rows bigint, skipped_rows bigint,
    accuracy double, precision double, recall double, f1_score double
"""


def _evaluate_and_report(
    resolved: ResolvedModel, scored_df: DataFrame, label: str, output_dir: str
) -> DataFrame:
    """Evaluate the predictions, log the metrics to the model's run and write the CSV reports."""
    spark = scored_df.sparkSession
    metrics = binary_metrics(scored_df, label).first().asDict()
    test_metrics = {f"test_{name}": metrics[name] for name in BINARY_METRICS}
    TrackingStore(spark, output_dir).log_metrics(resolved.run_id, test_metrics)

    model_metadata = {
        "run_id": resolved.run_id,
        "model_version": resolved.model_version,
    }
    record = {**model_metadata, **metrics, "f1_score": metrics["f1"]}
    report_df = create_local_df(spark, [record], _REPORT_SCHEMA)
    write_csv(report_df, f"{output_dir}/validation_report.csv")
    write_csv(
        report_df.select(*_REPORT_METRICS), f"{output_dir}/validation_metrics.csv"
    )
    return report_df


def _with_summary_columns(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the values of a single-row summary to ``df`` as literal columns."""
    typed_values = zip(summary_df.dtypes, summary_df.first())
    return df.withColumns(
        {name: F.lit(value).cast(dtype) for (name, dtype), value in typed_values}
    )


def validate_model(
    spark: SparkSession,
    data_dir: str,
    model_uri: str,
    holdout_path: str,
    output_dir: str,
    label: str = "target",
    multiline: bool = False,
) -> DataFrame:
    """Evaluate the binary classifier at ``model_uri`` on a labelled CSV or Parquet holdout set.

    Nothing is refitted. Raises an error if the URI cannot be resolved or the holdout set lacks the
    label or an input column. The four ``test_*`` metrics are logged to the model's run in
    ``output_dir``. They are also written there as ``validation_metrics.csv`` (metrics only) and
    ``validation_report.csv`` (with the run ID, model version and row counts).
    """
    resolved = load_model(spark, data_dir, model_uri)
    holdout_df = read_inputs(spark, holdout_path, resolved.model, label, multiline)
    return _evaluate_and_report(
        resolved, resolved.model.score(holdout_df), label, output_dir
    )


def validate_on_subscribers(
    spark: SparkSession, data_dir: str, model_dir: str, model_uri: str
) -> DataFrame:
    """Validate a model from the store at ``model_dir`` on all subscribers and return predictions.

    The model's version and its metrics are repeated on every row.
    """
    resolved = load_model(spark, model_dir, model_uri)
    scored_df = resolved.model.score(read_table(spark, data_dir, "subscribers"))
    predictions = materialize(scored_df.select("subscriber_id", "churn", "prediction"))
    report_df = _evaluate_and_report(resolved, predictions, "churn", model_dir)
    return _with_summary_columns(
        predictions, report_df.select("model_version", "scored_rows", *_REPORT_METRICS)
    )


@empty_without_training_rows(
    "subscriber_id bigint, split string, target bigint, prediction_before int, prediction int, "
    "accuracy double, precision double, recall double, f1_score double"
)
def validate_saved_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = TrainingLimits.max_depth,
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Train and save a random forest pipeline, reload it by URI and validate it on a holdout CSV.

    This simulates the handoff between training and validation jobs. The raw test set is written to
    ``holdout.csv``, and the reloaded model's predictions on that file are returned alongside the
    original model's.
    """
    store = TrackingStore(spark, output_folder(spark, output_dir))
    split = split_complete_cases(read_table(spark, data_dir, "subscribers"))
    experiment = Experiment(store, EXPERIMENT, split, gate_scores, score_training=False)
    trial = experiment.run(
        "forest_for_validation", build_forest_recipe(max_depth, max_bins)
    )
    holdout_path = f"{store.folder}/holdout.csv"
    write_csv(split.test.withColumnRenamed("churn", "target"), holdout_path)

    resolved = load_model(spark, store.folder, trial.run.model_uri)
    scored_df = resolved.model.score(
        read_inputs(spark, holdout_path, resolved.model, "target")
    )
    reloaded_predictions = materialize(
        scored_df.select(F.col("subscriber_id").cast("long"), "target", "prediction")
    )
    report_df = _evaluate_and_report(
        resolved, reloaded_predictions, "target", store.folder
    )

    base_cols = ["subscriber_id", "split", F.col("churn").alias("target")]
    original_predictions = trial.predictions.select(
        *base_cols, F.col("prediction").alias("prediction_before")
    )
    test_df = original_predictions.join(
        reloaded_predictions.drop("target"), "subscriber_id"
    )
    train_df = split.train.withColumn("split", F.lit(TRAIN)).select(base_cols)
    combined_df = test_df.unionByName(train_df, allowMissingColumns=True)
    return _with_summary_columns(combined_df, report_df.select(*_REPORT_METRICS))


def holdout_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the production linear churn model on all subscribers.

    Returns an empty DataFrame if there is no such model.
    """
    resolved = find_linear_model(spark, data_dir, _PRODUCTION_MODEL_URI)
    if resolved is None:
        return create_local_df(spark, [], _REPORT_SCHEMA)
    scored_df = resolved.model.score(read_table(spark, data_dir, "subscribers"))
    return _evaluate_and_report(
        resolved, scored_df, "churn", output_folder(spark, output_dir)
    )


def holdout_metrics_by_segment(
    spark: SparkSession,
    data_dir: str,
    segment_by: Sequence[str] = CHURN_CATEGORICAL_FEATURES,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the production model's metrics for each value of the ``segment_by`` columns.

    Good overall metrics can hide segments where the model performs poorly. The model may be of
    any type and is loaded from the store at ``model_dir``, which defaults to ``data_dir``.
    Logs a warning and returns an empty DataFrame if no model is found.
    """
    resolved = find_model(spark, model_dir or data_dir, _PRODUCTION_MODEL_URI)
    if resolved is None:
        logger.warning(
            "%s leads to no model in %s", _PRODUCTION_MODEL_URI, model_dir or data_dir
        )
        return create_local_df(spark, [], _SEGMENT_SCHEMA)
    scored_df = resolved.model.score(read_table(spark, data_dir, "subscribers"))
    segment_cols = [F.col(name).cast("string").alias(name) for name in segment_by]
    segments_df = scored_df.unpivot(
        ["churn", "prediction"], segment_cols, "feature", "segment"
    )
    metrics_df = binary_metrics(segments_df, "churn", by=["feature", "segment"])
    return metrics_df.select(
        "feature", "segment", "scored_rows", "skipped_rows", *BINARY_METRICS
    )
