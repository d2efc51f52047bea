"""Resolve model URIs and load the models for scoring."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard import filesystem
from modelyard.models.foreign import ExternalModel, load_external_model
from modelyard.models.forest import StoredForest
from modelyard.models.linear import LinearModel
from modelyard.models.signature import build_double_signature
from modelyard.models.trained import TrainedModel
from modelyard.operators.columns import require_columns
from modelyard.schemas import CHURN_FEATURES
from modelyard.sources.csv_files import read_parquet_or_csv
from modelyard.sources.tables import read_table
from modelyard.tracking.addresses import resolve_model_uri
from modelyard.tracking.records import DATA_VERSION_TAG
from modelyard.tracking.store import artifact_folder, read_registry

Scorer = ExternalModel | LinearModel | StoredForest | TrainedModel


class UnknownModelError(LookupError):
    """Raised when a URI does not resolve to a loadable model."""


@dataclass(frozen=True)
class ResolvedModel:
    """A loaded model with its run ID and version. The version is ``None`` for ``runs:/`` URIs."""

    run_id: str
    model_version: int | None
    model: Scorer


def with_linear_model(runs: DataFrame) -> DataFrame:
    """Return the runs that have a linear model."""
    return runs.filter(F.col("intercept").isNotNull() & F.col("weights").isNotNull())


def linear_model_from_run(run: Row) -> LinearModel:
    """Build a linear churn model from a run's intercept and weights."""
    return LinearModel(run.intercept, run.weights, CHURN_FEATURES)


def with_forest(runs: DataFrame) -> DataFrame:
    """Return the runs that have a forest model."""
    return runs.filter(F.size("trees") > 0)


def filter_runs_with_model(runs: DataFrame) -> DataFrame:
    """Return the runs with an inline model or a model artifact saved by this library's jobs."""
    is_linear = F.col("intercept").isNotNull() & F.col("weights").isNotNull()
    has_artifact = (
        F.col("model_path").isNotNull() & F.col("tags")[DATA_VERSION_TAG].isNotNull()
    )
    return runs.filter(is_linear | (F.size("trees") > 0) | has_artifact)


def _iter_run_models(spark: SparkSession, folder: str, run: Row) -> Iterator[Scorer]:
    if run.intercept is not None and run.weights is not None:
        yield linear_model_from_run(run)
    if run.trees:
        yield StoredForest(run.trees, CHURN_FEATURES)
    artifact_path = f"{artifact_folder(folder, run.run_id)}/{run.model_path}"
    if filesystem.is_committed(spark, artifact_path):
        yield load_external_model(spark, artifact_path) or TrainedModel.load(
            spark, artifact_path
        )


def find_run_model(
    spark: SparkSession, folder: str, run_id: str, model_type: type = object
) -> Scorer | None:
    """Return the run's first model of type ``model_type``, or ``None`` if there is none.

    Inline linear models and forests take precedence over a saved pipeline or external model.
    """
    runs = read_table(spark, folder, "training_runs").filter(F.col("run_id") == run_id)
    run = runs.select("run_id", "model_path", "intercept", "weights", "trees").first()
    models = _iter_run_models(spark, folder, run) if run else ()
    return next((model for model in models if isinstance(model, model_type)), None)


def find_model(
    spark: SparkSession, folder: str, model_uri: str, model_type: type = object
) -> ResolvedModel | None:
    """Load a model by URI from the registry and runs in ``folder``, or return ``None``."""
    runs = read_table(spark, folder, "training_runs")
    target = resolve_model_uri(model_uri, read_registry(spark, folder), runs).first()
    model = target and find_run_model(spark, folder, target.run_id, model_type)
    return model and ResolvedModel(target.run_id, target.model_version, model)


def find_linear_model(
    spark: SparkSession, folder: str, model_uri: str
) -> ResolvedModel | None:
    """Like :func:`find_model`, but return ``None`` unless a linear model is found."""
    return find_model(spark, folder, model_uri, LinearModel)


def load_model(
    spark: SparkSession, folder: str, model_uri: str, model_type: type = object
) -> ResolvedModel:
    """Like :func:`find_model`, but raise :class:`UnknownModelError` if no model is found."""
    resolved = find_model(spark, folder, model_uri, model_type)
    if resolved is None:
        raise UnknownModelError(f"{model_uri} leads to no model in {folder}")
    return resolved


def read_inputs(
    spark: SparkSession,
    path: str,
    model: Scorer,
    label: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read Parquet or CSV data for scoring, requiring the model's input columns and ``label``.

    The model signature supplies the CSV column types, so files are read only once. Schema
    inference is needed only for models that accept features as either strings or encoded values.
    """
    required_schema = StructType(
        [*model.signature, *build_double_signature([label] if label else [])]
    )
    infer_schema = isinstance(model, TrainedModel) and model.vocabulary is not None
    df = read_parquet_or_csv(
        spark, path, None if infer_schema else required_schema, multiline
    )
    require_columns(df, required_schema.names)
    return df
