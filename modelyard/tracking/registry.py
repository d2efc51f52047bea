"""Bulk model registry updates, computed across all model names at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.dates import utc_now
from modelyard.operators.joins import lookup_join, salted_join
from modelyard.operators.metrics import classification_scores
from modelyard.operators.ordering import with_row_number
from modelyard.tracking.addresses import run_model_uri
from modelyard.tracking.history import filter_finished_runs, get_latest_metric

NO_STAGE = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"

# A version is promoted to production when this metric of its run is at least the threshold.
GATE_METRIC = "f1_score"
GATE_THRESHOLD = 0.75

MODEL_URI_TAG = "address"


def gate_scores(scored: DataFrame, label: str) -> dict[str, float]:
    """Compute binary classification metrics, with F1 under the key the promotion gate expects."""
    scores = classification_scores(scored, label)
    scores[GATE_METRIC] = scores.pop("f1")
    return scores


def _with_highest_version(df: DataFrame, versions: DataFrame) -> DataFrame:
    max_versions = versions.groupBy("model_name").agg(
        F.max("model_version").alias("_highest")
    )
    return lookup_join(df, max_versions, ["model_name"])


def build_new_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Build registry rows for finished runs not yet registered under their ``registered_name``.

    Numbering continues from each model's highest version, ordered by start time and then run ID.
    """
    eligible_runs = filter_finished_runs(runs).dropna(
        subset=["model_path", "registered_name"]
    )
    pending = eligible_runs.select(
        F.col("registered_name").alias("model_name"),
        "run_id",
        run_model_uri().alias("source_uri"),
        "start_time",
        "tags",
    ).join(
        versions.select("model_name", "run_id").distinct(),
        ["model_name", "run_id"],
        "anti",
    )
    numbered = with_row_number(
        pending, "_place", by=["model_name"], order_by=["start_time", "run_id"]
    )
    return _with_highest_version(numbered, versions).select(
        "model_name",
        (F.zeroifnull("_highest") + F.col("_place")).alias("model_version"),
        "run_id",
        "source_uri",
        F.lit(NO_STAGE).alias("stage"),
        utc_now().alias("created_at"),
        "tags",
    )


def get_highest_version(versions: DataFrame, model_name: str) -> int:
    """Return the highest version of ``model_name``, or 0 if it has none."""
    model_versions = versions.filter(F.col("model_name") == model_name)
    return model_versions.agg(F.zeroifnull(F.max("model_version"))).first()[0]


def build_versions_from_uris(
    resolved: DataFrame,
    order_by: Sequence[str],
    model_name: str,
    offset: int,
    tags: Mapping[str, str],
) -> DataFrame:
    """Build registry rows for model URIs that have been resolved to a run ID and source URI.

    Numbering starts at ``offset + 1``. Each version gets ``tags`` plus a tag with its original URI.
    """
    tag_literals = (
        F.lit(part) for tag in tags.items() if tag[0] != MODEL_URI_TAG for part in tag
    )
    return with_row_number(resolved, "_place", order_by=order_by).select(
        F.lit(model_name).alias("model_name"),
        (F.col("_place") + offset).alias("model_version"),
        "run_id",
        "source_uri",
        F.lit(NO_STAGE).alias("stage"),
        utc_now().alias("created_at"),
        F.create_map(F.lit(MODEL_URI_TAG), "model_uri", *tag_literals).alias("tags"),
    )


def with_run_metric(versions: DataFrame, metrics: DataFrame, key: str) -> DataFrame:
    """Add the latest value of the metric ``key`` from each version's run, or null if missing."""
    return salted_join(versions, get_latest_metric(metrics, key), ["run_id"])


def promote(
    versions: DataFrame, metrics: DataFrame, threshold: float, metric: str = GATE_METRIC
) -> DataFrame:
    """Promote each model's highest version to production if its run's metric meets the threshold.

    Other versions keep their stage. Adds columns for the gate metric and ``previous_stage``.
    """
    enriched = _with_highest_version(
        with_run_metric(versions, metrics, metric), versions
    )
    passes_gate = (F.col("model_version") == F.col("_highest")) & (
        F.col(metric) >= threshold
    )
    stage = F.when(passes_gate, PRODUCTION).otherwise(F.col("stage"))
    return enriched.withColumns(
        {"previous_stage": F.col("stage"), "stage": stage}
    ).drop("_highest")
