"""Model version registration, promotion and lineage.

Jobs that modify the registry write it to their output folder, initialized from the input
registry. Pass the same output folder again to resume from its saved state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import filesystem
from modelyard.models.foreign import MAX_MODEL_BYTES, save_external_model
from modelyard.models.signature import parse_signature
from modelyard.operators.joins import lookup_join, salted_join
from modelyard.sources.tables import read_table
from modelyard.tracking.addresses import with_source_uris
from modelyard.tracking.loading import UnknownModelError
from modelyard.tracking.records import MODEL_PATH, Run
from modelyard.tracking.registry import (
    MODEL_URI_TAG,
    ARCHIVED,
    GATE_METRIC,
    GATE_THRESHOLD,
    PRODUCTION,
    get_highest_version,
    build_new_versions,
    promote,
    build_versions_from_uris,
    with_run_metric,
)
from modelyard.tracking.store import TrackingStore, artifact_folder, read_registry
from modelyard.workspace import create_local_df, materialize, output_folder, staged


def _parse_tags(entries: Sequence[str]) -> dict[str, str]:
    """Parse ``key=value`` strings into a dict of tags."""
    if not all("=" in entry for entry in entries):
        raise ValueError(f"tags are written as key=value: {list(entries)}")
    return dict(entry.split("=", 1) for entry in entries)


def _open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TrackingStore:
    return TrackingStore(
        spark, output_folder(spark, output_dir), read_registry(spark, data_dir)
    )


def register_pending_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a version for each finished run pending registration and return the registry.

    Pending runs are derived from the registry itself, which is updated atomically. The job is
    therefore idempotent: a restart neither skips a run nor registers one twice.
    """
    store = _open_store(spark, data_dir, output_dir)
    existing = store.registry()
    new_versions = materialize(
        build_new_versions(existing, read_table(spark, data_dir, "training_runs"))
    )
    merged = existing.withColumn("is_new", F.lit(False)).unionByName(
        new_versions.withColumn("is_new", F.lit(True))
    )
    store.replace_registry(merged)
    return merged.select(
        "model_name", "model_version", "run_id", "source_uri", "stage", "is_new"
    )


def register_model(
    spark: SparkSession,
    data_dir: str,
    model_uri: str,
    model_name: str,
    tags: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Register ``model_uri`` as the next version of ``model_name`` and return that version.

    ``tags`` are ``key=value`` strings. The registry in ``data_dir`` is updated in place unless
    ``output_dir`` is set, in which case a copy there is updated. An unresolvable URI raises
    ``UnknownModelError``. Registering the same URI and model again returns the existing version.
    """
    store = _open_store(spark, data_dir, output_dir or data_dir)
    versions = store.registry()
    runs = read_table(spark, data_dir, "training_runs")
    uri_df = create_local_df(spark, [{"model_uri": model_uri}], "model_uri string")
    resolved = with_source_uris(uri_df, versions, runs)
    source = resolved.first()
    if source is None:
        raise UnknownModelError(f"{model_uri} leads to no model in {data_dir}")
    is_matching_version = (
        (F.col("model_name") == model_name)
        & (F.col("tags")[MODEL_URI_TAG] == model_uri)
        & F.col("run_id").eqNullSafe(source.run_id)
        & F.col("source_uri").eqNullSafe(source.source_uri)
    )
    if versions.filter(is_matching_version).isEmpty():
        max_version = get_highest_version(versions, model_name)
        source_df = create_local_df(spark, [source.asDict()], resolved.schema)
        new_version = build_versions_from_uris(
            source_df, ["model_uri"], model_name, max_version, _parse_tags(tags)
        )
        store.replace_registry(versions.unionByName(new_version))
    return store.registry().filter(is_matching_version)


def register_models_by_address(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "my_model",
    tags: Sequence[str] = ("team=platform",),
) -> DataFrame:
    """Register a tagged version for each model URI in the scoring requests and return the registry.

    Versions are numbered in order of each URI's first use, and unresolvable URIs are skipped.
    Each version is tagged with its URI, so a restart registers only the missing ones.
    """
    input_registry = read_registry(spark, data_dir)
    store = TrackingStore(spark, output_folder(spark, output_dir), input_registry)
    versions = store.registry()
    uri_tag = F.col("tags")[MODEL_URI_TAG]
    matches_name = F.col("model_name") == model_name
    is_new = matches_name & (
        F.col("model_version") > get_highest_version(input_registry, model_name)
    )

    requests = read_table(spark, data_dir, "scoring_requests").dropna(
        subset=["model_uri"]
    )
    requested_uris = requests.groupBy("model_uri").agg(
        F.min("received_at").alias("first_used")
    )
    registered = versions.filter(matches_name if store.folder == data_dir else is_new)
    pending = requested_uris.join(
        registered.select(uri_tag.alias("model_uri")), "model_uri", "anti"
    )
    runs = read_table(spark, data_dir, "training_runs")
    with staged(with_source_uris(pending, input_registry, runs)) as resolved:
        order_by = ["first_used", "model_uri"]
        max_version = get_highest_version(versions, model_name)
        new_versions = build_versions_from_uris(
            resolved, order_by, model_name, max_version, _parse_tags(tags)
        )
        store.replace_registry(versions.unionByName(new_versions))
    return store.registry().select(
        "model_name",
        "model_version",
        "run_id",
        "source_uri",
        "stage",
        uri_tag.alias("tag_address"),
        F.col("tags")["team"].alias("tag_team"),
        is_new.alias("is_new"),
    )


def import_model(
    spark: SparkSession,
    model_path: str,
    inputs: Sequence[str],
    model_name: str,
    output_dir: str,
    data_dir: str | None = None,
    result_type: str = "int",
    max_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Log a pickled model from any Python library to a run, register it and return its URI.

    ``inputs`` are ``name:type`` strings, or just ``name`` for a double. The file is copied into the
    tracking store at ``output_dir``, whose registry is initialized from ``data_dir``. The model can
    then be validated, scored and served like any other, so only import trusted pickle files.
    Reimporting the same file does not create a duplicate run or version.
    """
    store = _open_store(spark, data_dir or output_dir, output_dir)
    model_bytes = filesystem.read_bytes(spark, model_path, max_bytes)
    signature = parse_signature(inputs)
    params = {
        "model_name": "Foreign",
        "inputs": ",".join(inputs),
        "result_type": result_type,
    }
    run = Run(
        "imported_models", model_name, params, hashlib.sha256(model_bytes).hexdigest()
    )
    folder = f"{artifact_folder(store.folder, run.run_id)}/{MODEL_PATH}"
    if not filesystem.is_committed(spark, folder):
        save_external_model(spark, folder, model_bytes, signature, result_type)
    store.record_run(run, {}, signature)
    version = store.register(run, model_name)
    record = {
        "model_uri": version.model_uri,
        "model_version": version.number,
        "run_id": run.run_id,
    }
    return create_local_df(
        spark, [record], "model_uri string, model_version bigint, run_id string"
    )


def promote_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gate: float = GATE_THRESHOLD,
    metric: str = GATE_METRIC,
) -> DataFrame:
    """Promote each model's latest version to production if its run's ``metric`` meets ``gate``."""
    store = _open_store(spark, data_dir, output_dir)
    metrics = read_table(spark, data_dir, "run_metrics")
    updated_registry = materialize(promote(store.registry(), metrics, gate, metric))
    store.replace_registry(updated_registry)
    promoted = (F.col("stage") != F.col("previous_stage")).alias("promoted")
    return updated_registry.select(
        "model_name", "model_version", metric, "previous_stage", "stage", promoted
    )


def latest_versions_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and the version count for each model and stage."""
    latest_version = F.max(F.struct("model_version", "run_id", "source_uri"))
    return (
        read_registry(spark, data_dir)
        .groupBy("model_name", "stage")
        .agg(latest_version.alias("newest"), F.count("*").alias("versions"))
        .select("model_name", "stage", "newest.*", "versions")
    )


def production_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each production model to its run and experiment.

    ``outperformed`` is true if another non-archived version has a higher test accuracy.
    """
    metric, stage = "test_accuracy", F.col("stage")
    versions = read_registry(spark, data_dir).filter(stage != ARCHIVED)
    version_metrics = with_run_metric(
        versions.select("model_name", "model_version", "run_id", "stage"),
        read_table(spark, data_dir, "run_metrics"),
        metric,
    )
    production_struct = F.struct("model_version", "run_id", metric)
    candidate_struct = F.struct(
        F.col(metric).alias("best_accuracy"),
        F.col("model_version").alias("best_version"),
    )
    models = materialize(
        version_metrics.groupBy("model_name")
        .agg(
            F.max(F.when(stage == PRODUCTION, production_struct)).alias("served"),
            F.max(F.when(F.col(metric).isNotNull(), candidate_struct)).alias("best"),
        )
        .dropna(subset=["served"])
        .select("model_name", "served.*", "best.*")
    )
    runs = read_table(spark, data_dir, "training_runs").select(
        "run_id", "experiment_id", F.col("start_time").alias("trained_at")
    )
    experiments = read_table(spark, data_dir, "experiments").select(
        "experiment_id", "experiment_name"
    )
    return salted_join(
        models, lookup_join(runs, experiments, ["experiment_id"]), ["run_id"]
    ).select(
        "model_name",
        "model_version",
        "run_id",
        "trained_at",
        "experiment_name",
        metric,
        "best_version",
        "best_accuracy",
        F.coalesce(F.col("best_accuracy") > F.col(metric), F.lit(False)).alias(
            "outperformed"
        ),
    )
