"""File-based tracking store for training job outputs: history tables, registry and models.

Its tables use the names and schemas that the history jobs expect, so the store can be passed to
any of them as the data directory.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard import schemas
from modelyard.functions.dates import utc_now
from modelyard.operators.duplicates import keep_last
from modelyard.operators.joins import anti_join_distinct
from modelyard.sources.snapshots import SnapshotTable
from modelyard.sources.tables import (
    append_to_table,
    has_table,
    read_or_empty,
    read_table,
    replace_table,
)
from modelyard.tracking.records import Run, ModelVersion, now
from modelyard.tracking.registry import NO_STAGE
from modelyard.workspace import create_local_df, materialize

_ARTIFACTS = "artifacts"

_HISTORY_SCHEMAS = {
    "experiments": schemas.EXPERIMENTS,
    "training_runs": schemas.TRAINING_RUNS,
    "run_metrics": schemas.RUN_METRICS,
}


def registry_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the snapshot table that backs a store's model registry."""
    return SnapshotTable(spark, f"{folder}/model_versions")


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the model versions from a store or plain data directory; empty if there are none."""
    snapshot_table = registry_table(spark, folder)
    if snapshot_table.exists():
        return snapshot_table.read()
    return read_or_empty(spark, folder, "model_versions", schemas.MODEL_VERSIONS)


def artifact_folder(folder: str, run_id: str) -> str:
    """Return the directory for a run's model and other artifacts."""
    return f"{folder}/{_ARTIFACTS}/{run_id}"


class TrackingStore:
    """A tracking store with idempotent writes. Only one application may write at a time.

    ``initial_registry`` is used as a fallback until the store first writes its own registry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_registry: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._initial_registry = initial_registry
        self._registry = registry_table(spark, folder)
        self._lock = threading.Lock()

    def table(self, name: str) -> DataFrame:
        """Read the ``experiments``, ``training_runs`` or ``run_metrics`` table."""
        return read_or_empty(self.spark, self.folder, name, _HISTORY_SCHEMAS[name])

    def record_run(
        self,
        run: Run,
        metrics: Mapping[str, float | None],
        signature: StructType | None = None,
    ) -> None:
        """Record a finished run, with the ``signature`` of its model if it saved one.

        The ``training_runs`` row is written last, so any run in that table is fully recorded.
        """
        experiment = run.experiment_row(f"{self.folder}/{_ARTIFACTS}")
        with self._lock:
            self._add_once("experiments", experiment, "experiment_id")
            self.log_metrics(run.run_id, metrics)
            self._add_once("training_runs", run.finished_row(signature), "run_id")

    def _add_once(self, table: str, record: Mapping[str, object], key: str) -> None:
        if self.table(table).filter(F.col(key) == record[key]).isEmpty():
            append_to_table(
                create_local_df(self.spark, [record], _HISTORY_SCHEMAS[table]),
                self.folder,
                table,
            )

    def log_metrics(self, run_id: str, values: Mapping[str, float | None]) -> None:
        """Log ``values`` as a run's latest metrics, skipping any that are None or unchanged."""
        history = self.table("run_metrics").filter(F.col("run_id") == run_id)
        grouped = history.filter(F.col("metric_key").isin(*values)).groupBy(
            "metric_key"
        )
        latest = dict(
            grouped.agg(F.max(F.struct("step", "logged_at", "metric_value"))).collect()
        )
        records = [
            {
                "run_id": run_id,
                "metric_key": key,
                "metric_value": value,
                "step": latest[key].step + 1 if key in latest else 0,
                "logged_at": now(),
            }
            for key, value in values.items()
            if value is not None
            and (key not in latest or latest[key].metric_value != value)
        ]
        if records:
            new_metrics = create_local_df(self.spark, records, schemas.RUN_METRICS)
            append_to_table(new_metrics.coalesce(1), self.folder, "run_metrics")

    def log_series(self, run_id: str, series: DataFrame) -> None:
        """Log each ``metric_key``, ``step`` and ``metric_value`` that is new or has changed."""
        key_columns = ["metric_key", "step"]
        history = self.table("run_metrics").filter(F.col("run_id") == run_id)
        changed = anti_join_distinct(
            series, keep_last(history, key_columns, ["logged_at"]), series.columns
        )
        new_metrics = changed.withColumns(
            {"run_id": F.lit(run_id), "logged_at": utc_now()}
        )
        append_to_table(new_metrics.to(schemas.RUN_METRICS), self.folder, "run_metrics")

    def import_history(
        self, data_dir: str, names: Iterable[str] = tuple(_HISTORY_SCHEMAS)
    ) -> None:
        """Copy history tables from ``data_dir``, skipping any that already exist in the store."""
        spark = self.spark
        for name in names:
            if has_table(spark, data_dir, name) and not has_table(
                spark, self.folder, name
            ):
                replace_table(read_table(spark, data_dir, name), self.folder, name)

    def append_metrics(self, df: DataFrame) -> None:
        """Append the distinct rows of ``df`` that are not already in ``run_metrics``."""
        columns = schemas.RUN_METRICS.names
        incoming = materialize(df.to(schemas.RUN_METRICS))
        new_metrics = anti_join_distinct(incoming, self.table("run_metrics"), columns)
        append_to_table(new_metrics, self.folder, "run_metrics")

    def registry(self) -> DataFrame:
        """Return all model versions."""
        if self._registry.exists():
            return self._registry.read()
        if self._initial_registry is not None:
            return self._initial_registry
        return create_local_df(self.spark, [], schemas.MODEL_VERSIONS)

    def replace_registry(self, versions: DataFrame) -> None:
        """Atomically replace the registry. ``versions`` may be derived from :meth:`registry`."""
        self._registry.replace(versions.select(schemas.MODEL_VERSIONS.names))

    def register(
        self,
        run: Run,
        name: str,
        stage: str = NO_STAGE,
        tags: Mapping[str, str] | None = None,
    ) -> ModelVersion:
        """Register the run's model as the next version of ``name``, or return its existing one."""
        versions = self.registry()
        run_version = F.when(
            F.col("run_id") == run.run_id, F.struct("model_version", "stage")
        )
        model_versions = versions.filter(F.col("model_name") == name)
        existing, max_version = model_versions.agg(
            F.max(run_version), F.max("model_version")
        ).first()
        if existing is not None:
            return ModelVersion(name, *existing)
        version = ModelVersion(name, (max_version or 0) + 1, stage)
        version_df = create_local_df(
            self.spark, [version.row(run, tags or {})], schemas.MODEL_VERSIONS
        )
        self.replace_registry(versions.unionByName(version_df))
        return version
