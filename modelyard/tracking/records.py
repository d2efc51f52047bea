"""Run and model version records, and their conversion to history table rows."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql.types import StructType

from modelyard.tracking.history import ACTIVE, FINISHED

MODEL_PATH = "model"
DATA_VERSION_TAG = "data_version"


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def _digest(*parts: object) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Run:
    """A single training or monitoring run.

    The run ID is a hash of the experiment, name, parameters and data version. A restarted job
    therefore resumes its run instead of creating a duplicate, and new data always gets a new run.
    """

    experiment: str
    name: str
    params: Mapping[str, str]
    data_version: str
    tags: Mapping[str, str] = field(default_factory=dict)
    experiment_tags: Mapping[str, str] = field(default_factory=dict)
    start_time: datetime = field(default_factory=now)

    @property
    def run_id(self) -> str:
        """The deterministic run ID, as a 32-character hex string."""
        return _digest(self.experiment, self.name, dict(self.params), self.data_version)

    @property
    def model_uri(self) -> str:
        """The ``runs:/`` URI of the run's model."""
        return f"runs:/{self.run_id}/{MODEL_PATH}"

    def experiment_row(self, artifact_location: str) -> dict[str, object]:
        """Build the ``experiments`` row for an experiment created by this run."""
        created_ms = int(self.start_time.replace(tzinfo=UTC).timestamp() * 1000)
        return {
            "experiment_id": _digest(self.experiment),
            "experiment_name": self.experiment,
            "artifact_location": artifact_location,
            "lifecycle_stage": ACTIVE,
            "creation_time": created_ms,
            "last_update_time": created_ms,
            "tags": dict(self.experiment_tags),
        }

    def finished_row(self, signature: StructType | None) -> dict[str, object]:
        """Build the ``training_runs`` row. ``signature`` is None if the run saved no model."""
        row = {
            "run_id": self.run_id,
            "experiment_id": _digest(self.experiment),
            "run_name": self.name,
            "status": FINISHED,
            "lifecycle_stage": ACTIVE,
            "start_time": self.start_time,
            "end_time": now(),
            "params": dict(self.params),
            "tags": {**self.tags, DATA_VERSION_TAG: self.data_version},
        }
        if signature is not None:
            column_types = {
                column.name: column.dataType.typeName() for column in signature
            }
            row |= {"model_path": MODEL_PATH, "signature": column_types}
        return row


@dataclass(frozen=True)
class ModelVersion:
    """An entry in the model registry."""

    name: str
    number: int
    stage: str

    @property
    def model_uri(self) -> str:
        """The ``models:/`` URI pinned to this version."""
        return f"models:/{self.name}/{self.number}"

    def row(self, run: Run, tags: Mapping[str, str]) -> dict[str, object]:
        """Build the ``model_versions`` row that registers the run's model as this version."""
        return {
            "model_name": self.name,
            "model_version": self.number,
            "run_id": run.run_id,
            "source_uri": run.model_uri,
            "stage": self.stage,
            "created_at": now(),
            "tags": dict(tags),
        }
