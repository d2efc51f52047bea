"""Broadcast models to executors that may not have this package installed."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object along with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
