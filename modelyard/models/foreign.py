"""Batch inference with any Python model that maps a pandas DataFrame to predictions."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard import filesystem
from modelyard.models.signature import (
    cast_to_signature,
    build_double_signature,
    read_signature,
    write_signature,
)

MAX_MODEL_BYTES = 512 << 20

_PICKLE = "model.pkl"
_DESCRIPTION = "foreign_model.json"


@dataclass(frozen=True)
class ExternalModel:
    """An externally trained model, applied with a pandas UDF.

    ``load`` runs once per task and returns a callable or an object with a ``predict`` method.
    The model receives batches of the ``inputs`` columns with no missing values, and must return
    one ``result_type`` value per row. Rows with a missing input get a null prediction. Inputs
    specified only by name default to double.
    """

    load: Callable[[], Any]
    inputs: Sequence[str] | StructType
    result_type: str = "double"

    @property
    def signature(self) -> StructType:
        """The model's input schema."""
        return (
            self.inputs
            if isinstance(self.inputs, StructType)
            else build_double_signature(self.inputs)
        )

    @classmethod
    def from_pickle(
        cls,
        spark: SparkSession,
        path: str,
        inputs: Sequence[str] | StructType,
        result_type: str = "double",
        max_bytes: int = MAX_MODEL_BYTES,
    ) -> ExternalModel:
        """Load the model pickled at ``path``. Unpickling runs code, so the file must be trusted."""
        broadcast = spark.sparkContext.broadcast(
            filesystem.read_bytes(spark, path, max_bytes)
        )
        return cls(lambda: pickle.loads(broadcast.value), inputs, result_type)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Raise an error if ``df`` does not match the signature."""
        inputs = zip(cast_to_signature(df, self.signature), self.signature.names)
        input_struct = F.struct(*(column.alias(name) for column, name in inputs))
        load = self.load

        @F.pandas_udf(self.result_type)
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            model = load()
            predict_fn = getattr(model, "predict", model)
            for batch in batches:
                complete_rows = batch.dropna()
                predictions = (
                    np.ravel(predict_fn(complete_rows)) if len(complete_rows) else []
                )
                yield pd.Series(predictions, index=complete_rows.index).reindex(
                    batch.index
                )

        return df.withColumn("prediction", predict(input_struct))


def save_external_model(
    spark: SparkSession,
    model_dir: str,
    model_bytes: bytes,
    signature: StructType,
    result_type: str,
) -> None:
    """Save a pickled model with its signature and metadata, without unpickling it."""
    filesystem.write_bytes(spark, f"{model_dir}/{_PICKLE}", model_bytes)
    metadata = {"result_type": result_type, "bytes": len(model_bytes)}
    filesystem.write_json(spark, f"{model_dir}/{_DESCRIPTION}", metadata)
    write_signature(spark, model_dir, signature)
    filesystem.commit(spark, model_dir)


def load_external_model(spark: SparkSession, model_dir: str) -> ExternalModel | None:
    """Load a model saved by :func:`save_external_model`, or return None for other model types."""
    if not filesystem.exists(spark, f"{model_dir}/{_DESCRIPTION}"):
        return None
    metadata = filesystem.read_json(spark, f"{model_dir}/{_DESCRIPTION}")
    return ExternalModel.from_pickle(
        spark,
        f"{model_dir}/{_PICKLE}",
        read_signature(spark, model_dir),
        metadata["result_type"],
        metadata["bytes"],
    )
