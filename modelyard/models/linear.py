"""Linear classifiers stored on a run as an intercept and a map of weights."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.numeric import linear_score, nan_to_null, sigmoid
from modelyard.models.signature import build_double_signature


@dataclass(frozen=True)
class LinearModel:
    """Predicts 1 when the intercept plus the weighted sum of the features exceeds 0.

    Only the columns in ``inputs`` are used as features. A row with a missing feature value gets a
    null score. All scores are null if any weight is null or refers to a column not in ``inputs``.
    """

    intercept: float
    weights: Mapping[str, float | None]
    inputs: Collection[str]

    @property
    def is_usable(self) -> bool:
        """Whether every weight is non-null and refers to an input column."""
        return all(
            name in self.inputs and w is not None for name, w in self.weights.items()
        )

    @property
    def signature(self) -> StructType:
        """The model's input schema."""
        return build_double_signature(
            name for name in self.inputs if name in self.weights
        )

    def log_odds(self) -> Column:
        """Return the linear score as a column expression, with the weights as literals."""
        if not self.is_usable:
            return F.lit(None).cast("double")
        return linear_score(self.intercept, dict(sorted(self.weights.items())))

    def prediction(self) -> Column:
        """Return the predicted class as a column expression."""
        return (self.log_odds() > 0).cast("int")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of class 1) and ``prediction`` columns."""
        return df.withColumns(
            {"probability": sigmoid(self.log_odds()), "prediction": self.prediction()}
        )


def predict_with_models(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return one row per input row and model, with ``model_index`` and ``prediction`` columns.

    The weights are passed as data to a single expression. One expression per model would quickly
    exceed the JVM's code size limits.
    """
    names = sorted(
        {name for model in models if model.is_usable for name in model.weights}
    )
    coefficients = [
        [model.intercept if model.is_usable else None, *map(model.weights.get, names)]
        for model in models
    ]
    exploded_models = F.posexplode(F.lit(coefficients).cast("array<array<double>>"))
    intercept, *weights = (F.col("_model")[i] for i in range(len(names) + 1))
    terms = (
        F.when(w.isNull(), 0.0).otherwise(w * F.col(name))
        for name, w in zip(names, weights)
    )
    prediction = (nan_to_null(sum(terms, intercept)) > 0).cast("int")
    exploded_df = df.select("*", exploded_models.alias("model_index", "_model"))
    return exploded_df.withColumn("prediction", prediction).drop("_model")
