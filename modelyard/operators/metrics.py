"""Model evaluation metrics, each computed globally or per group in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import ratio_or_zero
from modelyard.operators.missing import drop_missing
from modelyard.operators.statistics import is_constant

BINARY_METRICS = ("accuracy", "precision", "recall", "f1")
REGRESSION_METRICS = ("mae", "mse", "rmse", "r2")


def accuracy(label: str, prediction: str = "prediction") -> Column:
    """Return a multiclass accuracy aggregate that ignores rows with a null label or prediction."""
    return F.avg((F.col(label) == F.col(prediction)).cast("int"))


def binary_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and ``BINARY_METRICS`` for class 1. Division by zero yields 0.

    ``scored_rows`` counts rows whose label and prediction are 0 or 1; ``skipped_rows`` the rest.
    """

    def count_outcome(actual: int, predicted: int) -> Column:
        return F.count_if((F.col(label) == actual) & (F.col(prediction) == predicted))

    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("_rows"),
        count_outcome(1, 1).alias("tp"),
        count_outcome(0, 1).alias("fp"),
        count_outcome(1, 0).alias("fn"),
        count_outcome(0, 0).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    scored_count = tp + fp + fn + tn
    return counts_df.withColumns(
        {
            "scored_rows": scored_count,
            "skipped_rows": F.col("_rows") - scored_count,
            "accuracy": ratio_or_zero(tp + tn, scored_count),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    ).drop("_rows")


def confusion_matrix(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``cell_count`` of each observed (label, prediction) pair."""
    grouped = drop_missing(df, [label, prediction]).groupBy(*by, label, prediction)
    return grouped.agg(F.count("*").alias("cell_count"))


def regression_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Count the non-missing (label, prediction) ``pairs`` and compute their ``REGRESSION_METRICS``.

    ``r2`` is null for a single pair. For a constant label it is 1 if all errors are zero, else 0.
    """
    actual = F.col(label)
    abs_error = F.abs(actual - F.col(prediction))
    mse = F.avg(abs_error * abs_error)
    r2 = F.when(~is_constant(actual), 1 - F.try_divide(mse, F.var_pop(actual))).when(
        F.count("*") > 1, (F.max(abs_error) == 0).cast("double")
    )
    return (
        drop_missing(df, [label, prediction])
        .groupBy(*by)
        .agg(
            F.count("*").alias("pairs"),
            F.avg(abs_error).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            r2.alias("r2"),
        )
    )


def classification_scores(scored: DataFrame, label: str) -> dict[str, float]:
    """Return the overall ``BINARY_METRICS`` of ``scored`` as a dict for logging to a run."""
    return binary_metrics(scored, label).select(*BINARY_METRICS).first().asDict()


def regression_scores(scored: DataFrame, label: str) -> dict[str, float | None]:
    """Return the overall ``REGRESSION_METRICS`` of ``scored`` as a dict for logging to a run."""
    return (
        regression_metrics(scored, label).select(*REGRESSION_METRICS).first().asDict()
    )
