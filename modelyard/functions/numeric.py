"""Numeric helpers for feature engineering and scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName, as_column


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates and comparisons skip it."""
    value = as_column(column)
    return F.when(~F.isnan(value), value)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def linear_score(intercept: float, weights: Mapping[str, float]) -> Column:
    """Return ``intercept`` plus the weighted sum of columns; null if any term is null or NaN."""
    terms = (F.col(name) * weight for name, weight in weights.items())
    return F.nanvl(sum(terms, F.lit(float(intercept))), F.lit(None))


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds)))
