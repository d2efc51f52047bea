"""Per-group ordinary least squares regression for small feature sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.statistics import is_constant

# A feature is collinear if the preceding features explain all but this fraction of its variance.
_DEPENDENCE_TOLERANCE = 1e-10


def _covariance_column_name(row: int, column: int) -> str:
    return f"_covariance_{row}_{column}"


def _eliminate(equations_df: DataFrame, step: int, num_features: int) -> DataFrame:
    """Apply one Gauss-Jordan elimination step. A near-zero pivot makes the whole solution null."""
    diagonal = F.col(_covariance_column_name(step, step))
    pivot = F.when(diagonal > F.col(f"_least_pivot_{step}"), diagonal)
    updates = {}
    for column in range(step + 1, num_features + 1):
        scaled = F.col(_covariance_column_name(step, column)) / pivot
        for row in range(num_features):
            reduced = (
                F.col(_covariance_column_name(row, column))
                - F.col(_covariance_column_name(row, step)) * scaled
            )
            updates[_covariance_column_name(row, column)] = (
                scaled if row == step else reduced
            )
    return equations_df.withColumns(updates)


def least_squares(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit OLS per group, returning ``rows_used``, ``intercept`` and a feature ``weights`` struct.

    The input must have no missing values. Each group is aggregated to means and covariances before
    the shuffle, and its normal equations are solved with column expressions, which suits a small
    number of features. The coefficients are null when the solution is not unique.
    """
    num_features = len(features)
    variables = [F.col(name).cast("double") for name in (*features, label)]

    def covariance(row: int, column: int) -> Column:
        return F.covar_pop(variables[min(row, column)], variables[max(row, column)])

    def pivot_threshold(index: int) -> Column:
        is_usable = (F.count("*") > num_features) & ~is_constant(variables[index])
        return F.when(is_usable, _DEPENDENCE_TOLERANCE * covariance(index, index))

    equations_df = df.groupBy(*by).agg(
        F.count("*").alias("rows_used"),
        *(F.avg(variable).alias(f"_mean_{i}") for i, variable in enumerate(variables)),
        *(pivot_threshold(i).alias(f"_least_pivot_{i}") for i in range(num_features)),
        *(
            covariance(i, j).alias(_covariance_column_name(i, j))
            for i in range(num_features)
            for j in range(num_features + 1)
        ),
    )
    for step in range(num_features):
        equations_df = _eliminate(equations_df, step, num_features)

    weights = [
        F.col(_covariance_column_name(i, num_features)) for i in range(num_features)
    ]
    mean_offset = sum(weight * F.col(f"_mean_{i}") for i, weight in enumerate(weights))
    return equations_df.select(
        *by,
        "rows_used",
        (F.col(f"_mean_{num_features}") - mean_offset).alias("intercept"),
        F.struct(
            *(weight.alias(name) for name, weight in zip(features, weights))
        ).alias("weights"),
    )
