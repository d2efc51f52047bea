"""Outlier detection, removal and replacement, over a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import nan_to_null
from modelyard.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from modelyard.operators.statistics import with_statistics, sample_stddev

# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def quartile_fences(
    df: DataFrame, column: str, by: Sequence[str] = (), *, exact: bool = True
) -> DataFrame:
    """Return the count, quartiles and Tukey fences for each group with a non-missing value."""
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    q1, median, q3 = (F.col("quantiles")[index] for index in range(3))
    return quantile_fn(df, column, QUARTILES, by).select(
        *by,
        "value_count",
        q1.alias("q1"),
        median.alias("median_value"),
        q3.alias("q3"),
        (q1 - IQR_MULTIPLIER * (q3 - q1)).alias("lower_fence"),
        (q3 + IQR_MULTIPLIER * (q3 - q1)).alias("upper_fence"),
    )


def _is_outlier(column: str) -> Column:
    value = nan_to_null(column)
    out_of_bounds = (value < F.col("lower_fence")) | (value > F.col("upper_fence"))
    return F.coalesce(out_of_bounds, F.lit(False))


def filter_by_fences(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Drop rows strictly outside the Tukey fences. Rows with a missing value are kept."""
    with_fences = with_statistics(df, quartile_fences(df, column, by), by)
    return with_fences.filter(~_is_outlier(column)).select(df.columns)


def replace_outliers(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Replace values strictly outside the fences with the median and flag them as ``replaced``.

    The median is computed with the outliers included. NaN is converted to null.
    """
    with_fences = with_statistics(df, quartile_fences(df, column, by), by)
    is_outlier = _is_outlier(column)
    imputed = F.when(is_outlier, F.col("median_value")).otherwise(nan_to_null(column))
    flagged = with_fences.withColumns({column: imputed, "replaced": is_outlier})
    return flagged.select(*df.columns, "replaced")


def filter_by_zscore(
    df: DataFrame, column: str, by: Sequence[str] = (), threshold: float = 3.0
) -> DataFrame:
    """Keep rows strictly less than ``threshold`` sample standard deviations from the mean.

    Rows with an undefined z-score (a missing value or a constant group) are dropped.
    """
    value = nan_to_null(column)
    moments = df.groupBy(*by).agg(
        F.avg(value).alias("_mean"), sample_stddev(value).alias("_deviation")
    )
    zscore = F.try_divide(value - F.col("_mean"), F.col("_deviation"))
    return (
        with_statistics(df, moments, by)
        .filter(F.abs(zscore) < threshold)
        .select(df.columns)
    )
