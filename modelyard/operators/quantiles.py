"""Exact and approximate per-group quantiles of a column, ignoring missing values."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.missing import drop_missing
from modelyard.operators.slicing import (
    SLICE,
    join_slice_summary,
    with_slice_id,
    preceding_slices_window,
    summarise_slices,
    slice_window,
)

QUARTILES = (0.25, 0.5, 0.75)
DECILES = tuple(step / 10 for step in range(1, 10))


def _non_null_values(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return drop_missing(
        rows.select(*by, F.col(column).cast("double").alias("_value")), ["_value"]
    )


def _rank(probability: float) -> tuple[Column, Column]:
    """Return the integer and fractional parts of ``probability * (value_count - 1)``.

    Uses integer arithmetic because in floating point 0.7 * 90 is slightly less than 63.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {probability}")
    numerator, denominator = (
        Fraction(probability).limit_denominator().as_integer_ratio()
    )
    scaled = f"((value_count - 1) * {numerator})"
    lower_rank = F.expr(f"{scaled} div {denominator}")
    return lower_rank, F.expr(f"{scaled} % {denominator} / {denominator}")


def _interpolate(lower_rank: Column, fraction: Column) -> Column:
    """Return an aggregate interpolating between the values at ``lower_rank`` and the next rank."""
    value = F.col("_value")
    cumulative_count = F.col("_covered")
    low = F.min(F.when(cumulative_count > lower_rank, value))
    high = F.min(F.when(cumulative_count > lower_rank + 1, value))
    return F.when(
        (fraction > 0) & (high > low), low + (high - low) * fraction
    ).otherwise(low)


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_count`` and a ``quantiles`` array for each group with a non-missing value.

    Quantile p is linearly interpolated at the 0-based rank p * (n - 1) of the sorted values.
    Spark's ``percentile`` holds all distinct values of a group in one buffer. To avoid that, large
    groups are sliced into value ranges and the rows in each slice are counted. Only slices that
    contain a target rank are shuffled and sorted, as counts per distinct value.
    """
    ranks = [_rank(probability) for probability in probabilities]
    offset, size = F.col("_before"), F.col("_size")
    sliced = with_slice_id(_non_null_values(rows, column, by), by, ["_value"])

    contains_target_rank = F.exists(
        F.array(*(lower_rank for lower_rank, _ in ranks)),
        lambda lower_rank: (offset <= lower_rank + 1) & (lower_rank < offset + size),
    )
    target_slices = (
        summarise_slices(sliced, by, F.count("*").alias("_size"))
        .withColumn(
            "_before", F.zeroifnull(F.sum(size).over(preceding_slices_window(by)))
        )
        .withColumn("value_count", F.sum(size).over(Window.partitionBy(*by)))
        .filter(contains_target_rank)
    )
    counts = (
        join_slice_summary(sliced, target_slices, by)
        .filter(F.col(SLICE).isNull() | offset.isNotNull())
        .groupBy(*by, SLICE, "_before", "value_count", "_value")
        .count()
    )
    running_count = F.sum("count").over(slice_window(by).orderBy("_value"))
    ranked = counts.withColumns(
        {
            "_covered": F.zeroifnull(offset) + running_count,
            "value_count": F.coalesce(
                "value_count", F.sum("count").over(slice_window(by))
            ),
        }
    )
    quantiles = F.array(
        *(_interpolate(lower_rank, fraction) for lower_rank, fraction in ranks)
    )
    return ranked.groupBy(*by, "value_count").agg(quantiles.alias("quantiles"))


def approximate_quantiles(
    rows: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in one pass, within a relative ``rank_error``."""
    sketch = F.percentile_approx("_value", list(probabilities), round(1 / rank_error))
    groups = _non_null_values(rows, column, by).groupBy(*by)
    summary = groups.agg(F.count("*").alias("value_count"), sketch.alias("quantiles"))
    return summary.filter(F.col("value_count") > 0)
