"""Operators for computing summary statistics and joining them back to the source rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import nan_to_null
from modelyard.operators.joins import lookup_join
from modelyard.workspace import create_local_df, materialize


def is_constant(value: Column) -> Column:
    """Return an aggregate that checks whether all values are equal.

    Compares min and max because rounding error can give a constant column a non-zero variance.
    """
    return F.min(value) == F.max(value)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation aggregate, exactly 0 for two or more equal values."""
    return F.when(~is_constant(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def summarise_features(
    df: DataFrame,
    features: Sequence[str],
    agg_fn: Callable[[str], Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``feature``, with the named aggregates built by ``agg_fn``.

    All features are aggregated in a single pass, and only the result is unpivoted.
    """
    structs = (
        F.struct(F.lit(name).alias("feature"), *agg_fn(name)) for name in features
    )
    wide = df.groupBy(*by).agg(F.array(*structs).alias("_features"))
    return wide.select(*by, F.inline("_features"))


def add_missing_feature_rows(results: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per ``feature``, with nulls for features missing from ``results``."""
    records = ({"feature": name} for name in features)
    all_features = create_local_df(results.sparkSession, records, "feature string")
    return all_features.join(results, "feature", "left")


def profile_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample stddev and range per numeric feature, ignoring null and NaN."""

    def build_aggregates(name: str) -> list[Column]:
        value = nan_to_null(F.col(name).cast("double"))
        return [
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("missing_count"),
            F.avg(value).alias("mean_value"),
            sample_stddev(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    return summarise_features(df, features, build_aggregates, by)


def with_statistics(
    df: DataFrame, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``statistics``, which has one row per group, to each row of ``df``.

    Without ``by``, ``statistics`` is a single row whose values are added as literals.
    """
    if by:
        # Struct equality treats null fields as equal, which makes the join null-safe.
        join_key = F.struct(*by)
        lookup = materialize(statistics).withColumn("_group", join_key).drop(*by)
        return lookup_join(df.withColumn("_group", join_key), lookup, ["_group"]).drop(
            "_group"
        )
    values = statistics.first() or [None] * len(statistics.columns)
    return df.withColumns(
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(statistics.schema, values)
        }
    )
