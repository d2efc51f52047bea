"""Missing value handling. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from modelyard.functions.expressions import all_of
from modelyard.functions.numeric import nan_to_null


def _can_be_nan(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_present(df: DataFrame, name: str) -> Column:
    """Return a predicate for non-missing values that supports Parquet filter pushdown."""
    is_not_null = F.col(name).isNotNull()
    return is_not_null & ~F.isnan(name) if _can_be_nan(df, name) else is_not_null


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [name for name in df.columns if _can_be_nan(df, name)]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    subset = df.columns if columns is None else columns
    return df.filter(all_of(is_present(df, name) for name in subset))


def fill_constant(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace the missing values of each named column with the given constant."""
    return df.withColumns(
        {
            name: F.when(is_present(df, name), F.col(name)).otherwise(value)
            for name, value in fill_values.items()
        }
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the mean of each column in a single pass, ignoring missing values."""
    return (
        df.agg(*(F.avg(nan_to_null(name)).alias(name) for name in columns))
        .first()
        .asDict()
    )


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and impute missing values with the column mean."""
    cast_df = df.withColumns({name: F.col(name).cast("double") for name in columns})
    return fill_constant(cast_df, column_means(cast_df, columns))
