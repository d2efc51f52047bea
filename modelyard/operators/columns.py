"""Helpers for selecting, renaming and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"the table lacks the columns {missing_cols}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``ValueError`` if any is missing."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising ``ValueError`` if a source column is missing."""
    require_columns(df, new_names)
    return df.withColumnsRenamed(dict(new_names))


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def columns_except(df: DataFrame, *excluded_cols: str) -> list[str]:
    """Return all column names except ``excluded_cols``, in schema order."""
    return [name for name in df.columns if name not in excluded_cols]


def feature_array(features: Sequence[str], output_col: str = "features") -> Column:
    """Combine ``features`` into an array of doubles, storing their order in the column metadata."""
    values = F.array(*(F.col(feature).cast("double") for feature in features))
    return values.alias(output_col, metadata={"feature_names": list(features)})


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features to long format: ``keep``, ``feature`` and a double ``value``."""
    double_cols = [F.col(name).cast("double").alias(name) for name in features]
    return df.unpivot(list(keep), double_cols, "feature", "value")
