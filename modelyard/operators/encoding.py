"""Vocabulary-based categorical encoding of string columns.

A vocabulary is a table of ``column_name``, ``value`` and ``code``. It can grow with the data, so
it is kept as a DataFrame and applied with joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import fits_broadcast, lookup_join
from modelyard.operators.ordering import with_row_number
from modelyard.workspace import create_local_df

UNKNOWN_CODE = -1

VOCABULARY_SCHEMA = "column_name string, value string, code bigint"


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index the distinct non-null values of each string column from 0, in code point order.

    Store or materialize the result before applying it, as it is read once per column.
    """
    if not columns:
        return fixed_vocabulary(df.sparkSession, {})
    values_df = (
        df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    )
    indexed_df = with_row_number(
        values_df, "code", by=["column_name"], order_by=["value"]
    )
    return indexed_df.withColumn("code", F.col("code") - 1)


def fixed_vocabulary(
    spark: SparkSession, codes_by_column: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Build a vocabulary from an explicit value-to-code mapping for each column."""
    records = (
        {"column_name": name, "value": value, "code": code}
        for name, codes_by_value in codes_by_column.items()
        for value, code in codes_by_value.items()
    )
    return create_local_df(spark, records, VOCABULARY_SCHEMA)


def with_codes(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` for each column, using ``UNKNOWN_CODE`` for null and unknown values."""
    can_broadcast = fits_broadcast(vocabulary)
    encoded_df = df
    code_cols = [f"{name}_code" for name in columns]
    for name, code_col in zip(columns, code_cols):
        lookup_df = vocabulary.filter(F.col("column_name") == name).select(
            "value", "code"
        )
        if can_broadcast:
            encoded_df = encoded_df.join(
                F.broadcast(lookup_df.toDF(name, code_col)), name, "left"
            )
        else:
            encoded_df = lookup_join(
                encoded_df, lookup_df.toDF(name, code_col), [name], sampled=df
            )
    return encoded_df.select(*df.columns, *code_cols).fillna(UNKNOWN_CODE, code_cols)


def encode(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the strings in ``columns`` with their codes, preserving column order."""
    encoded_df = with_codes(df, vocabulary, columns)
    return encoded_df.withColumns(
        {name: F.col(f"{name}_code") for name in columns}
    ).select(df.columns)


def with_one_hot_flags(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """One-hot encode ``columns`` into a single ``flags`` array, dropping the first level of each.

    ``flags_set`` lists the active indicators as ``<column>_<value>``. Only the level counts are
    collected to the driver; the levels themselves stay distributed.
    """
    level_counts_df = (
        vocabulary.filter(F.col("column_name").isin(*columns))
        .groupBy("column_name")
        .count()
    )
    widths = {name: count - 1 for name, count in level_counts_df.collect()}

    def zeros(count: Column) -> Column:
        return F.array_repeat(F.lit(0), count)

    flags, active_names = [], []
    for name in columns:
        code = F.col(f"{name}_code").cast("int")
        width = F.lit(widths.get(name, 0))
        one_hot = F.concat(zeros(code - 1), F.array(F.lit(1)), zeros(width - code))
        flags.append(F.when(code > 0, one_hot).otherwise(zeros(width)))
        flag_name = F.array(F.concat(F.lit(f"{name}_"), F.col(name)))
        active_names.append(F.when(code > 0, flag_name).otherwise(F.array()))
    return with_codes(df, vocabulary, columns).select(
        *df.columns,
        F.concat(*flags).alias("flags"),
        F.concat(*active_names).alias("flags_set"),
    )
