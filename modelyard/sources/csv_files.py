"""Lossless writes and schema-inferring reads for well-formed CSV files with a header.

External files that may contain malformed lines are handled by
:mod:`modelyard.sources.csv_lines`.

Reading fields that contain line breaks requires ``multiline``. Such files are not splittable,
so each is read by one task; the writer therefore keeps its files small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from modelyard.functions.expressions import ColumnOrName, as_column
from modelyard.functions.parsing import parse_double, parse_long
from modelyard.operators.columns import text_columns
from modelyard.operators.missing import nans_to_null
from modelyard.session import setting

# CSV field values that are treated as missing.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

ROWS_PER_FILE = 500_000

# Escape embedded quotes by doubling, use no other escapes, and preserve surrounding whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def null_if_missing(field: ColumnOrName) -> Column:
    """Return the field's value, or null if it is one of ``MISSING_TOKENS``."""
    text = as_column(field)
    return F.when(~text.isin(*MISSING_TOKENS), text)


def inferred_type(text: Column, gaps_make_doubles: bool = False) -> Column:
    """Build an aggregate that infers the narrowest type: ``bigint``, ``double`` or ``string``.

    Nulls are compatible with any type, but with ``gaps_make_doubles`` they widen ``bigint`` to
    ``double``, as in pandas. A column with no rows is ``string``. Dates are not inferred.
    """
    rank = (
        F.when(text.isNull(), 2 if gaps_make_doubles else 1)
        .when(parse_long(text).isNotNull(), 1)
        .when(parse_double(text).isNotNull(), 2)
        .otherwise(3)
    )
    return F.element_at(
        F.lit(["bigint", "double", "string"]), F.coalesce(F.max(rank), F.lit(3))
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite ``path`` with CSV files, writing nulls, NaNs and empty strings as empty fields."""
    empty_to_null = {name: F.nullif(name, F.lit("")) for name in text_columns(df)}
    writer = nans_to_null(df).withColumns(empty_to_null).write.mode("overwrite")
    writer.options(**_DIALECT, maxRecordsPerFile=rows_per_file).csv(path)


def _strict_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    """Return a reader that fails on a header mismatch or a malformed record."""
    return spark.read.options(
        **_DIALECT, mode="FAILFAST", enforceSchema=False, multiLine=multiline
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV files with an explicit ``schema``. Only empty fields are read as null."""
    return _strict_reader(spark, multiline).schema(schema).csv(path)


def _field(name: str) -> Column:
    """Reference a column by its escaped name, converting missing-value tokens to null."""
    return null_if_missing("`" + name.replace("`", "``") + "`")


def read_csv_inferred(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from all rows.

    Spaces around numbers are ignored, and integer columns with nulls stay integers.
    """
    raw_df = _strict_reader(spark, multiline).csv(path)
    dtypes = raw_df.agg(
        *(inferred_type(F.trim(_field(name))) for name in raw_df.columns)
    ).first()
    return raw_df.select(
        [
            _field(name).cast(dtype).alias(name)
            for name, dtype in zip(raw_df.columns, dtypes)
        ]
    )


def read_csv_inferred_strict(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files like :func:`read_csv_inferred`, with stricter rules for table ingestion.

    Space-padded numbers stay strings, integer columns with nulls become doubles, and all headers
    must match exactly, including case.
    """
    raw_df = _strict_reader(spark, multiline).csv(path)
    type_exprs = (
        inferred_type(_field(name), gaps_make_doubles=True) for name in raw_df.columns
    )
    with setting(spark, "spark.sql.caseSensitive", "true"):
        dtypes = raw_df.agg(*type_exprs).first()
    return raw_df.select(
        [
            _field(name).cast(dtype).alias(name)
            for name, dtype in zip(raw_df.columns, dtypes)
        ]
    )


def read_parquet_or_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read ``path`` as Parquet if it ends in ``.parquet``, and as CSV otherwise.

    Given a full or partial ``schema``, such as a model's inputs, CSV files are read in one pass:
    its columns are cast, invalid values raise an error, and all other columns stay strings.
    """
    if is_parquet(path):
        return spark.read.parquet(path)
    if schema is None:
        return read_csv_inferred(spark, path, multiline)
    raw_df = _strict_reader(spark, multiline).csv(path)

    def cast_field(field: StructField) -> Column:
        text = _field(field.name)
        if isinstance(field.dataType, IntegralType):
            # Other tools write integers as floats (e.g. 3.0) when the column contains nulls.
            text = F.regexp_replace(text, r"\.0*$", "")
        return text.cast(field.dataType)

    return raw_df.withColumns(
        {f.name: cast_field(f) for f in schema if f.name in raw_df.columns}
    )


def is_parquet(path: str) -> bool:
    """Return whether ``path`` has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")
