"""Line-level CSV parsing and validation that assigns a status to every input line.

The input is a table of lines: ``file_name``, ``line_no`` (1-based) and ``line_text``. Each line is
one record, so even a single large file is parsed in parallel. Spark's CSV reader is not used to
split fields because it silently repairs malformed quoting instead of rejecting the line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.expressions import all_of, with_pushdown_barrier
from modelyard.functions.parsing import is_unparseable, is_full_match, parse_as
from modelyard.operators.joins import lookup_join
from modelyard.sources.csv_files import inferred_type, is_parquet, null_if_missing
from modelyard.workspace import materialize

ACCEPTED = "accepted"
HEADER = "header"
EMPTY = "empty"

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_BYTE_ORDER_MARK = "\ufeff"


class HeaderError(ValueError):
    """Raised when a file's header does not match the expected columns."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as numbered lines, or load a Parquet table of such lines.

    Raises an error if the path does not exist. Lines are numbered within each file split and then
    offset by the line counts of preceding splits, so no file has to be processed by a single task.
    """
    if is_parquet(path):
        return spark.read.parquet(path)
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offset = (last_line_no - F.col("last_position")).alias("shift")
    offsets_df = materialize(blocks_df.select("file_name", "block", offset))
    return lookup_join(lines_df, offsets_df, ["file_name", "block"]).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    prefixed_line = F.concat(F.lit(","), line)
    fields = F.transform(
        F.regexp_extract_all(prefixed_line, F.lit(f",({_FIELD})")), unquote
    )
    is_well_formed = is_full_match(prefixed_line, f"(?:,(?:{_FIELD}))++")
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def parse_lines(
    lines_df: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each line against ``schema``, adding ``record`` and ``status`` columns.

    The status is ``header``, ``empty``, ``accepted`` or a rejection reason:
    ``broken_quoting``, ``field_count``, ``wrong_type``, or ``missing_key`` when a ``required``
    field is null. ``record`` is only valid for accepted lines.
    """
    text = F.col("line_text")
    fields = F.col("_fields")
    record = F.col("record")
    raw_values = {
        name: F.get(fields, position) for position, name in enumerate(schema.names)
    }
    values = [
        parse_as(raw_values[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    has_valid_types = all_of(
        ~is_unparseable(raw, record[name]) for name, raw in raw_values.items()
    )
    status = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(text == "", EMPTY)
        .when(fields.isNull(), "broken_quoting")
        .when(F.size(fields) != len(schema), "field_count")
        .when(~has_valid_types, "wrong_type")
        .when(~all_of(record[name].isNotNull() for name in required), "missing_key")
        .otherwise(ACCEPTED)
    )
    fields_expr = F.transform(split_fields(text), null_if_missing)
    return (
        lines_df.withColumn("_fields", with_pushdown_barrier(fields_expr))
        .withColumn("record", with_pushdown_barrier(F.struct(*values)))
        .withColumn("status", with_pushdown_barrier(status))
        .drop("_fields")
    )


def validate_header(parsed_df: DataFrame, column_names: Sequence[str]) -> None:
    """Raise ``HeaderError`` unless every file's header matches ``column_names``, in order."""
    header_fields = split_fields(F.ltrim("line_text", F.lit(_BYTE_ORDER_MARK)))
    headers_df = parsed_df.where(F.col("status") == HEADER)
    mismatch = headers_df.where(
        ~header_fields.eqNullSafe(F.lit(list(column_names)))
    ).first()
    if mismatch:
        actual = mismatch.line_text
        expected = ",".join(column_names)
        raise HeaderError(
            f"{mismatch.file_name} has the header {actual!r}, not {expected!r}"
        )


def accepted_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the typed fields of the accepted lines, followed by ``extra_columns``."""
    return parsed_df.where(F.col("status") == ACCEPTED).select(
        "record.*", *extra_columns
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection ``reason``."""
    rejected_df = parsed_df.where(~F.col("status").isin(ACCEPTED, HEADER, EMPTY))
    return rejected_df.drop("record").withColumnRenamed("status", "reason")


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer each file's schema, returning one row per file and column.

    Only lines with the same field count as the header are used. Integer columns with nulls are
    inferred as ``double``, as in pandas. Fields are aggregated per field count before the join
    with the headers to avoid shuffling raw lines.
    """
    is_header = F.col("line_no") == 1
    fields_df = (
        lines_df.where(F.col("line_text") != "")
        .withColumn("fields", with_pushdown_barrier(split_fields(F.col("line_text"))))
        .withColumn("width", F.size("fields"))
        .select(
            "file_name",
            "line_no",
            "width",
            F.posexplode("fields").alias("position", "field"),
        )
    )
    join_keys = ["file_name", "width", "position"]
    column_stats_df = (
        fields_df.where(~is_header)
        .withColumn("field", null_if_missing("field"))
        .groupBy(join_keys)
        .agg(
            inferred_type(F.trim("field"), gaps_make_doubles=True).alias(
                "inferred_type"
            ),
            F.count("*").alias("records"),
            F.count_if(F.col("field").isNull()).alias("missing_values"),
        )
    )
    return (
        fields_df.where(is_header)
        .join(column_stats_df, join_keys, "left")
        .fillna({"inferred_type": "string", "records": 0, "missing_values": 0})
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            F.col("field").alias("column_name"),
            "inferred_type",
            "records",
            "missing_values",
        )
    )
