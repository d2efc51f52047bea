"""CSV ingestion into the golden table, and post-load validation."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.quality import (
    EmptyTableError,
    TableCheck,
    profile_table,
    expect_not_null,
)
from modelyard.plans.deliveries import GOLDEN_TABLE
from modelyard.schemas import BANK_CUSTOMERS
from modelyard.sources.csv_files import read_csv, write_csv
from modelyard.sources.csv_lines import (
    ACCEPTED,
    accepted_records,
    infer_file_schemas,
    parse_lines,
    read_lines,
    rejected_lines,
    validate_header,
)
from modelyard.sources.tables import read_table, replace_table, table_path
from modelyard.workspace import create_local_df, output_folder, staged

logger = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    table_name: str = GOLDEN_TABLE,
    check_header: bool = True,
) -> DataFrame:
    """Overwrite the golden table with customer records from the CSV files at ``input_path``.

    Lines that do not match the schema are quarantined in ``<table_name>_rejected`` with their
    file, line number and reason, so they neither fail the load nor get lost. If ``check_header``
    is enabled, a header mismatch fails the load before any table is modified.
    """
    parsed = parse_lines(read_lines(spark, input_path), BANK_CUSTOMERS)
    unaccepted_text = F.when(F.col("status") != ACCEPTED, F.col("line_text"))
    with staged(parsed.withColumn("line_text", unaccepted_text), ["status"]) as lines:
        if check_header:
            validate_header(lines, BANK_CUSTOMERS.names)
        replace_table(rejected_lines(lines), output_dir, f"{table_name}_rejected")
        return replace_table(accepted_records(lines), output_dir, table_name)


def bank_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in ``bank_export`` into the golden table, mapping fields by position."""
    input_path = table_path(data_dir, "bank_export")
    folder = output_folder(spark, output_dir)
    return ingest(spark, input_path, folder, check_header=False)


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each input file by parse status.

    The counts tell the data provider what to fix. They sum to the file's total line count,
    confirming that no lines were lost.
    """
    parsed = parse_lines(read_table(spark, data_dir, "bank_export"), BANK_CUSTOMERS)
    return parsed.groupBy("file_name", "status").agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to expose schema drift between files."""
    return infer_file_schemas(read_table(spark, data_dir, "bank_export"))


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the customer table to CSV and read it back."""
    customers = read_table(spark, data_dir, "bank_customers")
    path = f"{output_folder(spark, output_dir)}/bank_customers.csv"
    write_csv(customers, path)
    return read_csv(spark, path, customers.schema, multiline=True)


def _profile_stored_table(
    spark: SparkSession, folder: str, table_name: str
) -> TableCheck:
    check = profile_table(read_table(spark, folder, table_name))
    logger.info("%s holds %d rows", table_name, check.row_count)
    for row in check.preview:
        logger.info("  %s", row)
    return check


def validate_table(
    spark: SparkSession, data_dir: str, table_name: str = GOLDEN_TABLE
) -> DataFrame:
    """Log a table's row count and preview, then return it. Raise if it is missing or empty."""
    if not _profile_stored_table(spark, data_dir, table_name).passed:
        raise EmptyTableError(f"the table {table_name} in {data_dir} is empty")
    return read_table(spark, data_dir, table_name)


def golden_table_validation(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("bank_customers", "subscribers", "store_demand"),
) -> DataFrame:
    """Report which of the loaded tables are non-empty, and log a preview of their rows."""
    checks = {
        name: _profile_stored_table(spark, data_dir, name) for name in table_names
    }
    records = (
        {"table_name": name, "row_count": check.row_count, "passed": check.passed}
        for name, check in checks.items()
    )
    return create_local_df(
        spark, records, "table_name string, row_count bigint, passed boolean"
    )


def not_null_suite(
    spark: SparkSession, data_dir: str, table_name: str = "bank_customers"
) -> DataFrame:
    """Count missing values in each column and report the table's overall pass/fail status."""
    df = read_table(spark, data_dir, table_name)
    return expect_not_null(df, df.columns)
