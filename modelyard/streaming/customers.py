"""Streaming upserts into the bank's golden customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.schemas import BANK_CUSTOMERS, CSV_LINES
from modelyard.sources.csv_lines import accepted_records, parse_lines, rejected_lines
from modelyard.streaming.runner import read_stream, run_stream
from modelyard.streaming.sinks import AppendTable, MergedTable, merge_latest
from modelyard.workspace import output_folder


def bank_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert customers as CSV lines arrive, instead of reloading the table each day.

    Each customer keeps the valid record with the highest ``line_id``, regardless of arrival order.
    Lines that are invalid or have no customer ID are quarantined in ``rejected_lines``.
    """
    folder = output_folder(spark, output_dir)
    quarantine = AppendTable(spark, folder, "rejected_lines")
    schema = f"{BANK_CUSTOMERS.toDDL()}, line_id bigint"
    latest_by_customer = merge_latest(["customer_id"], ["line_id"])
    customers = MergedTable(spark, f"{folder}/customers", schema, latest_by_customer)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(rejected_lines(batch_df), batch_id)
        customers.add(accepted_records(batch_df, "line_id"), batch_id)

    lines = read_stream(spark, data_dir, "bank_export", CSV_LINES)
    records = parse_lines(lines, BANK_CUSTOMERS, required=["customer_id"])
    run_stream(records, process_batch, folder, "customers", every)
    return customers.read()
