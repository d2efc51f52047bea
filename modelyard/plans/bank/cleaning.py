"""Data cleaning jobs that prepare the customer table for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.parsing import parse_long, parse_timestamp
from modelyard.functions.text import strip, title_case
from modelyard.operators.columns import rename_columns
from modelyard.operators.duplicates import keep_first
from modelyard.operators.missing import drop_missing, fill_constant, fill_mean
from modelyard.operators.outliers import filter_by_fences, filter_by_zscore
from modelyard.sources.tables import read_table
from modelyard.workspace import materialize


def title_case_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from surnames and convert them to title case."""
    customers = read_table(spark, data_dir, "bank_customers")
    return customers.select(
        "row_no", title_case(strip("surname")).alias("clean_surname")
    )


def bank_table_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete, typed row per customer, excluding salary and balance outliers.

    Order matters because each step computes statistics on the previous step's output: impute
    balance and salary, drop incomplete rows, deduplicate by keeping each customer's first row,
    filter salaries by z-score, then filter balances by Tukey fences.
    """
    customers = read_table(spark, data_dir, "bank_customers")
    imputed = fill_mean(fill_constant(customers, {"balance": 0.0}), ["salary"])
    complete = drop_missing(imputed).select(
        "customer_id", "row_no", "surname", "balance", "salary", "branch", "joined_on"
    )
    deduplicated = materialize(keep_first(complete, ["customer_id"], ["row_no"]))
    inliers = filter_by_fences(filter_by_zscore(deduplicated, "salary"), "balance")
    typed = inliers.withColumns(
        {
            "surname": title_case(strip("surname")),
            "branch": parse_long(strip("branch")),
            "joined_on": parse_timestamp(strip("joined_on")),
        }
    )
    return rename_columns(typed, {"customer_id": "id"})
