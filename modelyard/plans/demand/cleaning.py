"""Missing value and outlier handling for demand reports, without deduplicating by store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.expressions import count_true
from modelyard.operators.missing import nans_to_null
from modelyard.operators.ordering import backfill
from modelyard.operators.outliers import filter_by_zscore, replace_outliers
from modelyard.plans.demand.series import STORE_DAY
from modelyard.sources.tables import read_table


def _read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "store_demand").select(
        "report_id", *STORE_DAY, *columns
    )


def zscore_filter(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Keep reports whose absolute demand z-score, computed per store, is below ``limit``."""
    return filter_by_zscore(
        _read_reports(spark, data_dir, "demand"), "demand", ["store_id"], limit
    )


def store_outlier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace demand outside a store's IQR fences with its median, avoiding gaps in the series."""
    return replace_outliers(
        _read_reports(spark, data_dir, "demand"), "demand", ["store_id"]
    )


def demand_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing weather and price values per store and count the fills in each row."""
    fill_cols = ["average_temperature", "rainfall", "price_per_kg"]
    null_count = count_true(F.col(name).isNull() for name in fill_cols)
    reports = nans_to_null(_read_reports(spark, data_dir, *fill_cols)).withColumn(
        "gaps_before", null_count
    )
    filled_df = backfill(
        reports, fill_cols, by=["store_id"], order_by=["sale_date", "report_id"]
    )
    return filled_df.withColumn("filled", F.col("gaps_before") - null_count).drop(
        "gaps_before"
    )
