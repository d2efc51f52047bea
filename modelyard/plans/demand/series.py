"""Daily time series features derived from the demand reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.dates import weekend_flag
from modelyard.operators.duplicates import keep_last
from modelyard.operators.missing import nans_to_null

STORE_DAY = ("store_id", "sale_date")

REPORTED_FEATURES = (
    "average_temperature",
    "rainfall",
    "holiday",
    "price_per_kg",
    "promo",
)
FORECAST_FEATURES = (*REPORTED_FEATURES, "weekend", "previous_days_demand")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the latest per store and day.

    This bounds each store to one row per calendar day regardless of report volume, so a window
    partitioned only by store is safe from skew.
    """
    return keep_last(reports, STORE_DAY, ["report_id"])


def previous_day_value(column: str) -> Column:
    """Lag ``column`` by one reported day per store, regardless of date gaps. Expects daily rows."""
    return F.lag(column).over(Window.partitionBy("store_id").orderBy("sale_date"))


def backfill(column: str) -> Column:
    """Fill nulls in ``column`` with the store's next non-null value. Expects daily rows."""
    desc_window = Window.partitionBy("store_id").orderBy(F.desc("sale_date"))
    return F.last(column, ignorenulls=True).over(desc_window)


def build_daily_features(reports: DataFrame) -> DataFrame:
    """Return ``FORECAST_FEATURES`` and demand per store and day, with NaN converted to null.

    ``reported_demand`` preserves the raw demand value.
    """
    columns = ["report_id", *STORE_DAY, *REPORTED_FEATURES, "demand"]
    daily_df = get_latest_reports(reports.select(columns)).withColumn(
        "reported", F.struct("demand")
    )
    return nans_to_null(daily_df).select(
        *columns,
        weekend_flag("sale_date").alias("weekend"),
        previous_day_value("demand").alias("previous_days_demand"),
        F.col("reported.demand").alias("reported_demand"),
    )
