"""Per-store time series views and features for demand forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.dates import (
    inflation_index,
    month_flag,
    seasonal_wave,
    weekend_flag,
)
from modelyard.functions.rules import (
    HARVEST_MONTHS,
    PROMOTION_MONTHS,
    YEARLY_INFLATION,
    expected_demand,
)
from modelyard.operators.ordering import last_rows
from modelyard.operators.statistics import with_statistics
from modelyard.plans.demand.series import (
    STORE_DAY,
    build_daily_features,
    get_latest_reports,
    backfill,
)
from modelyard.sources.tables import read_table


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per store and day, with a weekend flag and lagged demand.

    Missing lagged demand is backward-filled per store. This leaks the target into the first day
    of a series, so training excludes those days.
    """
    daily_df = build_daily_features(read_table(spark, data_dir, "store_demand"))
    return daily_df.select(
        *STORE_DAY,
        "average_temperature",
        "rainfall",
        "weekend",
        "holiday",
        "price_per_kg",
        "promo",
        "demand",
        backfill("previous_days_demand").alias("previous_days_demand"),
    )


def latest_days_per_store(
    spark: SparkSession, data_dir: str, days: int = 20
) -> DataFrame:
    """Return each store's latest ``days`` reported days, numbered in ascending date order."""
    output_cols = ["report_id", "price_per_kg", "demand"]
    daily_df = get_latest_reports(
        read_table(spark, data_dir, "store_demand").select(*STORE_DAY, *output_cols)
    )
    recent_df = last_rows(daily_df, days, by=["store_id"], order_by=["sale_date"])
    day_no = F.row_number().over(Window.partitionBy("store_id").orderBy("sale_date"))
    return recent_df.select(*STORE_DAY, day_no.alias("day_no"), *output_cols)


def demand_rule_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based demand estimate per report from calendar, season, promotion and price."""
    reports = read_table(spark, data_dir, "store_demand").select(
        "report_id", *STORE_DAY, "price_per_kg", "promo"
    )
    first_years = reports.groupBy("store_id").agg(
        F.year(F.min("sale_date")).alias("first_year")
    )
    feature_exprs = {
        "sale_year": F.year("sale_date"),
        "sale_month": F.month("sale_date"),
        "weekend": weekend_flag("sale_date"),
        "inflation": inflation_index("sale_date", "first_year", YEARLY_INFLATION),
        "harvest": F.round(seasonal_wave("sale_date", HARVEST_MONTHS), 9),
        "promo_flag": month_flag("sale_date", PROMOTION_MONTHS, otherwise="promo"),
    }
    features_df = with_statistics(reports, first_years, ["store_id"]).withColumns(
        feature_exprs
    )
    estimate = expected_demand() * F.col("inflation")
    return features_df.select("report_id", *feature_exprs, estimate.alias("estimate"))
