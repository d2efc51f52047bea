"""Synthetic training data of any size, for trying out the jobs before real data exists.

Random values are derived from each row's key, so a seed produces the same table on any cluster.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import (
    inflation_index,
    month_flag,
    seasonal_wave,
    weekend_flag,
)
from modelyard.functions.draws import KeyedRandom
from modelyard.functions.numeric import sigmoid
from modelyard.functions.rules import (
    BASE_DEMAND,
    HARVEST_MONTHS,
    PROMOTION_MONTHS,
    YEARLY_INFLATION,
    churn_log_odds,
    expected_demand,
)
from modelyard.schemas import CHURN_FEATURES, STORE_DEMAND

__all__ = ["invent_store_demand", "invent_subscribers"]


def invent_subscribers(
    spark: SparkSession, count: int = 1_000, seed: int = 42
) -> DataFrame:
    """Generate synthetic subscribers with churn labels sampled from the fixed log-odds formula."""
    rng = KeyedRandom(["subscriber_id"], seed)
    # Distribution parameters are means and standard deviations, or the number of categories.
    independent_columns = {
        "age": rng.normal("age", 45, 15),
        "tenure": rng.poisson("tenure", 15),
        "monthly_charges": rng.normal("monthly_charges", 65, 30),
        "contract_type": rng.choice("contract_type", 3),
        "payment_method": rng.choice("payment_method", 4),
        "tech_support": rng.choice("tech_support", 2),
        "online_backup": rng.choice("online_backup", 2),
    }
    expected_charges = F.col("monthly_charges") * F.col("tenure")
    derived_columns = {
        "total_charges": expected_charges + rng.normal("total_charges", 0, 100),
        "churn": rng.bernoulli("churn", sigmoid(churn_log_odds())).cast("long"),
    }
    base_df = spark.range(count).toDF("subscriber_id").withColumns(independent_columns)
    return base_df.withColumns(derived_columns).select(
        "subscriber_id", *CHURN_FEATURES, "churn"
    )


def invent_store_demand(
    spark: SparkSession,
    last_day: date,
    stores: int = 1,
    days: int = 5_000,
    base_demand: float = BASE_DEMAND,
    seed: int = 9999,
) -> DataFrame:
    """Generate one report per store and day through ``last_day``, using the demand formula."""
    rng = KeyedRandom(["report_id"], seed)
    first_day = last_day - timedelta(days=days - 1)
    calendar_df = spark.range(stores * days).select(
        F.col("id").alias("report_id"),
        F.floor(F.col("id") / days).alias("store_id"),
        F.date_add(F.lit(first_day), (F.col("id") % days).cast("int")).alias(
            "sale_date"
        ),
    )
    harvest_effect = seasonal_wave("sale_date", HARVEST_MONTHS)
    # Distribution parameters are ranges, means and probabilities. Prices drop in harvest season.
    feature_columns = {
        "average_temperature": rng.uniform("average_temperature", 10, 35),
        "rainfall": rng.exponential("rainfall", 5),
        "holiday": rng.bernoulli("holiday", 0.03),
        "weekend": weekend_flag("sale_date"),
        "harvest": harvest_effect,
        "price_per_kg": rng.uniform("price_per_kg", 0.5, 3) - 0.5 * harvest_effect,
        "promo_flag": month_flag(
            "sale_date", PROMOTION_MONTHS, rng.bernoulli("promo", 0.15)
        ),
    }
    inflation = inflation_index("sale_date", F.lit(first_day.year), YEARLY_INFLATION)
    report_columns = {
        "promo": F.col("promo_flag"),
        "demand": (expected_demand(base_demand) + rng.normal("demand", 0, 50))
        * inflation,
        "reported_at": F.date_add("sale_date", 1).cast("timestamp_ntz"),
    }
    return (
        calendar_df.withColumns(feature_columns)
        .withColumns(report_columns)
        .to(STORE_DEMAND)
    )
