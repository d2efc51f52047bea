"""Tests that synthetic tables match the sample schemas and follow their generating models."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from modelyard.functions.dates import weekend_flag
from modelyard.functions.numeric import sigmoid
from modelyard.functions.rules import churn_log_odds
from modelyard.operators.least_squares import least_squares
from modelyard.sources.synthetic import invent_store_demand, invent_subscribers
from modelyard.sources.tables import read_table


def test_synthetic_subscribers_match_expected_churn_rate(spark, small_dir):
    subscribers = invent_subscribers(spark, 50_000)
    assert subscribers.dtypes == read_table(spark, small_dir, "subscribers").dtypes
    observed, expected = subscribers.agg(
        F.avg("churn"), F.avg(sigmoid(churn_log_odds()))
    ).first()
    assert observed == pytest.approx(expected, rel=0.1)


def test_synthetic_demand_matches_expected_coefficients(spark, small_dir):
    reports = invent_store_demand(spark, date(2024, 1, 31), stores=500, days=31)
    assert reports.dtypes == read_table(spark, small_dir, "store_demand").dtypes
    assert reports.select("store_id", "sale_date").distinct().count() == 500 * 31
    features_df = reports.withColumn("weekend", weekend_flag("sale_date"))
    fitted = least_squares(
        features_df, ["price_per_kg", "promo", "weekend"], "demand"
    ).first()
    assert list(fitted.weights) == pytest.approx([-50, 200, 300], abs=4)
