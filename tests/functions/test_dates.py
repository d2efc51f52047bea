"""Tests for calendar features and timestamp arithmetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from modelyard.functions.dates import (
    from_epoch_millis,
    hour_of,
    inflation_index,
    seasonal_wave,
    weekend_flag,
)
from tests.support import apply_column_function


def test_hour_truncation_ignores_session_dst_transitions(spark):
    cases = {
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2),
        datetime(2025, 11, 2, 1, 59, 59, 999_999): datetime(2025, 11, 2, 1),
        datetime(1969, 12, 31, 23, 1): datetime(1969, 12, 31, 23),
    }
    assert apply_column_function(spark, hour_of, cases, "timestamp_ntz") == cases


def test_from_epoch_millis_returns_timestamp_ntz(spark):
    cases = {1_719_033_665_798: datetime(2024, 6, 22, 5, 21, 5, 798_000), None: None}
    assert apply_column_function(spark, from_epoch_millis, cases, "bigint") == cases


def test_weekend_flag_marks_saturday_and_sunday(spark):
    cases = {
        date(2025, 1, 3): 0,
        date(2025, 1, 4): 1,
        date(2025, 1, 5): 1,
        date(2025, 1, 6): 0,
    }
    assert apply_column_function(spark, weekend_flag, cases, "date") == cases


def test_seasonal_wave_peaks_after_three_months_and_opposite_phases_cancel(spark):
    cases = {date(2025, 3, 1): 0, date(2025, 6, 1): 1, date(2025, 12, 1): -1}
    single_wave = apply_column_function(
        spark, lambda day: seasonal_wave(day, [3]), cases, "date"
    )
    combined = apply_column_function(
        spark, lambda day: seasonal_wave(day, [3, 9]), cases, "date"
    )
    assert single_wave == pytest.approx(cases)
    assert combined == pytest.approx(dict.fromkeys(cases, 0))


def test_inflation_is_not_compounded(spark):
    cases = {date(2020, 12, 31): 1.0, date(2021, 1, 1): 1.03, date(2030, 1, 1): 1.3}
    actual = apply_column_function(
        spark, lambda day: inflation_index(day, F.lit(2020), 0.03), cases, "date"
    )
    assert actual == pytest.approx(cases)
