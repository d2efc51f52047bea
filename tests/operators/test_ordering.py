"""Tests that sliced window operators match standard window functions over each full group."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelyard.operators import slicing
from modelyard.operators.ordering import (
    backfill,
    last_rows,
    top_rows,
    with_neighbours,
    with_previous,
    with_row_number,
)
from tests.support import assert_rows, table

ORDER = {"by": ["group"], "order_by": ["time", "id"]}


def group_window():
    return Window.partitionBy("group").orderBy("time", "id")


@pytest.fixture
def events(spark):
    """Build events with hot and null keys, tied and null times, and null runs spanning slices."""
    rng = random.Random(0)
    times = [
        None,
        *(datetime(2025, 1, 1) + timedelta(microseconds=step) for step in range(30)),
    ]
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", None, f"cold {row_id % 40}"]),
            rng.choice(times),
            rng.random() if rng.random() < 0.08 else None,
        )
        for row_id in range(600)
    ]
    return table(
        spark, rows, "id bigint, group string, time timestamp_ntz, value double"
    )


def test_neighbours_match_lag_and_lead(events, any_size):
    values = F.struct("id", "value")
    lag_lead = (window_fn(values).over(group_window()) for window_fn in (F.lag, F.lead))
    assert_rows(
        with_neighbours(events, ["id", "value"], **ORDER), events.select("*", *lag_lead)
    )


def test_row_numbers(events, any_size):
    expected = events.withColumn("place", F.row_number().over(group_window()))
    assert_rows(with_row_number(events, "place", **ORDER), expected)


def test_row_numbers_without_groups(events, any_size):
    expected = events.withColumn("place", F.col("id") + 1)
    assert_rows(with_row_number(events, "place", order_by=["id"]), expected)


def test_previous_values_include_nulls(events, any_size):
    expected = events.select(
        "*", *(F.lag(name).over(group_window()) for name in ("id", "value"))
    )
    assert_rows(with_previous(events, ["id", "value"], **ORDER), expected)


def test_backfill_propagates_across_all_null_slices(events, any_size):
    window = group_window().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    expected = events.withColumn(
        "value", F.first("value", ignorenulls=True).over(window)
    )
    assert_rows(backfill(events, ["value"], **ORDER), expected)


def test_skewed_group_is_split_even_when_all_times_are_equal(spark, monkeypatch):
    monkeypatch.setattr(slicing, "ROWS_PER_SLICE", 500)
    df = spark.range(100_000).withColumns({"group": F.lit("hot"), "time": F.lit(0)})
    slice_sizes_df = slicing.with_slice_id(df, **ORDER).groupBy(slicing.SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 6_000


def test_slice_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(slicing, "ROWS_PER_SLICE", 1)
    monkeypatch.setattr(slicing, "MAX_CUTS", 20)
    sliced_df = slicing.with_slice_id(spark.range(5_000), [], ["id"])
    assert 10 < sliced_df.select(slicing.SLICE).distinct().count() <= 21


def test_top_and_last_rows(spark):
    rows = [(1, 1, 0.5), (2, 1, None), (3, 1, 0.9), (4, 2, 0.5)]
    df = table(spark, rows, "id int, g int, v double")
    top_df = top_rows(df, 3, [F.desc_nulls_last("v"), F.asc("id")], rank="place")
    assert_rows(top_df.select("id", "place"), [(3, 1), (1, 2), (4, 3)])
    assert_rows(
        last_rows(df, 2, by=["g"], order_by=["id"]).select("id"), [(2,), (3,), (4,)]
    )
