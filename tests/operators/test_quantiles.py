"""Tests for quantile operators, using NumPy as the reference."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.operators.quantiles import (
    DECILES,
    approximate_quantiles,
    exact_quantiles,
)
from tests.support import NAN, assert_rows, table

PROBABILITIES = (0, 0.25, *DECILES, 1)

VALUES = st.one_of(st.floats(-1e6, 1e6), st.sampled_from([0.0, -0.0, 7.0, NAN, None]))


@given(st.lists(st.tuples(st.sampled_from(["a", "a", "b", None]), VALUES), min_size=30))
def test_exact_quantiles_per_group(spark, any_size, rows):
    groups = {}
    for group, value in rows:
        if value is not None and not np.isnan(value):
            groups.setdefault(group, []).append(value)
    result_df = exact_quantiles(
        table(spark, rows, "g string, v double"), "v", PROBABILITIES, ["g"]
    )
    assert_rows(
        result_df,
        [
            (g, len(v), np.quantile(v, PROBABILITIES).tolist())
            for g, v in groups.items()
        ],
    )


def test_quantile_at_integer_rank_returns_exact_value(spark, any_size):
    result = exact_quantiles(spark.range(91), "id", DECILES).first()
    assert result.quantiles == [9.0 * decile for decile in range(1, 10)]


def test_all_missing_values_return_empty_result(spark):
    df = table(spark, [(None,), (NAN,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).isEmpty()
    assert approximate_quantiles(df, "v", [0.5]).isEmpty()


def test_out_of_range_probability_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), "id", [50])


def test_approximate_quantiles_are_within_rank_tolerance(spark):
    size = 300_007
    ranks_df = spark.range(size, numPartitions=9).select(
        (F.col("id") * 7919 % size).alias("rank")
    )
    result = approximate_quantiles(ranks_df, "rank", DECILES).first()
    assert result.value_count == size
    assert result.quantiles == pytest.approx(
        [p * size for p in DECILES], abs=0.001 * size
    )
