"""Tests that train/test splits are exactly sized, deterministic and unbiased."""

import pytest
from pyspark.sql import functions as F

from modelyard.operators.splitting import hold_out_latest, split_rows
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("size", "held"), [(0, 0), (1, 1), (5, 1), (15, 3), (100_001, 20_001)]
)
def test_holds_out_20_percent_rounded_up(spark, size, held):
    split = split_rows(spark.range(size), ["id"])
    assert (split.test.count(), split.train.count()) == (held, size - held)
    assert (split.test_count, split.train_count) == (held, size - held)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2_000)
    test_df = split_rows(df, ["id"]).test
    assert_rows(split_rows(df.repartition(7), ["id"]).test, test_df)
    assert test_df.intersect(split_rows(df, ["id"], seed=1).test).count() < 120


def test_holdout_is_uniform_across_key_ranges(spark):
    test_df = split_rows(spark.range(10_000), ["id"]).test
    for _, count in test_df.groupBy(F.floor(F.col("id") / 1_000)).count().collect():
        assert count / 1_000 == pytest.approx(0.2, abs=2 / 1_000**0.5)


def test_duplicate_keys_stay_in_same_split(spark):
    split = split_rows(spark.range(90).select((F.col("id") % 9).alias("k")), ["k"])
    assert split.test_count == split.test.count() == 20
    assert split.train.intersect(split.test).isEmpty()


def test_out_of_range_test_share_raises(spark):
    with pytest.raises(ValueError, match="test share"):
        split_rows(spark.range(5), ["id"], test_share=20)


def test_holds_out_latest_period(spark):
    split = hold_out_latest(
        spark.range(10).withColumn("day", F.col("id") % 4), ["id"], "day"
    )
    assert_rows(split.test, [(3, 3), (7, 3)])
    assert (split.train_count, split.test_count) == (8, 2)
