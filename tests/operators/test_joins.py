"""Tests that broadcast size checks and salting affect join execution but not results."""

import pytest
from pyspark.sql import functions as F

from modelyard.operators import joins
from modelyard.operators.joins import (
    build_range_filter,
    fits_broadcast,
    lookup_join,
    apply_bloom_filter,
    salted_join,
    anti_join_distinct,
)
from modelyard.session import setting
from tests.support import assert_rows, table


def test_lookup_join_keeps_rows_with_null_and_unmatched_keys(spark, any_size):
    names = {1: "hot", 2: "cold", 9: "unused"}
    keys = [1] * 20 + [None] * 10 + [2, 3]
    df = table(spark, enumerate(keys), "id int, k int")
    joined_df = lookup_join(
        df, table(spark, names.items(), "k int, name string"), ["k"]
    )
    assert_rows(
        joined_df, [(row_id, key, names.get(key)) for row_id, key in enumerate(keys)]
    )


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_huge):
    df = table(spark, [(row_id, 1) for row_id in range(30)], "id int, k int")
    joined_df = salted_join(
        df, table(spark, [(1, "hot")], "k bigint, name string"), ["k"]
    )
    assert_rows(joined_df, [(1, row_id, "hot") for row_id in range(30)])


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(4_000).withColumn("k", F.least("id", F.lit(5)))
    lookup_df = spark.range(9).select(F.col("id").alias("k"), F.hex("id").alias("name"))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = salted_join(df, lookup_df, ["k"])
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 2_000


@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("100k", False), ("-1", False)]
)
def test_broadcast_size_check_includes_strings_and_nested_values(spark, limit, fits):
    text = F.repeat(F.lit("x"), 6_000)
    wide_df = spark.range(10).select(text.alias("text"), F.array(text).alias("nested"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        assert fits_broadcast(wide_df) is fits


def test_anti_join_returns_unmatched_rows(spark, any_size):
    left_df = table(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, v string")
    right_df = table(spark, [(1,), (3,), (3,)], "k int")
    assert_rows(anti_join_distinct(left_df, right_df, ["k"]), [(2, "b"), (4, "d")])


def test_range_filter_covers_all_keys_and_splits_at_largest_gaps(spark, monkeypatch):
    def filter_values(keys, values):
        cond = build_range_filter(table(spark, zip(keys), "k bigint"), "k")
        return sorted(
            row.k
            for row in table(spark, zip(values), "k bigint").filter(cond).collect()
        )

    assert filter_values([1, 3, 3, 20, None], range(30)) == [1, 3, 20]
    assert filter_values([], range(30)) == []
    extremes = [-(2**63), 0, 2**63 - 1]
    assert filter_values(extremes, [*extremes, 5]) == extremes
    monkeypatch.setattr(joins, "MAX_RANGES", 2)
    assert filter_values([1, 3, 20, 22], range(30)) == [1, 2, 3, 20, 21, 22]


@pytest.mark.parametrize(("words", "most_rows"), [(1 << 20, 501), (2, 5_000)])
def test_bloom_filter_keeps_all_matches_even_when_saturated(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", words)
    df = spark.range(5_000)
    keys_df = spark.range(0, 5_000, 10)
    filtered_df = apply_bloom_filter(df, keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() <= most_rows
