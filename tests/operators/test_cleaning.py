"""Tests for column, missing-value, duplicate and outlier operators on small DataFrames."""

import pytest

from modelyard.operators.columns import drop_columns, rename_columns
from modelyard.operators.duplicates import keep_first, keep_last
from modelyard.operators.missing import drop_missing, fill_constant, fill_mean
from modelyard.operators.outliers import (
    filter_by_fences,
    filter_by_zscore,
    replace_outliers,
)
from modelyard.operators.quality import profile_table, expect_not_null
from modelyard.operators.statistics import profile_features
from tests.support import NAN, assert_rows, table


def make_numeric_df(spark, *values):
    return table(spark, [(value,) for value in values], "v double")


def test_unknown_columns_raise(spark):
    with pytest.raises(ValueError, match="absent_one"):
        drop_columns(make_numeric_df(spark, 1), ["absent_one"])
    with pytest.raises(ValueError, match="absent_one"):
        rename_columns(make_numeric_df(spark, 1), {"absent_one": "w"})


def test_imputation_treats_nan_as_missing_and_does_not_truncate_means(spark):
    rows = [(1, 5, None), (NAN, None, NAN), (None, 8, None)]
    df = table(spark, rows, "a double, b int, c double")
    filled_df = fill_mean(fill_constant(df, {"a": 0}), ["b", "c"])
    assert_rows(filled_df, [(1.0, 5.0, None), (0.0, 6.5, None), (0.0, 8.0, None)])


def test_empty_string_is_not_missing(spark):
    df = table(
        spark, [("", 1), ("NaN", 2), (None, 3), ("x", NAN)], "t string, v double"
    )
    assert_rows(drop_missing(df), [("", 1.0), ("NaN", 2.0)])
    assert_rows(
        expect_not_null(df.dropna(subset=["t"]), ["t", "v"]),
        [
            ("t", 3, 0, 0.0, True, "quality_failed"),
            ("v", 3, 1, 1 / 3, False, "quality_failed"),
        ],
    )


def test_deduplication_keeps_entire_rows_and_groups_null_keys(spark):
    rows = [(2, 1, 9), (1, 1, None), (3, None, 7), (4, None, 6)]
    df = table(spark, rows, "n int, k int, v int")
    assert_rows(keep_first(df, ["k"], ["n"]), [(1, 1, None), (3, None, 7)])
    assert_rows(keep_last(df, ["k"], ["n"]), [(2, 1, 9), (4, None, 6)])


def test_iqr_filter_keeps_missing_and_boundary_values(spark):
    df = make_numeric_df(spark, -1.5, 2, 3, 4, 5, 8.6, None, NAN)
    assert_rows(
        filter_by_fences(df, "v"), make_numeric_df(spark, -1.5, 2, 3, 4, 5, None, NAN)
    )


def test_outliers_are_replaced_with_median_of_all_values(spark):
    result_df = replace_outliers(make_numeric_df(spark, 1, 2, 3, 4, 5, 100, NAN), "v")
    inliers = [(float(value), False) for value in range(1, 6)]
    assert_rows(result_df, [*inliers, (3.5, True), (None, False)])


def test_zscore_drops_outliers_missing_values_and_groups_without_variance(
    spark, any_size
):
    valid = [
        (group, float(value % 3)) for value in range(20) for group in ("varied", None)
    ]
    invalid = [
        ("varied", 500),
        ("varied", NAN),
        ("single", 1),
        *[("constant", 0.1)] * 21,
    ]
    df = table(spark, valid + invalid, "g string, v double").repartition(5)
    assert_rows(filter_by_zscore(df, "v", ["g"]), valid)


def test_profile_skips_missing_values(spark):
    rows = [(1, 4, None), (3, None, NAN), (NAN, None, None)]
    df = table(spark, rows, "a double, b int, c double")
    assert_rows(
        profile_features(df, ["a", "b", "c"]),
        [
            ("a", 3, 1, 2.0, 2**0.5, 1.0, 3.0),
            ("b", 3, 2, 4.0, None, 4.0, 4.0),
            ("c", 3, 3, None, None, None, None),
        ],
    )


def test_table_profile_previews_five_rows(spark):
    profile = profile_table(spark.range(12))
    assert (profile.row_count, len(profile.preview), profile.passed) == (12, 5, True)
    assert not profile_table(spark.range(0)).passed
