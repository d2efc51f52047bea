"""Tests for metrics, feature scores, least squares and drift against reference calculations."""

import math

import numpy as np
import pytest

from modelyard.operators.drift import population_stability_index
from modelyard.operators.least_squares import least_squares
from modelyard.operators.metrics import binary_metrics, regression_metrics
from modelyard.operators.selection import anova_f, select_top_features
from tests.support import NAN, assert_rows, table


def test_binary_metrics_skip_non_binary_values_and_return_zero_for_zero_denominators(
    spark,
):
    mixed_pairs = [(1, 1), (1, 1), (0, 1), (1, 0), (1, 0), (0, 0), (2, 1), (1, None)]
    rows = [*(("mixed", *pair) for pair in mixed_pairs), ("negative", 0, 0)]
    assert_rows(
        binary_metrics(
            table(spark, rows, "g string, y int, prediction int"), "y", by=["g"]
        ),
        [
            ("mixed", 2, 1, 2, 1, 6, 2, 0.5, 2 / 3, 0.5, 4 / 7),
            ("negative", 0, 0, 0, 1, 1, 0, 1.0, 0.0, 0.0, 0.0),
        ],
    )


def test_r2_handles_constant_labels_and_single_row_groups(spark):
    pairs_by_group = {
        "varied": [(1, 2), (3, 6), (NAN, 1)],
        "exact": [(0.1, 0.1)] * 7,
        "off": [(0.1, 0.2)] * 7,
        "single": [(1, 1)],
    }
    rows = [(group, *pair) for group, pairs in pairs_by_group.items() for pair in pairs]
    scored_df = table(spark, rows, "g string, y double, prediction double").repartition(
        3
    )
    assert_rows(
        regression_metrics(scored_df, "y", by=["g"]).select("g", "pairs", "r2"),
        [("varied", 2, -4.0), ("exact", 7, 1.0), ("off", 7, 0.0), ("single", 1, None)],
    )


@pytest.fixture
def classes(spark):
    rows = [
        (0.1, 0.3 * y, x, x, y)
        for x, y in [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1)]
    ]
    return table(spark, rows, "flat double, perfect double, early int, late int, y int")


def test_anova_scores(classes):
    assert_rows(
        anova_f(classes, ["flat", "perfect", "early"], "y"),
        [("flat", None, 6, 2), ("perfect", math.inf, 6, 2), ("early", 13.5, 6, 2)],
    )


def test_feature_selection_preserves_order_and_prefers_later_feature_on_ties(classes):
    features = ["early", "late", "perfect", "flat"]
    assert select_top_features(classes, features, "y", 2) == ["late", "perfect"]
    assert select_top_features(classes, features, "y", 9) == features


def test_feature_selection_accepts_custom_score_function(spark, classes):
    def score_by_length(df, features, label):
        return table(
            spark, [(name, len(name)) for name in features], "feature string, score int"
        )

    assert select_top_features(classes, ["early", "late"], "y", 1, score_by_length) == [
        "early"
    ]


def test_least_squares_matches_numpy_and_is_null_without_unique_solution(spark):
    data = np.random.default_rng(0).normal(1_000, 1, size=(40, 3))
    groups = {
        "full": data,
        "few": data[:2],
        "constant": np.column_stack([np.full(40, 0.1), data[:, 1:]]),
        "dependent": np.column_stack([0.3 * data[:, 1] + 0.7, data[:, 1:]]),
    }
    rows = [(name, *row) for name, values in groups.items() for row in values.tolist()]
    df = table(spark, rows, "g string, a double, b double, y double").repartition(3)
    models = {row.g: row for row in least_squares(df, ["a", "b"], "y", ["g"]).collect()}

    expected = np.linalg.lstsq(np.column_stack([np.ones(40), data[:, :2]]), data[:, 2])[
        0
    ]
    assert [models["full"].intercept, *models["full"].weights] == pytest.approx(
        expected
    )
    for name in ("few", "constant", "dependent"):
        assert [models[name].intercept, *models[name].weights] == [None] * 3


def test_psi_includes_bins_from_baseline_and_observed_data(spark):
    def psi_term(p, q):
        return (p - q) * math.log(p / q)

    baseline_rows = [("f", 0, 5), ("f", 1, 3), ("f", None, 2)]
    baseline_df = table(spark, baseline_rows, "f string, bin int, count int")
    counts = {"same": {0: 10, 1: 6, None: 4}, "moved": {None: 1, 7: 3}}
    rows = [
        (day, "f", *bin_count)
        for day, bins in counts.items()
        for bin_count in bins.items()
    ]
    observed_df = table(spark, rows, "day string, f string, bin int, count int")
    psi_df = population_stability_index(observed_df, baseline_df, on=["f"], by=["day"])
    scores = dict(psi_df.select("day", "drift_score").collect())
    assert scores["same"] == 0
    psi = (
        psi_term(1e-4, 0.5)
        + psi_term(1e-4, 0.3)
        + psi_term(0.25, 0.2)
        + psi_term(0.75, 1e-4)
    )
    assert scores["moved"] == pytest.approx(psi)
