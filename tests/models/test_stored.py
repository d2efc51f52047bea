"""Tests for scoring externally trained models: linear models, forests and Python functions."""

import math

import pytest
from pyspark import cloudpickle

from modelyard.models.foreign import ExternalModel
from modelyard.models.forest import StoredForest
from modelyard.models.linear import LinearModel
from tests.support import NAN, assert_rows, table

INPUTS = ("a", "b")


@pytest.fixture
def rows(spark):
    values = [(1, 1.0, None), (2, 2.0, 0), (3, 2.0, 5), (4, 2.0, None), (5, NAN, 0)]
    return table(spark, values, "id int, a double, b bigint")


def leaf(probability):
    return None, None, probability


def collect_column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


def test_linear_model_requires_only_weighted_features(rows):
    scored_df = LinearModel(-1.0, {"a": 1.0}, INPUTS).score(rows)
    assert collect_column(scored_df, "prediction") == [0, 1, 1, 1, None]
    assert collect_column(scored_df, "probability")[:2] == pytest.approx(
        [0.5, 1 / (1 + math.exp(-1))]
    )


@pytest.mark.parametrize(
    "weights", [{"id": 1.0}, {"other": 0.0}, {"a": None}, {"a": NAN}]
)
def test_linear_model_with_invalid_weight_predicts_null(rows, weights):
    assert (
        collect_column(LinearModel(1.0, weights, INPUTS).score(rows), "prediction")
        == [None] * 5
    )


@pytest.mark.parametrize(
    ("right", "below", "shares"),
    [
        (
            ("b", 0.0, None),
            [None, None, leaf(0.6), leaf(1.0)],
            [0.2, 0.6, 1.0, None, None],
        ),
        (("b", 0.0, None), [None, None, leaf(0.6)], [0.2, 0.6, None, None, None]),
        (
            ("id", 0.0, None),
            [None, None, leaf(0.6), leaf(1.0)],
            [0.2, None, None, None, None],
        ),
        (
            ("b", NAN, None),
            [None, None, leaf(0.6), leaf(1.0)],
            [0.2, None, None, None, None],
        ),
        (("b", 0.0, 0.9), [], [0.2, None, None, None, None]),
        (leaf(None), [], [0.2, None, None, None, None]),
    ],
    ids=[
        "whole",
        "absent child",
        "unknown feature",
        "no threshold",
        "no children",
        "no share",
    ],
)
def test_tree_returns_null_only_when_decision_path_is_invalid(
    rows, right, below, shares
):
    tree = [("a", 1.0, None), leaf(0.2), right, *below]
    assert (
        collect_column(StoredForest([tree], INPUTS).score(rows), "probability")
        == shares
    )


def test_forest_averages_tree_probabilities(rows):
    trees = [[("a", 1.0, None), leaf(0.25), leaf(0.5)], [leaf(0.75)]]
    assert collect_column(StoredForest(trees, INPUTS).score(rows), "prediction") == [
        0,
        1,
        1,
        1,
        None,
    ]
    assert (
        collect_column(StoredForest([*trees, []], INPUTS).score(rows), "prediction")
        == [None] * 5
    )


def test_pickled_model_scores_only_complete_rows(spark, rows, tmp_path):
    class Adder:
        def predict(self, pdf):
            return (pdf["a"] + pdf["b"]).to_numpy()

    path = tmp_path / "model.pkl"
    path.write_bytes(cloudpickle.dumps(Adder()))
    scored_df = ExternalModel.from_pickle(spark, str(path), INPUTS).score(rows)
    assert collect_column(scored_df, "prediction") == [None, 2.0, 7.0, None, None]


def test_callable_model_supports_custom_return_type(rows):
    def load_model():
        return lambda pdf: ["high" if b else "low" for b in pdf["b"]]

    scored_df = ExternalModel(load_model, INPUTS, "string").score(rows.coalesce(1))
    assert_rows(
        scored_df.select("id", "prediction").dropna(), [(2, "low"), (3, "high")]
    )
