"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from modelyard.catalog import JOBS
from modelyard.operators import slicing
from modelyard.operators.quantiles import exact_quantiles


@pytest.fixture
def plan_of(spark, small_dir, as_if_huge, capsys):
    def explain(job_name):
        JOBS[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("best_model_batch_score", 0),
        ("churn_risk_score", 0),
        ("fill_missing_values", 0),
        ("title_case_surnames", 0),
        ("first_prediction_per_subscriber", 1),
        ("top_churn_risks", 1),
        ("attach_outcomes", 2),
        ("demand_feature_table", 2),
        ("naive_forecast_errors", 2),
        ("store_linear_models", 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_feature_drift",
        "revalidate_top_runs",
        "runs_overview",
        "surname_category_codes",
        "zscore_filter",
    ],
)
def test_plan_has_no_broadcast_cartesian_product_collect_list_or_python_udf(
    plan_of, name
):
    assert not re.search("Broadcast|Cartesian|collect_list|EvalPython", plan_of(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("best_run_per_experiment")
    assert "EqualTo(metric_key,test_accuracy)" in plan
    assert "EqualTo(lifecycle_stage,active)" in plan
    assert "trees" not in plan


def test_downstream_filters_do_not_duplicate_slice_lookup_expression(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(slicing, "ROWS_PER_SLICE", 1)
    exact_quantiles(spark.range(1_000), "id", [0.5]).explain()
    assert len(capsys.readouterr().out) < 200_000
