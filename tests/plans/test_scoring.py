"""Scoring, validation and quantile sketch tests: output files and results SQL cannot express."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.plans import churn, monitoring, serving
from modelyard.schemas import CHURN_NUMERIC_FEATURES
from modelyard.sources.csv_files import read_csv_inferred, write_csv
from modelyard.sources.tables import read_table
from tests.support import assert_rows


def assert_near_rank(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_outlier_fences_report_exact_outlier_counts(spark, medium_dir):
    subscribers = pd.read_parquet(f"{medium_dir}/subscribers.parquet")
    rows = churn.approx_outlier_fences(spark, medium_dir).collect()
    assert {row.feature for row in rows} == set(CHURN_NUMERIC_FEATURES)
    for row in rows:
        values = subscribers[row.feature].dropna()
        margin = 1.5 * (row.q3 - row.q1)
        assert_near_rank(values, row.q1, 0.25)
        assert_near_rank(values, row.q3, 0.75)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
        assert row.value_count == len(values)
        assert row.below_count == (values < row.lower_fence).sum()
        assert row.above_count == (values > row.upper_fence).sum()


def test_approx_outlier_fences_are_null_when_all_values_are_missing(spark, tables):
    tables.add("subscribers", [{"subscriber_id": 1, "age": math.nan}])
    expected = [
        (name, 0, None, None, None, None, 0, 0) for name in CHURN_NUMERIC_FEATURES
    ]
    assert_rows(churn.approx_outlier_fences(spark, tables.dir), expected)


def test_approx_daily_deciles_are_within_rank_tolerance(spark, medium_dir):
    log = pd.read_parquet(f"{medium_dir}/prediction_log.parquet").drop_duplicates(
        "prediction_id"
    )
    log_by_date = dict(list(log.groupby(log.predicted_at.dt.date)))
    rows = monitoring.approx_daily_deciles(spark, medium_dir).collect()
    assert len(rows) == len(log_by_date) * len(CHURN_NUMERIC_FEATURES) * 9
    for row in rows:
        values = log_by_date[row.log_date][row.feature].dropna()
        assert row.value_count == len(values)
        assert_near_rank(values, row.decile_value, row.decile / 10)


def test_risk_scores_match_formula_and_sampled_labels_match_probabilities(
    spark, medium_dir
):
    scores = churn.churn_risk_score(spark, medium_dir).toPandas()
    joined = scores.merge(pd.read_parquet(f"{medium_dir}/subscribers.parquet"))
    expected = joined.eval(
        "-2 + 0.04 * (65 - age) - 0.2 * tenure + 0.01 * monthly_charges"
        " - 0.8 * contract_type - 0.4 * tech_support"
    )
    np.testing.assert_allclose(joined.log_odds, expected, atol=1e-9)
    np.testing.assert_allclose(joined.probability, 1 / (1 + np.exp(-expected)))
    assert joined.drawn_label.isna().equals(expected.isna())
    expected_sum = joined.probability.sum()
    assert joined.drawn_label.sum() == pytest.approx(
        expected_sum, abs=4 * math.sqrt(expected_sum)
    )


def test_saved_split_contains_each_subscriber_once(spark, small_dir, output_dir):
    subscribers = read_table(spark, small_dir, "subscribers")
    result = churn.train_test_split(spark, small_dir, output_dir)
    train, test = (
        read_table(spark, output_dir, f"churn_{split}") for split in ("train", "test")
    )
    assert_rows(train.union(test), subscribers)
    expected_test_count = math.ceil(subscribers.count() / 5)
    assert test.count() == result.where("split = 'test'").count() == expected_test_count


def test_rerun_overwrites_scaled_and_feature_tables(
    spark, small_dir, medium_dir, output_dir
):
    churn.churn_feature_table(spark, medium_dir, output_dir)
    features = churn.churn_feature_table(spark, small_dir, output_dir)
    subscribers = read_table(spark, small_dir, "subscribers")
    assert features.count() == read_table(spark, output_dir, "churn_scaled").count()
    assert features.count() == subscribers.count()


def test_csv_holdout_matches_table_report_and_scores(
    spark, medium_dir, tmp_path, output_dir
):
    holdout_dir = str(tmp_path / "holdout")
    subscribers = read_table(spark, medium_dir, "subscribers")
    write_csv(subscribers.withColumnRenamed("churn", "target"), holdout_dir)

    model_uri = "models:/churn_model/Production"
    report = churn.validate_model(spark, medium_dir, model_uri, holdout_dir, output_dir)
    assert_rows(report, churn.holdout_validation_report(spark, medium_dir))
    assert_rows(read_csv_inferred(spark, f"{output_dir}/validation_report.csv"), report)
    metrics = read_table(spark, output_dir, "run_metrics").select(
        "metric_key", "metric_value"
    )
    metric_keys = ("test_accuracy", "test_precision", "test_recall", "test_f1")
    assert_rows(metrics, zip(metric_keys, report.first()[-4:]))

    csv_scores = churn.best_model_batch_score(spark, medium_dir, holdout_dir)
    assert_rows(csv_scores, churn.best_model_batch_score(spark, medium_dir))


def test_stored_forest_can_be_loaded_by_model_uri(spark, small_dir):
    scored = serving.stored_forest_score(spark, small_dir)
    runs = read_table(spark, small_dir, "training_runs")
    run = runs.where(F.col("run_id") == scored.first().run_id).first()
    uri = f"runs:/{run.run_id}/{run.model_path}"
    log_path = f"{small_dir}/prediction_log.parquet"
    scored_by_uri = serving.score_table(spark, small_dir, uri, log_path)
    columns = ["prediction_id", "probability"]
    assert_rows(scored_by_uri.select(columns).distinct(), scored.select(columns))


# Synthetic request bodies, each with its expected signature check result and response.
REQUESTS = [
    ('{"age":[1,3],"calls":[0,3.0]}', "ok", None, "ok", '{"predictions":[0,1]}'),
    (
        '[{"age":3,"calls":0.5,"x":"y"}]',
        "wrong_type",
        "calls",
        "ok",
        '{"predictions":[1]}',
    ),
    ('[{"age":"3","calls":true}]', "wrong_type", "age", "bad_feature", None),
    ('[{"age":null,"calls":1},{"age":2}]', "ok", None, "bad_feature", None),
    ('[{"Age":3,"calls":"x"}]', "missing_column", "age", "bad_feature", None),
    ("[]", "bad_body", None, "bad_body", None),
    ('{"age":[1],"calls":[]}', "bad_body", None, "bad_body", None),
    (None, "bad_body", None, "bad_body", None),
]
