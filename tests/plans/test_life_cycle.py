"""Model lifecycle tests that span multiple jobs. External models are test stubs."""

import math
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from modelyard.plans import churn, demand, history, monitoring, serving
from modelyard.plans.demand.series import REPORTED_FEATURES
from modelyard.schemas import CHURN_FEATURES
from modelyard.sources.csv_files import read_csv_inferred, write_csv
from modelyard.sources.tables import read_table, replace_table
from modelyard.streaming import serve_model_stream
from modelyard.tracking.loading import UnknownModelError
from modelyard.tracking.store import TrackingStore, read_registry
from tests.support import NAN, assert_rows, stopping_at

NOON = datetime(2025, 1, 1, 12)


@pytest.fixture
def pickled(tmp_path):
    def write_pickle(model):
        path = tmp_path / "outside.pkl"
        path.write_bytes(cloudpickle.dumps(model))
        return str(path)

    return write_pickle


def latest_metrics(spark, store_dir):
    return {
        run.run_id: run.metrics
        for run in history.run_details(spark, store_dir).collect()
    }


def test_retrained_model_is_validated_registered_promoted_and_served(
    spark, small_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    holdout_dir = str(tmp_path / "holdout")
    monitoring.retrain_on_outcomes(spark, small_dir, store_dir, max_depth=4)
    (run_id,) = latest_metrics(spark, store_dir)
    model_uri = f"runs:/{run_id}/model"
    subscribers = read_table(spark, small_dir, "subscribers")
    write_csv(subscribers.withColumnRenamed("churn", "target"), holdout_dir)
    with pytest.raises(UnknownModelError, match="test_accuracy"):
        serving.score_with_best_model(spark, store_dir, holdout_dir)

    report = churn.validate_model(
        spark, store_dir, model_uri, holdout_dir, store_dir
    ).first()
    assert (
        latest_metrics(spark, store_dir)[run_id]["test_accuracy"]
        == report.accuracy
        > 0.6
    )
    for _ in range(2):
        version = history.register_model(
            spark, store_dir, model_uri, "retrained", ["team=a=b"]
        )
        expected = (1, run_id, "None", {"address": model_uri, "team": "a=b"})
        assert_rows(
            version.select("model_version", "run_id", "stage", "tags"), [expected]
        )
    assert (
        history.promote_versions(spark, store_dir, store_dir, gate=0.1).first().promoted
    )

    columns = ["subscriber_id", "probability"]
    production = serving.score_table(
        spark, store_dir, "models:/retrained/Production", holdout_dir
    )
    best = serving.score_with_best_model(spark, store_dir, holdout_dir)
    assert_rows(production.select(columns), best.select(columns))
    assert best.where("prediction = target").count() == round(
        report.accuracy * report.scored_rows
    )


def test_register_model_rejects_unknown_uri(spark, small_dir, output_dir):
    with pytest.raises(UnknownModelError):
        history.register_model(
            spark, small_dir, "models:/absent/1", "copy", output_dir=output_dir
        )


def test_model_uris_are_registered_once_in_order_of_first_use(
    spark, tables, output_dir
):
    existing = {
        "model_name": "my_model",
        "model_version": 4,
        "stage": "None",
        "source_uri": "s",
    }
    tables.add("model_versions", [existing])
    tables.add(
        "training_runs",
        [{"run_id": "r", "model_path": "fit"}],
        lifecycle_stage="deleted",
    )
    uris = [
        "runs:/r/fit",
        "models:/my_model/None",
        "models:/my_model/5",
        None,
        "runs:/r/fit",
    ]
    tables.add(
        "scoring_requests", [{"model_uri": uri} for uri in uris], received_at=NOON
    )
    tables.add(
        "scoring_requests",
        [{"model_uri": "models:/my_model/04"}],
        received_at=datetime.max,
    )
    with stopping_at(TrackingStore, "replace_registry"):
        history.register_models_by_address(spark, tables.dir, output_dir)
    for _ in range(2):
        assert_rows(
            history.register_models_by_address(spark, tables.dir, output_dir),
            [
                ("my_model", 4, None, "s", "None", None, None, False),
                (
                    "my_model",
                    5,
                    None,
                    "s",
                    "None",
                    "models:/my_model/None",
                    "platform",
                    True,
                ),
                (
                    "my_model",
                    6,
                    "r",
                    "runs:/r/fit",
                    "None",
                    "runs:/r/fit",
                    "platform",
                    True,
                ),
                (
                    "my_model",
                    7,
                    None,
                    "s",
                    "None",
                    "models:/my_model/04",
                    "platform",
                    True,
                ),
            ],
        )


def test_pickled_model_returns_strings_and_ignores_nulls_in_unused_columns(
    spark, tables, pickled
):
    rows = [
        {"prediction_id": 1, "age": 20.0},
        {"prediction_id": 2, "age": 70.0, "tenure": 1},
    ]
    tables.add("prediction_log", [*rows, {"prediction_id": 3, "age": NAN, "tenure": 1}])
    path = pickled(lambda pdf: ["old" if age > 50 else "young" for age in pdf.age])
    scored = serving.score_with_pickled_model(
        spark, tables.dir, path, ["age"], "string"
    )
    assert_rows(scored, [(1, "young"), (2, "old"), (3, None)])


def test_imported_model_does_not_depend_on_source_file(
    spark, tables, pickled, tmp_path
):
    store_dir = str(tmp_path / "store")
    path = pickled(lambda pdf: (pdf.tenure < 3) * 1)
    tables.add(
        "model_versions", [{"model_name": "rule", "model_version": 6, "stage": "None"}]
    )
    for _ in range(2):
        imported = history.import_model(
            spark, path, ["tenure:long"], "rule", store_dir, tables.dir
        )
    model_uri = imported.first().model_uri
    assert (
        model_uri == "models:/rule/7" and read_registry(spark, store_dir).count() == 2
    )
    pickled("no longer a model")

    cases = enumerate([(1, 1), (2, 0), (9, 0), (9, None), (None, 1)])
    rows = [
        {"subscriber_id": i, "tenure": tenure, "churn": label}
        for i, (tenure, label) in cases
    ]
    tables.add("subscribers", rows)
    result = churn.validate_on_subscribers(spark, tables.dir, store_dir, model_uri)
    predictions = [(0, 1, 1), (1, 0, 1), (2, 0, 0), (3, None, 0), (4, 1, None)]
    assert_rows(result, [(*row, 7, 3, 2 / 3, 0.5, 1.0, 2 / 3) for row in predictions])
    assert [
        metrics["test_precision"]
        for metrics in latest_metrics(spark, store_dir).values()
    ] == [0.5]

    tables.add(
        "scoring_requests",
        [{"body": '{"tenure":[1,5]}'}],
        request_id=1,
        received_at=NOON,
    )
    responses = serve_model_stream(
        spark, tables.dir, model_uri=model_uri, model_dir=store_dir
    )
    assert_rows(responses, [(1, "ok", '{"predictions":[1,0]}')])


@pytest.mark.parametrize("absent", ["target", "tenure"])
def test_holdout_requires_label_and_all_features(
    spark, small_dir, tmp_path, output_dir, absent
):
    subscribers = read_table(spark, small_dir, "subscribers").withColumnRenamed(
        "churn", "target"
    )
    write_csv(subscribers.drop(absent), str(tmp_path / "holdout"))
    model_uri = "models:/churn_model/Production"
    with pytest.raises(ValueError, match=absent):
        churn.validate_model(
            spark, small_dir, model_uri, str(tmp_path / "holdout"), output_dir
        )


def test_saved_pipeline_reproduces_predictions_on_csv_holdout(
    spark, medium_dir, output_dir
):
    result = churn.validate_saved_pipeline(spark, medium_dir, output_dir).toPandas()
    test, train = (result[result.split == split] for split in ("test", "train"))
    assert len(result) == len(
        pd.read_parquet(f"{medium_dir}/subscribers.parquet").dropna()
    )
    assert len(test) == math.ceil(len(result) / 5)
    assert (
        test.prediction.equals(test.prediction_before) and train.prediction.isna().all()
    )
    f1 = (
        2
        * (test.target * test.prediction).sum()
        / (test.target.sum() + test.prediction.sum())
    )
    assert f1 >= 0.68 and list(result.f1_score.unique()) == pytest.approx([f1])
    assert_rows(
        read_csv_inferred(spark, f"{output_dir}/validation_metrics.csv"),
        [result.iloc[0, -4:]],
    )
    (logged_metrics,) = latest_metrics(spark, output_dir).values()
    assert logged_metrics["test_f1"] == pytest.approx(f1)


def test_stored_model_is_selected_when_most_accurate(spark, tables, output_dir):
    rows = [{"subscriber_id": i, "age": i % 17, "tenure": i % 13} for i in range(200)]
    labelled = [{**row, "churn": int(row["age"] > row["tenure"])} for row in rows]
    unlabelled = [{"subscriber_id": 200, "age": 9}, {"subscriber_id": 201, "age": NAN}]
    tables.add("subscribers", labelled + unlabelled, **dict.fromkeys(CHURN_FEATURES, 1))
    exact_weights = {"age": 1.0, "tenure": -1.0}
    poor_weights = {"age": 1.0}
    runs = [
        {
            "run_id": "exact",
            "intercept": 0.0,
            "weights": exact_weights,
            "model_path": "fit",
        },
        {"run_id": "unmeasurable", "intercept": 0.0, "weights": poor_weights},
        {"run_id": "broken", "trees": [[{"feature": "unknown", "threshold": 1.0}]]},
    ]
    tables.add("training_runs", runs, lifecycle_stage="active", start_time=NOON)
    accuracies = {"exact": 0.5, "unmeasurable": NAN, "broken": 0.99}
    metric_rows = [
        {"run_id": run_id, "metric_value": value}
        for run_id, value in accuracies.items()
    ]
    tables.add(
        "run_metrics", metric_rows, metric_key="test_accuracy", step=0, logged_at=NOON
    )

    result = churn.best_model_of_any_kind(spark, tables.dir, output_dir, max_depth=1)
    summary = result.select(
        "best_kind", "linear_accuracy", "forest_accuracy"
    ).distinct()
    assert_rows(summary, [("linear", 1.0, 0.0)])
    assert_rows(
        result.groupBy("split").count(), [("train", 160), ("test", 40), ("serve", 1)]
    )
    assert result.where("prediction = coalesce(churn, 1)").count() == 201
    best = serving.score_with_best_model(
        spark, output_dir, f"{tables.dir}/subscribers.parquet"
    )
    assert best.first().run_id == "exact"


def test_recursive_forecast_uses_previous_forecast_as_lag(
    spark, tables, pickled, output_dir
):
    def make_report(store_id, day_offset, amount, **overrides):
        sale_date = date(2025, 1, 1) + timedelta(days=day_offset)
        return {
            "store_id": store_id,
            "sale_date": sale_date,
            "demand": amount,
            **overrides,
        }

    observed = [make_report(1, 0, 10.0), make_report(1, 1, NAN)]
    horizon = [
        make_report(1, 2, 7.0),
        make_report(1, 3, 8.0, promo=None),
        make_report(1, 9, NAN),
    ]
    features = dict.fromkeys(["report_id", *REPORTED_FEATURES], 1)
    tables.add(
        "store_demand", [*observed, *horizon, make_report(2, 0, 5.0)], **features
    )
    path = pickled(lambda pdf: 2 * pdf.previous_days_demand)
    history.import_model(
        spark, path, ["previous_days_demand"], "m", output_dir, None, "double"
    )
    assert_rows(
        demand.forecast_demand(
            spark, tables.dir, output_dir, "models:/m/1", horizon_days=3
        ),
        [
            (1, date(2025, 1, 3), 10.0, 20.0, 7.0),
            (1, date(2025, 1, 10), 20.0, 40.0, NAN),
        ],
    )


def test_week_ahead_forecast_beats_mean_without_target_leakage(
    spark, medium_dir, tables, tmp_path
):
    store_dir = str(tmp_path / "store")
    join_keys = ["store_id", "sale_date"]
    result = demand.demand_week_ahead_forecast(spark, medium_dir, store_dir)
    reports = read_table(spark, medium_dir, "store_demand")
    forecasts = result.toPandas()
    mae = (forecasts.forecast - forecasts.demand).abs().mean()
    assert (
        mae < 0.85 * (reports.toPandas().demand.mean() - forecasts.demand).abs().mean()
    )
    assert [
        metrics["mae"] for metrics in latest_metrics(spark, store_dir).values()
    ] == [pytest.approx(mae)]

    masked_demand = F.when(F.col("forecast").isNull(), F.col("demand"))
    joined = reports.join(result.select(*join_keys, "forecast"), join_keys, "left")
    replace_table(
        joined.withColumn("demand", masked_demand), tables.dir, "store_demand"
    )
    masked_result = demand.demand_week_ahead_forecast(spark, tables.dir)
    assert_rows(masked_result.drop("demand"), result.drop("demand"))
