"""Tests for training jobs: holdout metrics, agreement with exact solutions, and saved outputs."""

import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from modelyard.models.recipe import TrainingRecipe
from modelyard.models.trained import TrainedModel
from modelyard.operators.missing import drop_missing
from modelyard.plans import bank, churn, demand, history, monitoring, serving, specimens
from modelyard.plans.bank.feature_store import FIXED_CODES
from modelyard.plans.bank.training import NUMERIC_FEATURES
from modelyard.plans.demand.series import REPORTED_FEATURES
from modelyard.plans.specimens.classification import MEASUREMENTS
from modelyard.schemas import CHURN_FEATURES
from modelyard.sources.tables import has_table, read_table, replace_table
from modelyard.streaming import hourly_monitor_stream
from modelyard.tracking.store import TrackingStore, artifact_folder, read_registry
from tests.support import assert_rows, logged_events, count_table_scans, stopping_at


def read_pandas(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def expected_test_split(pdf):
    test = pdf[pdf.split == "test"]
    assert len(test) == math.ceil(pdf.split.isin(["train", "test"]).sum() / 5)
    return test


def compute_f1(actual, predicted):
    return 2 * (actual * predicted).sum() / (actual.sum() + predicted.sum())


def recorded_runs(spark, output_dir):
    return history.run_details(spark, output_dir).collect()


def with_intercept(features):
    return np.column_stack([np.asarray(features, dtype=float), np.ones(len(features))])


def class_probabilities(features, coefficients):
    """Return softmax probabilities, treating a single coefficient row as a binary model."""
    logits = with_intercept(features) @ coefficients.T
    if len(coefficients) == 1:
        logits = np.column_stack([np.zeros(len(logits)), logits])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def objective(features, labels, coefficients):
    p_true = class_probabilities(features, coefficients)[
        np.arange(len(labels)), labels.astype(int)
    ]
    return -np.log(p_true).sum() + (coefficients[:, :-1] ** 2).sum() / 2


def fit_newton(features, labels, n_logits=1):
    """Return the coefficients that minimize :func:`objective`, using Newton's method."""
    x = with_intercept(features)
    penalty = np.tile([*np.ones(x.shape[1] - 1), 1e-9], n_logits)
    targets = np.eye(max(n_logits, 2))[labels.astype(int)][:, -n_logits:]
    coefficients = np.zeros((n_logits, x.shape[1]))
    for _ in range(30):
        p = class_probabilities(features, coefficients)[:, -n_logits:]
        gradient = ((p - targets).T @ x).ravel() + penalty * coefficients.ravel()
        curvature = p[:, :, None] * (np.eye(n_logits) - p[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", curvature, x, x).reshape(
            len(penalty), -1
        )
        coefficients -= np.linalg.solve(hessian + np.diag(penalty), gradient).reshape(
            n_logits, -1
        )
    return coefficients


def test_bank_coefficients_minimize_objective(spark, medium_dir):
    train = read_pandas(medium_dir, "bank_customers")[
        [*NUMERIC_FEATURES, "exited"]
    ].dropna()
    features = train[list(NUMERIC_FEATURES)]
    labels = train.exited
    result = (
        bank.bank_logistic_coefficients(spark, medium_dir).toPandas().set_index("term")
    )
    coefficients = result.coefficient[[*NUMERIC_FEATURES, "intercept"]].to_numpy()[None]
    min_loss = objective(features, labels, fit_newton(features, labels))
    assert objective(features, labels, coefficients) == pytest.approx(
        min_loss, rel=1e-6
    )
    assert list(result.objective) == pytest.approx([min_loss] * 9, rel=1e-6)
    assert set(result.rows_used) == {len(train)}


@pytest.mark.parametrize("species", [[0, 1, 2], [0, 2]])
def test_softmax_coefficients_minimize_objective(spark, tables, species):
    tables.add(
        "specimens",
        tables.sample("specimens").filter(pc.field("species").isin(species)),
    )
    train = read_pandas(tables.dir, "specimens").dropna()
    features = train[list(MEASUREMENTS)]
    labels = train.species.map(species.index)
    result = specimens.specimen_softmax_coefficients(spark, tables.dir).toPandas()
    pivoted = result.pivot(index="species", columns="term", values="coefficient")
    coefficients = pivoted.loc[species, [*MEASUREMENTS, "intercept"]].to_numpy()
    min_loss = objective(features, labels, fit_newton(features, labels, len(species)))
    assert objective(features, labels, coefficients) == pytest.approx(
        min_loss, rel=1e-5
    )
    assert list(result.objective) == pytest.approx(
        [min_loss] * coefficients.size, rel=1e-5
    )
    assert pivoted.intercept.sum() == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize(
    "job",
    [
        bank.bank_train_and_log,
        bank.bank_train_register_serve,
        churn.best_model_of_any_kind,
        churn.churn_forest_importance,
        churn.churn_lifecycle,
        churn.compare_classifiers,
        churn.validate_saved_pipeline,
        demand.demand_depth_sweep,
        demand.demand_forecast_training,
        demand.demand_week_ahead_forecast,
        demand.quality_gated_regression,
        specimens.kernel_svm_classifier,
        specimens.specimen_multiclass_report,
    ],
)
def test_job_without_training_rows_warns_and_returns_empty_result(
    spark, tables, caplog, job
):
    for name in ("bank_customers", "subscribers", "store_demand", "specimens"):
        tables.add(name, [])
    assert job(spark, tables.dir).isEmpty()
    assert "trained no model" in caplog.text


def test_single_class_input_returns_no_coefficients(spark, tables):
    tables.add(
        "bank_customers",
        tables.sample("bank_customers").filter(pc.field("exited") == 1),
    )
    assert bank.bank_logistic_coefficients(spark, tables.dir).isEmpty()


def test_bank_forest_is_logged_and_scores_raw_customers(spark, medium_dir, output_dir):
    result = bank.bank_train_and_log(spark, medium_dir, output_dir)
    test = expected_test_split(result.toPandas())
    f1 = compute_f1(test.exited, test.prediction)
    assert f1 >= 0.55 and list(test.f1.unique()) == pytest.approx([f1])

    (run,) = recorded_runs(spark, output_dir)
    assert run.params["model_name"] == "RandomForest"
    assert set(run.metrics) == {"accuracy", "precision", "recall", "f1"}
    raw_path = f"{medium_dir}/bank_customers.parquet"
    scored = serving.score_table(
        spark, output_dir, f"runs:/{run.run_id}/model", raw_path
    )
    columns = ["row_no", "prediction"]
    assert result.select(columns).exceptAll(scored.select(columns)).isEmpty()


@pytest.mark.parametrize("model_type", ["LogisticRegression", "SVC"])
def test_other_model_types_train_on_feature_table(
    spark, small_dir, output_dir, model_type
):
    bank.bank_feature_store(spark, small_dir, output_dir)
    bank.train_exit_classifier(spark, output_dir, output_dir, model_type=model_type)
    (run,) = recorded_runs(spark, output_dir)
    model = TrainedModel.load(spark, f"{artifact_folder(output_dir, run.run_id)}/model")
    assert (run.params["model_name"], len(model.feature_names)) == (model_type, 10)


def test_string_column_encoding_is_saved_with_model(spark, small_dir, output_dir):
    result = bank.train_exit_classifier(
        spark, small_dir, output_dir, "bank_customers", "LogisticRegression"
    )
    (run,) = recorded_runs(spark, output_dir)
    raw_path = f"{small_dir}/bank_customers.parquet"
    scored = serving.score_table(
        spark, output_dir, f"runs:/{run.run_id}/model", raw_path
    )
    columns = ["row_no", "prediction"]
    assert result.select(columns).exceptAll(scored.select(columns)).isEmpty()


def test_served_bank_model_is_optimal_and_registered_once(
    spark, medium_dir, output_dir
):
    with stopping_at(TrackingStore, "register"):
        bank.bank_train_register_serve(spark, medium_dir, output_dir)
    for _ in range(2):
        result = bank.bank_train_register_serve(
            spark, medium_dir, output_dir
        ).toPandas()
    (version,) = (
        read_registry(spark, output_dir).where("model_name = 'my_model'").collect()
    )
    assert version.tags and set(result.model_version) == {version.model_version}
    assert [run.run_id for run in recorded_runs(spark, output_dir)] == [version.run_id]

    customers = read_pandas(medium_dir, "bank_customers").set_index("row_no")
    encoded = customers.assign(
        **{col: customers[col].map(codes) for col, codes in FIXED_CODES.items()}
    )
    features = encoded[[*NUMERIC_FEATURES, *FIXED_CODES]].dropna()
    assert len(result) == len(features)
    scored = result.set_index("row_no").loc[features.index]
    expected_test_split(scored)
    assert (scored.split == "serve").equals(scored.exited.isna())
    is_training = scored.split == "train"
    optimal_coefficients = fit_newton(features[is_training], scored.exited[is_training])
    expected = class_probabilities(features, optimal_coefficients)
    np.testing.assert_allclose(scored.probability, expected[:, 1], atol=1e-3)
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_reloaded_model_matches_reference_fit_on_raw_log(spark, medium_dir):
    train = read_pandas(medium_dir, "subscribers").dropna(subset="churn")
    raw = train[list(CHURN_FEATURES)]

    def preprocess(pdf):
        return (pdf[raw.columns].fillna(raw.mean()) - raw.min()) / (
            raw.max() - raw.min()
        )

    log = (
        read_pandas(medium_dir, "prediction_log")
        .drop(columns="prediction")
        .drop_duplicates()
    )
    scored = (
        serving.saved_model_rescore(spark, medium_dir)
        .toPandas()
        .merge(log, how="outer")
    )
    expected = class_probabilities(
        preprocess(scored), fit_newton(preprocess(raw), train.churn)
    )
    assert len(scored) == len(log)
    np.testing.assert_allclose(scored.probability, expected[:, 1], atol=1e-3)
    np.testing.assert_array_equal(scored.probability, scored.probability_before)


def test_forest_importance_ranks_strong_features_above_weak_features(spark, medium_dir):
    result = (
        churn.churn_forest_importance(spark, medium_dir).toPandas().set_index("feature")
    )
    strong = result.loc[["tenure", "monthly_charges", "contract_type"]]
    weak = result.loc[["payment_method", "tech_support", "online_backup"]]
    assert result.importance.sum() == pytest.approx(1) and strong.importance.sum() > 0.5
    assert strong.importance_rank.max() < weak.importance_rank.min()


def test_all_classifiers_are_compared_on_same_split(spark, medium_dir, output_dir):
    result = churn.compare_classifiers(spark, medium_dir, output_dir).toPandas()
    assert result.groupby("subscriber_id").split.nunique().max() == 1
    accuracies = {
        run.run_name: run.metrics["accuracy"]
        for run in recorded_runs(spark, output_dir)
    }
    assert set(accuracies) == set(result.model_type) and len(accuracies) == 3
    for name, group in result.groupby("model_type"):
        test = expected_test_split(group)
        accuracy = (test.churn == test.prediction).mean()
        assert accuracy >= 0.82
        assert [*group.test_accuracy.unique(), accuracies[name]] == pytest.approx(
            [accuracy] * 2
        )
    (best_model_type,) = result[result.is_best].model_type.unique()
    assert accuracies[best_model_type] == max(accuracies.values())


def test_churn_lifecycle_trains_model_and_logs_metrics_and_artifacts(
    spark, medium_dir, output_dir
):
    result = churn.churn_lifecycle(spark, medium_dir, output_dir).toPandas()
    test = expected_test_split(result)
    f1 = compute_f1(test.churn, test.prediction)
    assert f1 >= 0.68 and list(result.f1_score.unique()) == pytest.approx([f1])
    assert set(result.stage) == {"Production" if f1 >= 0.75 else "None"}
    versions = read_pandas(medium_dir, "model_versions").query(
        "model_name == 'churn_model'"
    )
    assert set(result.model_version) == {versions.model_version.max() + 1}

    (run,) = recorded_runs(spark, output_dir)
    artifact_dir = artifact_folder(output_dir, run.run_id)
    assert set(run.metrics) == {"accuracy", "precision", "recall", "f1_score"}
    assert read_pandas(artifact_dir, "confusion_matrix").cell_count.sum() == len(test)
    assert len(read_pandas(artifact_dir, "feature_importances")) == 13
    prepared = read_pandas(artifact_dir, "prepared")
    assert len(prepared[prepared.split == "test"]) == len(test)
    assert list(prepared[prepared.split == "train"].age.agg(["min", "max"])) == [0, 1]


def test_first_version_below_promotion_threshold_is_not_served(
    spark, tables, output_dir
):
    tables.copy("subscribers")
    result = churn.churn_lifecycle(spark, tables.dir, output_dir, gate=1.0)
    assert_rows(result.select("model_version", "stage").distinct(), [(1, "None")])
    assert not has_table(spark, output_dir, "churn_scores")
    assert not Path(output_dir, "baseline").exists()


def test_churn_lifecycle_restart_is_idempotent(
    spark, small_dir, output_dir, monkeypatch
):
    with stopping_at(TrackingStore, "log_metrics"):
        churn.churn_lifecycle(spark, small_dir, output_dir, gate=0.0)
    monkeypatch.delattr(TrainingRecipe, "fit")
    with stopping_at(churn.training, "load_model"):
        churn.churn_lifecycle(spark, small_dir, output_dir, gate=0.0)
    churn.churn_lifecycle(spark, small_dir, output_dir, gate=0.0)

    (run,) = recorded_runs(spark, output_dir)
    run_versions = read_registry(spark, output_dir).where(f"run_id = '{run.run_id}'")
    assert_rows(run_versions.select("stage"), [("Production",)])
    assert len(read_pandas(output_dir, "churn_scores")) == len(
        read_pandas(small_dir, "subscribers")
    )
    monitor_output = hourly_monitor_stream(
        spark, small_dir, baseline_dir=f"{output_dir}/baseline"
    )
    assert_rows(monitor_output, hourly_monitor_stream(spark, small_dir))


def test_churn_lifecycle_scans_input_once_and_supports_segment_metrics(
    spark, small_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    with logged_events(spark, tmp_path / "events") as events:
        churn.churn_lifecycle(spark, small_dir, store_dir, gate=0.0, max_depth=3)
    assert count_table_scans(events, "subscribers") <= 1
    segments = churn.holdout_metrics_by_segment(
        spark, small_dir, ["contract_type"], store_dir
    )
    # Rows with a null payment method are still scored: it is one-hot encoded as all zeros.
    complete = (
        read_pandas(small_dir, "subscribers").drop(columns="payment_method").dropna()
    )
    actual = segments.where("scored_rows > 0").select("segment", "scored_rows")
    assert_rows(
        actual, complete.contract_type.astype(int).astype(str).value_counts().items()
    )


def test_retraining_holds_out_latest_day(spark, medium_dir, output_dir):
    result = monitoring.retrain_on_outcomes(spark, medium_dir, output_dir).toPandas()
    assert (result.new_prediction == result.outcome).mean() >= 0.74
    log = (
        read_pandas(medium_dir, "prediction_log")
        .drop_duplicates()
        .dropna(subset=list(CHURN_FEATURES))
    )
    labelled_ids = read_pandas(medium_dir, "prediction_outcomes").dropna().prediction_id
    labelled = log[log.prediction_id.isin(labelled_ids)]
    is_latest_day = labelled.predicted_at.dt.date == labelled.predicted_at.max().date()
    assert sorted(result.prediction_id) == sorted(labelled.prediction_id[is_latest_day])
    assert set(result.train_rows) == {(~is_latest_day).sum()}
    assert len(recorded_runs(spark, output_dir)) == 1


def test_retraining_requires_at_least_two_days_of_data(spark, tables):
    row = {"prediction_id": 1, "predicted_at": datetime(2025, 1, 1), "outcome": 1}
    tables.add("prediction_log", [row], **dict.fromkeys(CHURN_FEATURES, 1))
    tables.add("prediction_outcomes", [row], observed_at=datetime(2025, 1, 2))
    assert monitoring.retrain_on_outcomes(spark, tables.dir).isEmpty()


def test_quality_gated_regression_matches_least_squares_fit(
    spark, medium_dir, output_dir
):
    result = demand.quality_gated_regression(spark, medium_dir, output_dir).toPandas()
    joined = result.merge(read_pandas(output_dir, "cleaned_reports"))
    assert len(joined) == len(read_pandas(medium_dir, "store_demand").dropna())
    assert (
        set(joined.quality) == {"quality_failed"}
        and len(read_pandas(output_dir, "quality_report")) == 6
    )
    expected_test_split(joined)
    design = with_intercept(joined[list(REPORTED_FEATURES)])
    is_training = joined.split == "train"
    weights = np.linalg.lstsq(design[is_training], joined.demand[is_training])[0]
    np.testing.assert_allclose(joined.prediction, design @ weights)


def test_cleaning_is_skipped_when_quality_checks_pass(
    spark, small_dir, tables, output_dir
):
    clean_reports = drop_missing(read_table(spark, small_dir, "store_demand"))
    replace_table(clean_reports, tables.dir, "store_demand")
    result = demand.quality_gated_regression(spark, tables.dir, output_dir)
    assert result.first().quality == "quality_passed"
    assert not has_table(spark, output_dir, "cleaned_reports")

    demand.quality_gated_regression(spark, small_dir, output_dir)
    demand.quality_gated_regression(spark, tables.dir, output_dir)
    assert read_table(spark, output_dir, "cleaned_reports").isEmpty()


def test_demand_forest_beats_mean_baseline(spark, medium_dir, output_dir):
    result = demand.demand_forecast_training(spark, medium_dir, output_dir).toPandas()
    test = expected_test_split(result)
    errors = test.demand - test.prediction
    mae, mse = errors.abs().mean(), (errors**2).mean()
    expected = {
        "mae": mae,
        "mse": mse,
        "rmse": mse**0.5,
        "r2": 1 - mse / test.demand.var(ddof=0),
    }
    assert result[list(expected)].iloc[0].to_dict() == pytest.approx(expected)
    assert [run.metrics for run in recorded_runs(spark, output_dir)] == [
        pytest.approx(expected)
    ]
    assert (
        mae
        <= 0.7
        * (test.demand - result.demand[result.split == "train"].mean()).abs().mean()
    )
    experiments = history.search_experiments_by_tag(spark, output_dir)
    assert_rows(
        experiments.select("experiment_name", "active_runs"), [("demand_forecast", 1)]
    )


def test_deeper_demand_forests_have_lower_mae(spark, medium_dir, output_dir):
    result = demand.demand_depth_sweep(spark, medium_dir, output_dir).toPandas()
    mae_by_depth = {}
    for depth, group in result.groupby("max_depth"):
        test = expected_test_split(group)
        mae_by_depth[depth] = (test.demand - test.prediction).abs().mean()
        assert list(group.mae.unique()) == pytest.approx([mae_by_depth[depth]])
    assert mae_by_depth[6] < mae_by_depth[2]
    assert set(result[result.is_best].max_depth) == {
        min(mae_by_depth, key=mae_by_depth.get)
    }
    logged_params = [run.params for run in recorded_runs(spark, output_dir)]
    assert {params["max_depth"] for params in logged_params} == set("246")
    assert {params["min_samples_leaf"] for params in logged_params} == {"4"}


def test_multiclass_report_uses_registered_model(spark, medium_dir, output_dir):
    result = specimens.specimen_multiclass_report(
        spark, medium_dir, output_dir
    ).toPandas()
    test = expected_test_split(result)
    accuracy = (test.actual_class == test.predicted_class).mean()
    assert accuracy >= 0.95 and list(result.accuracy.unique()) == pytest.approx(
        [accuracy]
    )
    (run,) = recorded_runs(spark, output_dir)
    assert "description" in run.tags
    assert_rows(read_registry(spark, output_dir).select("run_id"), [(run.run_id,)])


def test_kernel_svm_separates_middle_species_from_rest(spark, medium_dir):
    test = expected_test_split(
        specimens.kernel_svm_classifier(spark, medium_dir).toPandas()
    )
    assert (test.label == test.prediction).mean() >= 0.93
