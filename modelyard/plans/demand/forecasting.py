"""Daily demand forecasting: naive baseline, linear regression and random forest models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import weekend_flag
from modelyard.models.learners import (
    TrainingLimits,
    forest_regressor,
    linear_regression,
)
from modelyard.models.recipe import TrainingRecipe
from modelyard.operators.least_squares import least_squares
from modelyard.operators.metrics import (
    REGRESSION_METRICS,
    regression_metrics,
    regression_scores,
)
from modelyard.operators.missing import drop_missing
from modelyard.operators.quality import QUALITY_FAILED, expect_not_null
from modelyard.operators.splitting import split_rows
from modelyard.plans.demand.series import (
    FORECAST_FEATURES,
    REPORTED_FEATURES,
    STORE_DAY,
    build_daily_features,
    previous_day_value,
    get_latest_reports,
)
from modelyard.plans.results import empty_without_training_rows
from modelyard.sources.tables import has_table, read_table, replace_table
from modelyard.tracking.store import TrackingStore
from modelyard.tracking.trials import Experiment
from modelyard.workspace import materialize, output_folder

EXPERIMENT = "demand_forecast"
EXPERIMENT_TAGS = {
    "project_name": "shelf-planning",
    "note": "Daily fruit demand per store",
}

_NEGLIGIBLE_EFFECT = 1e-6


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store error metrics for a baseline that predicts the previous day's demand."""
    reports = read_table(spark, data_dir, "store_demand").select(
        "report_id", *STORE_DAY, "demand"
    )
    forecasts = get_latest_reports(reports).withColumn(
        "prediction", previous_day_value("demand")
    )
    return regression_metrics(forecasts, "demand", by=["store_id"])


def store_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares per store and return the price, promotion and weekend coefficients."""

    def zero_if_negligible(coefficient: Column) -> Column:
        return F.when(F.abs(coefficient) < _NEGLIGIBLE_EFFECT, 0.0).otherwise(
            coefficient
        )

    effects = {
        "price_per_kg": "price_effect",
        "promo": "promo_effect",
        "weekend": "weekend_effect",
    }
    reports = read_table(spark, data_dir, "store_demand").select(
        "report_id", *STORE_DAY, "price_per_kg", "promo", "demand"
    )
    daily_df = drop_missing(get_latest_reports(reports)).withColumn(
        "weekend", weekend_flag("sale_date")
    )
    return least_squares(daily_df, list(effects), "demand", by=["store_id"]).select(
        "store_id",
        F.col("rows_used").alias("days_used"),
        zero_if_negligible(F.col("intercept")).alias("intercept"),
        *(
            zero_if_negligible(F.col("weights")[feature]).alias(name)
            for feature, name in effects.items()
        ),
    )


@empty_without_training_rows(
    "report_id bigint, quality string, split string, demand double, prediction double"
)
def quality_gated_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a not-null check, drop incomplete reports if it fails, and fit a linear regression.

    Writes ``quality_report``, ``model`` and, if the check fails, ``cleaned_reports`` to the output
    folder. A rerun overwrites them, and a passing check truncates any stale ``cleaned_reports``.
    """
    folder = output_folder(spark, output_dir)
    required_cols = [*REPORTED_FEATURES, "demand"]
    reports = read_table(spark, data_dir, "store_demand").select(
        "report_id", *required_cols
    )
    quality_df = replace_table(
        expect_not_null(reports, required_cols), folder, "quality_report"
    )
    quality_status = quality_df.first().suite_result
    if quality_status == QUALITY_FAILED:
        reports = replace_table(drop_missing(reports), folder, "cleaned_reports")
    elif has_table(spark, folder, "cleaned_reports"):
        replace_table(reports.limit(0), folder, "cleaned_reports")

    split = split_rows(reports, ["report_id"])
    recipe = TrainingRecipe(REPORTED_FEATURES, "demand", linear_regression())
    model = recipe.fit(split.train, split.key, split.train_count)
    model.save(f"{folder}/model", example=split.train)
    scored = model.score(split.rows).withColumn("quality", F.lit(quality_status))
    return scored.select("report_id", "quality", "split", "demand", "prediction")


def build_forest_recipe(
    depth: int, max_bins: int, min_split: int = 10
) -> TrainingRecipe:
    """Build a random forest recipe on the forecast features, with at least four rows per leaf."""
    learner = forest_regressor(
        depth, seed=888, min_leaf=4, min_split=min_split, bins=max_bins
    )
    return TrainingRecipe(FORECAST_FEATURES, "demand", learner)


def _create_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None, key_cols: Sequence[str]
) -> Experiment:
    daily_df = build_daily_features(read_table(spark, data_dir, "store_demand"))
    valid_df = materialize(
        drop_missing(daily_df.select(*key_cols, *FORECAST_FEATURES, "demand"))
    )
    store = TrackingStore(spark, output_folder(spark, output_dir))
    split = split_rows(valid_df, key_cols)
    return Experiment(store, EXPERIMENT, split, regression_scores, tags=EXPERIMENT_TAGS)


@empty_without_training_rows(
    "store_id bigint, sale_date date, split string, demand double, prediction double, mae double, "
    "mse double, rmse double, r2 double"
)
def demand_forecast_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = 6,
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Train a random forest to predict daily demand, log the run and report its test metrics."""
    experiment = _create_experiment(spark, data_dir, output_dir, STORE_DAY)
    trial = experiment.run("daily_forest", build_forest_recipe(depth, max_bins))
    return trial.report(*REGRESSION_METRICS)


@empty_without_training_rows(
    "max_depth int, report_id bigint, split string, demand double, prediction double, mae double, "
    "is_best boolean"
)
def demand_depth_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (2, 4, 6),
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Train one random forest per depth in separate runs and flag the one with the lowest MAE.

    Ties go to the smallest depth. Every run saves its model, including the best run.
    """
    depths = sorted(set(depths))
    experiment = _create_experiment(spark, data_dir, output_dir, ["report_id"])
    recipes = {
        f"depth_{depth}": build_forest_recipe(depth, max_bins, min_split=2)
        for depth in depths
    }
    trials = experiment.run_all(recipes)
    best_trial = min(trials, key=lambda trial: trial.metrics["mae"])
    reports = (
        trial.report("mae").select(
            F.lit(depth).alias("max_depth"),
            "*",
            F.lit(trial is best_trial).alias("is_best"),
        )
        for depth, trial in zip(depths, trials)
    )
    return reduce(DataFrame.union, reports)
