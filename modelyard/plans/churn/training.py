"""Training, comparison and deployment of churn models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.learners import (
    CLASSIFIERS,
    TrainingLimits,
    classifier,
    forest_classifier,
)
from modelyard.models.preparation import MinMaxScaling, OneHotFlags
from modelyard.models.recipe import TrainingRecipe
from modelyard.operators.metrics import classification_scores, confusion_matrix
from modelyard.operators.missing import drop_missing
from modelyard.operators.partitioning import ensure_min_parallelism
from modelyard.operators.splitting import Split, held_out, split_rows
from modelyard.plans.churn.features import (
    CODE_LEVELS,
    interaction_stage,
    labelled_subscribers,
    scaling_stages,
)
from modelyard.plans.monitoring.baseline import Baseline
from modelyard.plans.results import empty_without_training_rows
from modelyard.schemas import CHURN_FEATURES, CHURN_MODEL
from modelyard.sources.tables import read_table, replace_table
from modelyard.tracking.loading import load_model
from modelyard.tracking.registry import (
    GATE_METRIC,
    GATE_THRESHOLD,
    NO_STAGE,
    PRODUCTION,
    gate_scores,
)
from modelyard.tracking.store import TrackingStore, artifact_folder, read_registry
from modelyard.tracking.trials import Experiment, Trial
from modelyard.workspace import cached, create_local_df, output_folder

EXPERIMENT = "subscription_churn"


def split_complete_cases(subscribers: DataFrame) -> Split:
    """Return an 80/20 train/test split of labelled subscribers with no missing features."""
    return split_rows(
        drop_missing(labelled_subscribers(subscribers)), ["subscriber_id"]
    )


def build_forest_recipe(max_depth: int, max_bins: int) -> TrainingRecipe:
    """Build the forest recipe with outlier imputation, scaling, interactions and one-hot encoding."""
    preprocessing = [
        *scaling_stages(if_constant=0.0),
        interaction_stage(),
        OneHotFlags(CODE_LEVELS),
    ]
    forest = forest_classifier(depth=max_depth, bins=max_bins)
    return TrainingRecipe(CHURN_FEATURES, "churn", forest, preprocessing)


def _rank_importances(spark: SparkSession, importances: dict[str, float]) -> DataFrame:
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    records = (
        {"feature": name, "importance": importances[name], "importance_rank": rank}
        for rank, name in enumerate(ranked_features, start=1)
    )
    return create_local_df(
        spark, records, "feature string, importance double, importance_rank int"
    )


@empty_without_training_rows(
    "feature string, importance double, importance_rank int, rows_used bigint"
)
def churn_forest_importance(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = TrainingLimits.max_depth,
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Rank the raw features by impurity-based random forest importance."""
    train_df = drop_missing(
        labelled_subscribers(read_table(spark, data_dir, "subscribers"))
    )
    row_count = train_df.count()
    recipe = TrainingRecipe(
        CHURN_FEATURES, "churn", forest_classifier(depth=max_depth, bins=max_bins)
    )
    importances = recipe.fit(
        train_df, ["subscriber_id"], row_count
    ).feature_importances()
    return _rank_importances(spark, importances).withColumn(
        "rows_used", F.lit(row_count).cast("long")
    )


@empty_without_training_rows(
    "model_type string, subscriber_id bigint, split string, churn bigint, prediction int, "
    "test_accuracy double, is_best boolean"
)
def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = TrainingLimits.max_depth,
    max_bins: int = TrainingLimits.max_bins,
    max_iterations: int = TrainingLimits.max_iterations,
    landmarks: int = TrainingLimits.landmarks,
) -> DataFrame:
    """Train each classifier type on the same split and flag the one with the best test accuracy."""
    store = TrackingStore(spark, output_folder(spark, output_dir))
    split = split_complete_cases(read_table(spark, data_dir, "subscribers"))
    scaler = MinMaxScaling(CHURN_FEATURES, if_constant=0.0)
    limits = TrainingLimits(max_depth, max_bins, max_iterations, landmarks)
    recipes = {
        name: TrainingRecipe(
            CHURN_FEATURES, "churn", classifier(name, limits), [scaler]
        )
        for name in CLASSIFIERS
    }
    trials = Experiment(store, EXPERIMENT, split, classification_scores).run_all(
        recipes
    )
    best_trial = max(trials, key=lambda trial: trial.metrics["accuracy"])
    reports = (
        trial.report("accuracy").select(
            F.lit(trial.run.name).alias("model_type"),
            "*",
            F.lit(trial is best_trial).alias("is_best"),
        )
        for trial in trials
    )
    return reduce(DataFrame.union, reports).withColumnRenamed(
        "accuracy", "test_accuracy"
    )


def _log_run_artifacts(store: TrackingStore, trial: Trial, split: Split) -> None:
    """Save the preprocessed data, feature importances and confusion matrix as run artifacts."""
    artifact_dir = artifact_folder(store.folder, trial.run.run_id)
    replace_table(
        trial.model.prepare(split.rows),
        artifact_dir,
        "prepared",
        partition_by=["split"],
    )
    importances_df = _rank_importances(store.spark, trial.model.feature_importances())
    replace_table(importances_df.coalesce(1), artifact_dir, "feature_importances")
    confusion_df = confusion_matrix(held_out(trial.predictions), "churn")
    replace_table(confusion_df, artifact_dir, "confusion_matrix")


def _deploy_model(
    store: TrackingStore, model_name: str, subscribers: DataFrame
) -> None:
    production = load_model(
        store.spark, store.folder, f"models:/{model_name}/{PRODUCTION}"
    )
    version_col = F.lit(production.model_version).cast("long").alias("model_version")
    scored_df = production.model.score(subscribers)
    output_df = scored_df.select(
        "subscriber_id", version_col, "probability", "prediction"
    )
    replace_table(output_df, store.folder, "churn_scores")
    Baseline.fit(subscribers).save(f"{store.folder}/baseline")


@empty_without_training_rows(
    "subscriber_id bigint, split string, churn bigint, prediction int, f1_score double, "
    "model_version bigint, stage string"
)
def churn_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CHURN_MODEL,
    gate: float = GATE_THRESHOLD,
    max_depth: int = TrainingLimits.max_depth,
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Run the daily churn pipeline: preprocess, train, evaluate, register and promote.

    Preprocessing is fitted on the training set only and saved with the random forest. The new
    version is promoted to production if its test F1 is at least ``gate``. Only then are all
    subscribers scored into ``churn_scores`` and a ``baseline`` saved for monitoring. The
    subscribers are read from storage once and cached for all of these steps.
    """
    store = TrackingStore(
        spark, output_folder(spark, output_dir), read_registry(spark, data_dir)
    )
    with cached(
        ensure_min_parallelism(read_table(spark, data_dir, "subscribers"))
    ) as subscribers:
        split = split_complete_cases(subscribers)
        experiment = Experiment(store, EXPERIMENT, split, gate_scores)
        trial = experiment.run("daily_forest", build_forest_recipe(max_depth, max_bins))
        _log_run_artifacts(store, trial, split)

        stage = PRODUCTION if trial.metrics[GATE_METRIC] >= gate else NO_STAGE
        version = store.register(trial.run, model_name, stage)
        if version.stage == PRODUCTION:
            _deploy_model(store, model_name, subscribers)
    return trial.report(GATE_METRIC).withColumns(
        {
            "model_version": F.lit(version.number).cast("long"),
            "stage": F.lit(version.stage),
        }
    )
