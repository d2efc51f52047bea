"""Champion/challenger comparison of new and stored churn models on a shared holdout set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.forest import StoredForest
from modelyard.models.learners import TrainingLimits, forest_classifier
from modelyard.models.linear import LinearModel
from modelyard.models.recipe import TrainingRecipe
from modelyard.models.trained import TrainedModel
from modelyard.operators.missing import drop_missing
from modelyard.plans.churn.training import EXPERIMENT, split_complete_cases
from modelyard.plans.results import empty_without_training_rows
from modelyard.schemas import CHURN_FEATURES
from modelyard.sources.tables import read_table
from modelyard.tracking.addresses import run_model_uri
from modelyard.tracking.history import active, get_best_runs
from modelyard.tracking.loading import (
    Scorer,
    find_model,
    find_run_model,
    with_forest,
    with_linear_model,
)
from modelyard.tracking.registry import gate_scores
from modelyard.tracking.store import TrackingStore
from modelyard.tracking.trials import Experiment
from modelyard.workspace import output_folder

_METRIC = "test_accuracy"

# Maps each stored model type to its class and a filter for runs that logged that type.
_STORED_MODEL_TYPES = {
    "linear": (LinearModel, with_linear_model),
    "forest": (StoredForest, with_forest),
}


@dataclass(frozen=True)
class _Candidate:
    kind: type
    run_id: str
    model_uri: str | None
    accuracy: float

    def load(self, store: TrackingStore) -> Scorer:
        """Load the model by URI, falling back to its run ID if the URI is missing or unresolved."""
        spark, store_dir = store.spark, store.folder
        resolved = self.model_uri and find_model(
            spark, store_dir, self.model_uri, self.kind
        )
        return (
            resolved.model
            if resolved
            else find_run_model(spark, store_dir, self.run_id, self.kind)
        )


def _evaluate_best_stored_model(
    spark: SparkSession, data_dir: str, model_type: str, test_df: DataFrame
) -> _Candidate | None:
    """Evaluate the best logged model of a type, if any. Null predictions count as incorrect."""
    model_cls, filter_runs = _STORED_MODEL_TYPES[model_type]
    runs = filter_runs(active(read_table(spark, data_dir, "training_runs")))
    candidate_runs = runs.select(
        "run_id", "start_time", run_model_uri().alias("model_uri")
    )
    best_run = get_best_runs(
        candidate_runs, read_table(spark, data_dir, "run_metrics"), _METRIC, 1
    ).first()
    if best_run is None:
        return None
    scored_df = find_run_model(spark, data_dir, best_run.run_id, model_cls).score(
        test_df
    )
    is_correct = F.col("prediction").eqNullSafe(F.col("churn"))
    (accuracy,) = scored_df.agg(F.avg(is_correct.cast("int"))).first()
    return _Candidate(model_cls, best_run.run_id, best_run.model_uri, accuracy)


@empty_without_training_rows(
    "subscriber_id bigint, split string, churn bigint, prediction int, best_kind string, "
    "trained_accuracy double, linear_accuracy double, forest_accuracy double"
)
def best_model_of_any_kind(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = TrainingLimits.max_depth,
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Compare a new random forest to the top stored linear and forest models; score with the best.

    The run history is copied to the output directory, along with the new run and each candidate's
    accuracy on the shared holdout set. Ties go to the new forest, then to the linear model.
    Unlabelled subscribers are assigned to the ``serve`` split.
    """
    store = TrackingStore(spark, output_folder(spark, output_dir))
    store.import_history(data_dir)
    split = split_complete_cases(read_table(spark, data_dir, "subscribers"))
    recipe = TrainingRecipe(
        CHURN_FEATURES, "churn", forest_classifier(depth=max_depth, bins=max_bins)
    )
    experiment = Experiment(store, EXPERIMENT, split, gate_scores, score_training=False)
    trial = experiment.run("challenger", recipe)

    run = trial.run
    accuracy = trial.metrics["accuracy"]
    evaluations = {
        "trained": _Candidate(TrainedModel, run.run_id, run.model_uri, accuracy)
    }
    evaluations |= {
        name: _evaluate_best_stored_model(spark, data_dir, name, split.test)
        for name in _STORED_MODEL_TYPES
    }
    candidates = {
        name: candidate for name, candidate in evaluations.items() if candidate
    }
    for candidate in candidates.values():
        store.log_metrics(candidate.run_id, {_METRIC: candidate.accuracy})
    best_model_type = max(candidates, key=lambda name: candidates[name].accuracy)

    subscribers = drop_missing(
        read_table(spark, data_dir, "subscribers"), CHURN_FEATURES
    )
    unlabelled_df = subscribers.filter(
        F.col("churn").isNull() | ~F.col("churn").isin(0, 1)
    )
    serving_df = unlabelled_df.withColumn("split", F.lit("serve")).select(
        split.rows.columns
    )
    scored_df = (
        candidates[best_model_type].load(store).score(split.rows.union(serving_df))
    )
    accuracy_cols = (
        F.lit(candidate and candidate.accuracy).cast("double").alias(f"{name}_accuracy")
        for name, candidate in evaluations.items()
    )
    best_type_col = F.lit(best_model_type).alias("best_kind")
    return scored_df.select(
        "subscriber_id", "split", "churn", "prediction", best_type_col, *accuracy_cols
    )
