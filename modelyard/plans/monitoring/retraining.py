"""Model retraining on labelled production data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import to_date_ntz
from modelyard.models.learners import TrainingLimits, forest_classifier
from modelyard.models.recipe import TrainingRecipe
from modelyard.operators.missing import drop_missing
from modelyard.operators.splitting import hold_out_latest
from modelyard.plans.results import empty_without_training_rows
from modelyard.schemas import CHURN_FEATURES
from modelyard.sources.prediction_log import read_with_outcomes
from modelyard.tracking.registry import gate_scores
from modelyard.tracking.store import TrackingStore
from modelyard.tracking.trials import Experiment
from modelyard.workspace import materialize, output_folder

EXPERIMENT = "churn_retraining"


@empty_without_training_rows(
    "prediction_id bigint, outcome bigint, served_prediction bigint, new_prediction int, "
    "train_rows bigint"
)
def retrain_on_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = TrainingLimits.max_depth,
    max_bins: int = TrainingLimits.max_bins,
) -> DataFrame:
    """Retrain the churn random forest on logged features and outcomes, holding out the last day.

    The split is time-based to measure how the new model performs on future traffic. Returns the
    served and new predictions for the holdout day, or no rows if there are no earlier days to
    train on.
    """
    day = to_date_ntz("predicted_at").alias("day")
    served_col = F.col("prediction").alias("served_prediction")
    labelled = read_with_outcomes(
        spark, data_dir, day, served_col, *CHURN_FEATURES
    ).drop("observed_at")
    valid_df = drop_missing(labelled, CHURN_FEATURES).filter(
        F.col("outcome").isin(0, 1)
    )
    split = hold_out_latest(materialize(valid_df), ["prediction_id"], "day")

    store = TrackingStore(spark, output_folder(spark, output_dir))
    experiment = Experiment(store, EXPERIMENT, split, gate_scores, score_training=False)
    learner = forest_classifier(depth=max_depth, bins=max_bins)
    trial = experiment.run("forest", TrainingRecipe(CHURN_FEATURES, "outcome", learner))
    return trial.predictions.select(
        "prediction_id",
        "outcome",
        "served_prediction",
        F.col("prediction").alias("new_prediction"),
        F.lit(split.train_count).cast("long").alias("train_rows"),
    )
