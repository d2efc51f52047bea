"""Feature scores and classifiers for the plant specimen dataset."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.coefficients import logistic_coefficients
from modelyard.models.learners import (
    TrainingLimits,
    logistic_regression,
    support_vector_classifier,
)
from modelyard.models.recipe import TrainingRecipe
from modelyard.operators.metrics import accuracy
from modelyard.operators.missing import drop_missing
from modelyard.operators.selection import anova_f
from modelyard.operators.splitting import held_out, split_rows
from modelyard.operators.statistics import add_missing_feature_rows
from modelyard.plans.results import empty_without_training_rows
from modelyard.sources.tables import read_table
from modelyard.tracking.loading import load_model
from modelyard.tracking.store import TrackingStore
from modelyard.tracking.trials import Experiment
from modelyard.workspace import output_folder

logger = logging.getLogger(__name__)

EXPERIMENT = "specimen_species"

MEASUREMENTS = ("leaf_length", "leaf_width", "bloom_length", "bloom_width")
SPECIES = (0, 1, 2)

_PREVIEW_ROWS = 4


def _read_complete_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    specimens_df = read_table(spark, data_dir, "specimens")
    return drop_missing(specimens_df.select("specimen_id", *MEASUREMENTS, "species"))


def _read_labelled_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_complete_specimens(spark, data_dir).filter(
        F.col("species").isin(*SPECIES)
    )


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's ANOVA F-statistic across species, or null if it is undefined."""
    scores_df = anova_f(
        _read_complete_specimens(spark, data_dir), MEASUREMENTS, "species"
    )
    is_defined = (F.col("classes") > 1) & (F.col("f_score") < math.inf)
    cleaned_df = scores_df.withColumn("f_score", F.when(is_defined, F.col("f_score")))
    return add_missing_feature_rows(cleaned_df, MEASUREMENTS).fillna(
        0, ["rows_used", "classes"]
    )


def specimen_softmax_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return softmax regression coefficients per species, in each measurement's original units."""
    df = _read_labelled_specimens(spark, data_dir)
    return logistic_coefficients(
        df, ["specimen_id"], MEASUREMENTS, "species", multinomial=True
    )


def _accuracy_score(scored: DataFrame, label: str) -> dict[str, float]:
    return scored.agg(accuracy(label).alias("accuracy")).first().asDict()


@empty_without_training_rows(
    "specimen_id bigint, leaf_length double, leaf_width double, bloom_length double, "
    "bloom_width double, split string, actual_class int, predicted_class int, accuracy double"
)
def specimen_multiclass_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "specimen_classifier",
) -> DataFrame:
    """Train, register and reload a softmax classifier, then report actual and predicted classes."""
    store = TrackingStore(spark, output_folder(spark, output_dir))
    split = split_rows(_read_labelled_specimens(spark, data_dir), ["specimen_id"])
    recipe = TrainingRecipe(
        MEASUREMENTS, "species", logistic_regression(multinomial=True)
    )
    tags = {"description": "Softmax regression on the four unscaled measurements"}
    experiment = Experiment(
        store, EXPERIMENT, split, _accuracy_score, score_training=False
    )
    trial = experiment.run("softmax", recipe, tags)
    version = store.register(trial.run, model_name)

    loaded_model = load_model(spark, store.folder, version.model_uri).model
    report_df = loaded_model.score(split.rows).select(
        "specimen_id",
        *MEASUREMENTS,
        "split",
        F.col("species").cast("int").alias("actual_class"),
        F.col("prediction").alias("predicted_class"),
        F.lit(trial.metrics["accuracy"]).alias("accuracy"),
    )
    for row in held_out(report_df).take(_PREVIEW_ROWS):
        logger.info("%s", row)
    return report_df


@empty_without_training_rows(
    "specimen_id bigint, split string, label int, prediction int"
)
def kernel_svm_classifier(
    spark: SparkSession,
    data_dir: str,
    species: int = 1,
    max_iterations: int = TrainingLimits.max_iterations,
    landmarks: int = TrainingLimits.landmarks,
) -> DataFrame:
    """Train and apply a one-vs-rest SVM with an RBF kernel for the given ``species``.

    Species 1 lies between the other two, so it is not linearly separable. If the training set
    contains only one class, that class is always predicted.
    """
    is_target = (F.col("species") == species).cast("int")
    split = split_rows(
        _read_complete_specimens(spark, data_dir).withColumn("label", is_target),
        ["specimen_id"],
    )
    learner = support_vector_classifier(landmarks=landmarks, iterations=max_iterations)
    recipe = TrainingRecipe(MEASUREMENTS, "label", learner)
    model = recipe.fit(split.train, split.key, split.train_count)
    return model.score(split.rows).select("specimen_id", "split", "label", "prediction")
