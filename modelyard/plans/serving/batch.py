"""Batch inference with saved preprocessing pipelines and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import to_date_ntz
from modelyard.models.foreign import MAX_MODEL_BYTES, ExternalModel
from modelyard.models.forest import StoredForest
from modelyard.models.learners import logistic_regression
from modelyard.models.preparation import MeanImputer, MinMaxScaling, one_hot_flags
from modelyard.models.recipe import TrainingRecipe
from modelyard.models.trained import TrainedModel
from modelyard.plans.churn.features import (
    CODE_LEVELS,
    interaction_stage,
    labelled_subscribers,
    scaling_stages,
)
from modelyard.schemas import CHURN_FEATURES, CHURN_NUMERIC_FEATURES, CHURN_MODEL
from modelyard.sources.prediction_log import read_predictions
from modelyard.sources.tables import read_table
from modelyard.tracking.history import active, get_best_runs
from modelyard.tracking.loading import (
    UnknownModelError,
    find_linear_model,
    load_model,
    find_run_model,
    read_inputs,
    filter_runs_with_model,
    with_forest,
)
from modelyard.tracking.registry import PRODUCTION, STAGING
from modelyard.workspace import create_local_df, output_folder

_FOREST_SCORE_SCHEMA = (
    "prediction_id bigint, run_id string, probability double, prediction int"
)

_SHADOW_SCHEMA = """
    log_date date, production_version bigint, staging_version bigint, both_positive bigint,
    only_production bigint, only_staging bigint, both_negative bigint, unscored bigint
"""


def score_table(
    spark: SparkSession,
    data_dir: str,
    model_uri: str,
    input_path: str,
    multiline: bool = False,
) -> DataFrame:
    """Score a Parquet table or CSV files with the model at ``model_uri`` (any model type)."""
    model = load_model(spark, data_dir, model_uri).model
    return model.score(read_inputs(spark, input_path, model, multiline=multiline))


def score_with_best_model(
    spark: SparkSession,
    data_dir: str,
    input_path: str,
    metric: str = "test_accuracy",
    multiline: bool = False,
) -> DataFrame:
    """Score a Parquet table or CSV files with the best run's model (any model type).

    Selects the active run whose latest ``metric`` value is highest among those with a model, and
    adds its ``run_id`` to the output. Raises ``UnknownModelError`` if there is no such run.
    """
    runs_df = filter_runs_with_model(
        active(read_table(spark, data_dir, "training_runs"))
    )
    metrics_df = read_table(spark, data_dir, "run_metrics")
    best_run = get_best_runs(
        runs_df.select("run_id", "start_time"), metrics_df, metric, 1
    ).first()
    model = best_run and find_run_model(spark, data_dir, best_run.run_id)
    if model is None:
        raise UnknownModelError(f"{data_dir} holds no model with a logged {metric}")
    scored_df = model.score(read_inputs(spark, input_path, model, multiline=multiline))
    return scored_df.withColumn("run_id", F.lit(best_run.run_id))


def serving_features_from_training_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess logged inputs into model features using statistics from the training table.

    The fitted pipeline is saved as ``preparation`` and reloaded before use, so serving does not
    depend on the training table or on other logged rows.
    """
    pipeline_path = f"{output_folder(spark, output_dir)}/preparation"
    stages = [*scaling_stages(), interaction_stage(), one_hot_flags(CODE_LEVELS)]
    pipeline_model = Pipeline(stages=stages).fit(
        read_table(spark, data_dir, "subscribers")
    )
    pipeline_model.write().overwrite().save(pipeline_path)
    inputs_df = read_predictions(spark, data_dir, *CHURN_NUMERIC_FEATURES, *CODE_LEVELS)
    return PipelineModel.load(pipeline_path).transform(inputs_df)


def saved_model_rescore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the raw log with a logistic regression before and after a save/load round trip.

    Imputation and scaling are saved with the model, so the two probabilities match and neither
    is null.
    """
    model_path = f"{output_folder(spark, output_dir)}/model"
    train_df = labelled_subscribers(read_table(spark, data_dir, "subscribers"))
    preprocessing = [
        MeanImputer(CHURN_FEATURES),
        MinMaxScaling(CHURN_FEATURES, if_constant=0.0),
    ]
    recipe = TrainingRecipe(
        CHURN_FEATURES, "churn", logistic_regression(), preprocessing
    )
    model = recipe.fit(train_df, ["subscriber_id"], train_df.count())
    model.save(model_path, example=train_df)

    before_df = model.score(read_predictions(spark, data_dir, *CHURN_FEATURES))
    loaded_model = TrainedModel.load(spark, model_path)
    after_df = loaded_model.score(
        before_df.withColumnRenamed("probability", "probability_before")
    )
    return after_df.select(
        "prediction_id", "probability_before", "probability", "prediction"
    )


def stored_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log with the latest forest from an active run. Return no rows if there is none."""
    runs_df = with_forest(active(read_table(spark, data_dir, "training_runs")))
    latest_run = (
        runs_df.orderBy(F.desc("start_time"), "run_id").select("run_id").first()
    )
    if latest_run is None:
        return create_local_df(spark, [], _FOREST_SCORE_SCHEMA)
    trees = (
        runs_df.filter(F.col("run_id") == latest_run.run_id)
        .select("trees")
        .first()
        .trees
    )
    inputs_df = read_predictions(spark, data_dir, *CHURN_FEATURES)
    scored_df = StoredForest(trees, CHURN_FEATURES).score(inputs_df)
    run_id = F.lit(latest_run.run_id).alias("run_id")
    return scored_df.select("prediction_id", run_id, "probability", "prediction")


def score_with_pickled_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    features: Sequence[str] = CHURN_FEATURES,
    result_type: str = "double",
    max_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Score the log with a pickled model from any Python library. The file must be trusted.

    Pass only the ``features`` the model uses, since a row missing any of them is scored as null.
    ``result_type`` is the Spark type of the predictions, such as ``int`` or ``string``.
    """
    inputs_df = read_predictions(spark, data_dir, *features)
    signature = inputs_df.select(*features).schema
    model = ExternalModel.from_pickle(
        spark, model_path, signature, result_type, max_bytes
    )
    return model.score(inputs_df).select("prediction_id", "prediction")


def shadow_score_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log with the production and staging models and return daily agreement counts.

    This previews the impact of a promotion without affecting callers. The result is empty
    unless both stages have a linear model.
    """
    production, staging = (
        find_linear_model(spark, data_dir, f"models:/{CHURN_MODEL}/{stage}")
        for stage in (PRODUCTION, STAGING)
    )
    if production is None or staging is None:
        return create_local_df(spark, [], _SHADOW_SCHEMA)
    scored_df = read_predictions(
        spark,
        data_dir,
        to_date_ntz("predicted_at").alias("log_date"),
        (production.model.prediction() == 1).alias("live"),
        (staging.model.prediction() == 1).alias("shadow"),
    )
    live_positive = F.col("live")
    shadow_positive = F.col("shadow")
    return scored_df.groupBy("log_date").agg(
        F.lit(production.model_version).cast("long").alias("production_version"),
        F.lit(staging.model_version).cast("long").alias("staging_version"),
        F.count_if(live_positive & shadow_positive).alias("both_positive"),
        F.count_if(live_positive & ~shadow_positive).alias("only_production"),
        F.count_if(~live_positive & shadow_positive).alias("only_staging"),
        F.count_if(~live_positive & ~shadow_positive).alias("both_negative"),
        F.count_if(live_positive.isNull() | shadow_positive.isNull()).alias("unscored"),
    )
