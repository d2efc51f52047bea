"""Tests for fitting, saving and scoring Spark ML pipelines."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from modelyard.functions.draws import KeyedRandom
from modelyard.models import learners
from modelyard.models.kernel import RadialFeatures
from modelyard.models.learners import (
    TrainingLimits,
    classifier,
    forest_classifier,
    forest_regressor,
)
from modelyard.models.preparation import (
    MeanImputer,
    MinMaxScaling,
    OneHotFlags,
    OutlierImputer,
)
from modelyard.models.recipe import TrainingRecipe
from modelyard.models.signature import SignatureError
from modelyard.models.trained import TrainedModel
from modelyard.operators import partitioning
from modelyard.operators.metrics import classification_scores
from tests.support import NAN, assert_rows, logged_events, max_task_bytes_read, table

ROWS = 1_500


@pytest.fixture(scope="module")
def rings(spark):
    """Return random points labelled 1 inside a circle and 0 outside it."""
    rng = KeyedRandom(["id"], seed=0)
    points_df = spark.range(ROWS).withColumns(
        {name: rng.uniform(name, -1, 1) for name in "xy"}
    )
    return points_df.withColumn("inside", (F.hypot("x", "y") < 0.8).cast("int"))


@pytest.fixture(scope="module")
def logistic(rings):
    recipe = TrainingRecipe(
        ["x", "id"], "inside", classifier("LogisticRegression"), [MinMaxScaling(["x"])]
    )
    return recipe.fit(rings, ["id"], ROWS)


def test_preprocessing_applies_training_statistics_to_new_data(spark):
    schema = "a double, flat int, unknown double"
    train_df = table(spark, [(a, 7, None) for a in (1, 2, 3, 4, 5, 100, NAN)], schema)
    stages = [
        OutlierImputer(["a", "unknown"]),
        MeanImputer(train_df.columns),
        MinMaxScaling(train_df.columns, if_constant=0.0),
    ]
    serving_df = table(spark, [(value, 9, 1) for value in (7, -50, NAN, None)], schema)
    transformed_df = Pipeline(stages=stages).fit(train_df).transform(serving_df)
    median, mean = 3.5, (1 + 2 + 3 + 4 + 5 + 3.5) / 6
    assert_rows(
        transformed_df, [((a - 1) / 4, 0.0, 0.0) for a in (7, median, mean, mean)]
    )


def test_one_hot_encoding_escapes_special_characters_and_ignores_unseen_categories(
    spark,
):
    categories = [("a",), ("it's",), ("x`\\",)]
    encoder = OneHotFlags(["word"]).fit(table(spark, categories, "word string"))
    encoded_df = encoder.transform(
        table(spark, [*categories, ("new",), (None,)], "word string")
    )
    assert encoded_df.columns == ["word_it's", "word_x`\\"]
    assert_rows(encoded_df, [(0, 0), (1, 0), (0, 1), (0, 0), (0, 0)])


def test_one_hot_encoding_rejects_too_many_categories(spark):
    with pytest.raises(ValueError, match="more than 3 levels"):
        OneHotFlags(["id"], max_levels=3).fit(spark.range(4))


def test_kernel_features_approximate_rbf_kernel(rings):
    assembled_df = VectorAssembler(
        inputCols=["x", "y"], outputCol="features"
    ).transform(rings)
    rows = RadialFeatures().fit(assembled_df).transform(assembled_df).collect()
    points = np.array([(row.x, row.y) for row in rows])
    features = np.array([row.features.toArray() for row in rows])
    squared_distances = ((points[:, np.newaxis] - points) ** 2).sum(axis=2)
    assert (
        np.abs(
            features @ features.T - np.exp(-squared_distances / (2 * points.var()))
        ).max()
        < 0.01
    )


def test_reloaded_svc_separates_rings(spark, rings, output_dir):
    model = TrainingRecipe(["x", "y"], "inside", classifier("SVC")).fit(
        rings, ["id"], ROWS
    )
    model.save(output_dir, example=rings)
    reloaded = TrainedModel.load(spark, output_dir)
    assert_rows(reloaded.score(rings), model.score(rings))
    assert classification_scores(reloaded.score(rings), "inside")["accuracy"] > 0.97
    assert_rows(
        reloaded.score(table(spark, [(None, 0)], "x double, y int")), [(None, 0, None)]
    )
    example = json.loads(Path(output_dir, "input_example.json").read_text())
    assert [list(row) for row in example] == [["x", "y"]] * 5


def test_forest_is_independent_of_input_partitioning(rings):
    recipe = TrainingRecipe(["x", "y"], "inside", forest_classifier(trees=5, depth=4))
    first, second = (
        recipe.fit(df, ["id"], ROWS) for df in (rings, rings.repartition(5, "x"))
    )
    assert_rows(first.score(rings), second.score(rings))


def test_forest_scoring_repartitions_large_file_without_changing_results(
    spark, rings, output_dir, monkeypatch
):
    recipe = TrainingRecipe(["x", "y"], "inside", forest_classifier(trees=5, depth=4))
    model = recipe.fit(rings, ["id"], ROWS)
    rings.coalesce(1).write.parquet(output_dir)
    (file,) = Path(output_dir).glob("*.parquet")
    monkeypatch.setattr(
        partitioning, "MAX_PARTITION_FILE_BYTES", file.stat().st_size // 10 + 1
    )
    scored_df = model.score(spark.read.parquet(output_dir))
    assert scored_df.rdd.getNumPartitions() == 10
    assert_rows(scored_df, model.score(rings))


@pytest.mark.parametrize("millions", [4, 24, 100])
def test_training_partition_count_scales_with_row_count(rings, millions):
    partitioned_df = partitioning.partition_for_fit(
        rings, ["id"], millions * 1_000_000, least_rows=3_000
    )
    assert partitioned_df.rdd.getNumPartitions() == 2 * millions


def test_forest_regressor_enforces_min_split_size(spark):
    (forest,) = forest_regressor(depth=3, seed=1, min_leaf=4, min_split=10).stages
    assert forest.getMinInstancesPerNode() == 5


@pytest.mark.parametrize(
    "make_learner",
    [
        lambda: forest_regressor(depth=3, seed=1, trees=3),
        lambda: classifier("SVC", TrainingLimits(max_iterations=3, landmarks=8)),
    ],
    ids=["forest", "kernel machine"],
)
def test_model_is_independent_of_core_count(rings, monkeypatch, make_learner):
    def fit_and_score(num_cores):
        monkeypatch.setattr(partitioning, "_cores", lambda df: num_cores)
        recipe = TrainingRecipe(
            ["x", "y"], "inside", replace(make_learner(), rows_worth_a_task=ROWS // 5)
        )
        return (
            recipe.fit(rings.repartition(num_cores), ["id"], ROWS)
            .score(rings)
            .collect()
        )

    assert sorted(fit_and_score(1)) == sorted(fit_and_score(4))


def test_svc_task_size_limit_does_not_change_predictions(
    spark, rings, tmp_path, monkeypatch
):
    def fit_with_task_limit(values_per_task):
        monkeypatch.setattr(learners, "_KERNEL_VALUES_PER_TASK", values_per_task)
        recipe = TrainingRecipe(
            ["x", "y"], "inside", classifier("SVC", TrainingLimits(max_iterations=5))
        )
        with logged_events(spark, tmp_path / f"events{values_per_task}") as events:
            model = recipe.fit(rings, ["id"], ROWS)
        return model, max_task_bytes_read(events)

    baseline_model, baseline_bytes = fit_with_task_limit(
        ROWS * TrainingLimits.landmarks
    )
    partitioned_model, partitioned_bytes = fit_with_task_limit(
        ROWS * TrainingLimits.landmarks // 10
    )
    assert 0 < partitioned_bytes < baseline_bytes / 5
    assert_rows(partitioned_model.score(rings), baseline_model.score(rings))


def test_recorded_params_match_estimator_params(spark):
    limits = TrainingLimits(max_depth=3, max_bins=8, max_iterations=7, landmarks=5)
    forest = classifier("RandomForest", limits)
    svc = classifier("SVC", limits)
    assert (forest.params["max_depth"], forest.params["max_bins"]) == (3, 8)
    assert (forest.stages[0].getMaxDepth(), forest.stages[0].getMaxBins()) == (3, 8)
    assert (svc.params["landmarks"], svc.params["max_iter"]) == (5, 7)
    assert (svc.stages[0].landmark_count, svc.stages[1].linear.getMaxIter()) == (5, 7)
    assert (
        forest_regressor(3, 1, min_leaf=4, min_split=10).params["min_samples_leaf"] == 5
    )


@pytest.mark.parametrize("only", [0, 1])
def test_svc_trained_on_single_class_predicts_that_class(rings, only):
    train_df = rings.withColumn("inside", F.lit(only))
    model = TrainingRecipe(["x", "y"], "inside", classifier("SVC")).fit(
        train_df, ["id"], ROWS
    )
    assert_rows(model.score(rings).select("prediction").distinct(), [(only,)])


def test_scoring_preserves_raw_columns_and_predicts_null_for_incomplete_rows(
    spark, logistic
):
    df = table(
        spark, [(1, 0.5, "old"), (2, NAN, "old")], "id int, x float, prediction string"
    )
    complete, incomplete = sorted(logistic.score(df).collect())
    assert complete.x == 0.5 and complete.prediction == int(complete.probability > 0.5)
    assert (incomplete.prediction, incomplete.probability) == (None, None)


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("id bigint", "x is absent"),
        ("id bigint, x string", "x is string, not double"),
        ("id double, x double", "id is double, not long"),
    ],
)
def test_rejects_schema_that_does_not_match_signature(
    spark, logistic, schema, complaint
):
    with pytest.raises(SignatureError, match=complaint):
        logistic.score(table(spark, [], schema))


def test_rejects_unknown_model_type_and_empty_training_data(rings):
    with pytest.raises(ValueError, match="unknown model type"):
        classifier("NeuralNet")
    with pytest.raises(ValueError, match="no rows"):
        TrainingRecipe(["x"], "inside", classifier("SVC")).fit(
            rings.limit(0), ["id"], 0
        )
