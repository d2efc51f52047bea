"""Preconfigured MLlib estimators for the supported model types.

All of them read the ``features`` and ``label`` columns.

Forests find a row's node by traversing each tree. MLlib's ``cacheNodeIds`` would skip the traversal
and produce the same trees, but it caches a node id per row and tree for two iterations at a time,
which nearly triples the task input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from modelyard.models.kernel import RadialFeatures
from modelyard.operators.partitioning import MAX_PARTITION_ROWS

_FOREST_ROWS_PER_TASK = 3_000
_KERNEL_VALUES_PER_TASK = 8_000_000


@dataclass(frozen=True)
class TrainingLimits:
    """Approximation limits for distributed training. Each run records the limits it used.

    Trees grow to ``max_depth`` (at most 30) on features discretised into ``max_bins``. The support
    vector classifier approximates its kernel with ``landmarks`` and runs up to ``max_iterations``.
    """

    max_depth: int = 10
    max_bins: int = 32
    max_iterations: int = 100
    landmarks: int = 128


@dataclass(frozen=True)
class Learner:
    """A model type: its name, the hyperparameters to record on a run, and its pipeline stages.

    Below ``rows_worth_a_task`` rows, task scheduling overhead exceeds the work of one iteration.
    ``most_rows_in_a_task`` caps the number of rows a task reads per iteration.
    """

    name: str
    params: Mapping[str, object]
    stages: Sequence[Estimator]
    rows_worth_a_task: int = 25_000
    most_rows_in_a_task: int = MAX_PARTITION_ROWS


class _L2RegularizedEstimator(Estimator):
    """Minimises ``cost`` times the summed loss plus half the squared, unscaled weights.

    MLlib averages the loss and by default penalises standardised weights, so matching this
    objective requires a ``regParam`` that depends on the row count.
    """

    def __init__(self, linear: LogisticRegression | LinearSVC, cost: float) -> None:
        super().__init__()
        self.linear = linear.setStandardization(False)
        self.cost = cost

    def _fit(self, dataset: DataFrame) -> Model:
        if isinstance(self.linear, LinearSVC):
            # Mark the label as binary so LinearSVC can fit data that contains only one class.
            dataset = dataset.withMetadata("label", {"ml_attr": {"type": "binary"}})
        return self.linear.fit(
            dataset, {self.linear.regParam: 1 / (self.cost * dataset.count())}
        )


def _forest_params(
    forest: RandomForestClassifier | RandomForestRegressor,
) -> dict[str, object]:
    return {
        "n_estimators": forest.getNumTrees(),
        "max_depth": forest.getMaxDepth(),
        "max_bins": forest.getMaxBins(),
        "min_samples_leaf": forest.getMinInstancesPerNode(),
        "min_samples_split": 2 * forest.getMinInstancesPerNode(),
        "random_state": forest.getSeed(),
    }


def forest_classifier(
    trees: int = 100,
    depth: int = TrainingLimits.max_depth,
    bins: int = TrainingLimits.max_bins,
    seed: int = 42,
) -> Learner:
    """Build a random forest classifier that considers sqrt(n_features) features at each split."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return Learner(
        "RandomForest", _forest_params(forest), [forest], _FOREST_ROWS_PER_TASK
    )


def forest_regressor(
    depth: int,
    seed: int,
    trees: int = 100,
    min_leaf: int = 1,
    min_split: int = 2,
    bins: int = TrainingLimits.max_bins,
) -> Learner:
    """Build a bootstrapped random forest regressor that considers every feature at each split.

    MLlib has no minimum split size, so it is enforced with a minimum leaf size of at least half
    of ``min_split``. The recorded parameters are the effective sizes.
    """
    forest = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        minInstancesPerNode=max(min_leaf, math.ceil(min_split / 2)),
        featureSubsetStrategy="all",
        seed=seed,
    )
    return Learner(
        "RandomForestRegressor", _forest_params(forest), [forest], _FOREST_ROWS_PER_TASK
    )


def logistic_regression(cost: float = 1.0, *, multinomial: bool = False) -> Learner:
    """Build a logistic or softmax regression with an L2 penalty and unpenalised intercepts."""
    family = "multinomial" if multinomial else "binomial"
    iterations = 1_000
    estimator = LogisticRegression(family=family, maxIter=iterations)
    params = {"C": cost, "family": family, "max_iter": iterations}
    return Learner(
        "LogisticRegression", params, [_L2RegularizedEstimator(estimator, cost)]
    )


def support_vector_classifier(
    cost: float = 1.0,
    landmarks: int = TrainingLimits.landmarks,
    iterations: int = TrainingLimits.max_iterations,
    seed: int = 42,
) -> Learner:
    """Build a support vector classifier with an approximate RBF kernel.

    Each row expands to one feature per landmark, so more landmarks mean fewer rows per task.
    """
    stages = [
        RadialFeatures(landmarks, seed),
        _L2RegularizedEstimator(LinearSVC(maxIter=iterations, tol=1e-3), cost),
    ]
    params = {
        "C": cost,
        "kernel": "rbf",
        "landmarks": landmarks,
        "max_iter": iterations,
    }
    max_rows = min(MAX_PARTITION_ROWS, math.ceil(_KERNEL_VALUES_PER_TASK / landmarks))
    return Learner(
        "SVC", {**params, "random_state": seed}, stages, most_rows_in_a_task=max_rows
    )


def linear_regression() -> Learner:
    """Build an ordinary least squares regression with an intercept, solved in a single pass."""
    return Learner("LinearRegression", {}, [LinearRegression(solver="normal")])


CLASSIFIERS = ("RandomForest", "LogisticRegression", "SVC")


def classifier(model_type: str, limits: TrainingLimits = TrainingLimits()) -> Learner:
    """Build the binary classifier named by ``model_type``."""
    match model_type:
        case "RandomForest":
            return forest_classifier(depth=limits.max_depth, bins=limits.max_bins)
        case "LogisticRegression":
            return logistic_regression()
        case "SVC":
            return support_vector_classifier(
                landmarks=limits.landmarks, iterations=limits.max_iterations
            )
    raise ValueError(
        f"unknown model type {model_type!r}; choose one of {list(CLASSIFIERS)}"
    )
