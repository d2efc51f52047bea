"""An approximate RBF kernel feature map, so linear models can learn nonlinear boundaries.

This is the Nystroem method (Williams and Seeger, "Using the Nystroem Method to Speed Up Kernel
Machines", 2001): each row is represented by its similarity to a fixed number of landmark rows. The
cost is linear in the number of rows, whereas an exact kernel machine compares all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.draws import KeyedRandom

# Components of the landmark kernel matrix with eigenvalues below this fraction of the largest
# contribute almost nothing to the kernel and only slow down training.
_MIN_EIGENVALUE = 1e-6

_OVERSAMPLING = 20


class RadialFeaturesModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces the feature vector with one whose dot products approximate the RBF kernel."""

    gamma = Param(
        Params._dummy(), "gamma", "decay of the kernel", TypeConverters.toFloat
    )
    landmarks = Param(
        Params._dummy(), "landmarks", "the rows that others are compared with"
    )
    projection = Param(
        Params._dummy(), "projection", "matrix from similarities to features"
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        gamma = self.getOrDefault(self.gamma)
        landmarks = np.array(self.getOrDefault(self.landmarks))
        projection = np.array(self.getOrDefault(self.projection))

        @F.arrow_udf("array<double>")
        def project(batch: pa.Array) -> pa.Array:
            points = batch.flatten().to_numpy().reshape(-1, landmarks.shape[1])
            squared_norms = (points**2).sum(axis=1, keepdims=True) + (
                landmarks**2
            ).sum(axis=1)
            features = (
                np.exp(-gamma * (squared_norms - 2 * points @ landmarks.T)) @ projection
            )
            offsets = np.arange(len(points) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(offsets, features.ravel())

        name = self.getFeaturesCol()
        return dataset.withColumn(
            name, array_to_vector(project(vector_to_array(F.col(name))))
        )


class RadialFeatures(Estimator, HasFeaturesCol):
    """Fits an approximation of the RBF kernel ``exp(-gamma * squared distance)``.

    gamma is ``1 / (n_features * variance)``, with the variance taken over all feature values.
    """

    def __init__(self, landmark_count: int = 128, seed: int = 42) -> None:
        super().__init__()
        self.landmark_count = landmark_count
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> RadialFeaturesModel:
        points = dataset.select(
            vector_to_array(F.col(self.getFeaturesCol())).alias("point")
        )
        points = points.withColumn(
            "draw", KeyedRandom(["point"], self.seed).uniform("landmark")
        )
        values = points.select("draw", F.posexplode("point").alias("position", "value"))
        variance, n_features, n_distinct = values.agg(
            F.var_pop("value"), F.max("position") + 1, F.approx_count_distinct("draw")
        ).first()
        gamma = 1 / (n_features * variance) if variance else 1.0

        landmarks = self._draw_landmarks(points, n_distinct)
        squared_distances = ((landmarks[:, np.newaxis] - landmarks) ** 2).sum(axis=2)
        eigenvalues, eigenvectors = np.linalg.eigh(np.exp(-gamma * squared_distances))
        above_cutoff = eigenvalues > _MIN_EIGENVALUE * eigenvalues.max()
        projection = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        return RadialFeaturesModel(
            featuresCol=self.getFeaturesCol(),
            gamma=gamma,
            landmarks=landmarks.tolist(),
            projection=projection.tolist(),
        )

    def _draw_landmarks(self, points: DataFrame, n_distinct: int) -> np.ndarray:
        """Sample the distinct points with the lowest ``draw``, independent of partitioning."""
        candidates = points.filter(
            F.col("draw") < _OVERSAMPLING * self.landmark_count / n_distinct
        )
        sampled_rows = candidates.distinct().orderBy("draw").take(self.landmark_count)
        return np.array([row.point for row in sampled_rows])
