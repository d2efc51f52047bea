"""Model training configuration and pipeline fitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.models.learners import Learner
from modelyard.models.trained import TrainedModel
from modelyard.operators.columns import columns_except
from modelyard.operators.partitioning import (
    partition_for_fit,
    sort_partitions_by_features,
)
from modelyard.operators.selection import select_top_features
from modelyard.workspace import cached


class NoTrainingRowsError(ValueError):
    """Raised when the training dataset is empty."""


class _FeatureAssembler(Estimator):
    """Assemble all non-label columns, or only the top ``keep_best`` by F-score, into a vector."""

    def __init__(self, keep_best: int | None) -> None:
        super().__init__()
        self.keep_best = keep_best

    def _fit(self, dataset: DataFrame) -> VectorAssembler:
        feature_cols = columns_except(dataset, "label")
        if self.keep_best is not None:
            feature_cols = select_top_features(
                dataset, feature_cols, "label", self.keep_best
            )
        return VectorAssembler(
            inputCols=feature_cols, outputCol="features", handleInvalid="keep"
        )


@dataclass(frozen=True)
class TrainingRecipe:
    """The preprocessing, feature selection and learner used to predict ``label`` from ``features``.

    ``vocabulary`` is the vocabulary that was used to encode the input's string features. It is
    not used during fitting, only passed through to the trained model.
    """

    features: Sequence[str]
    label: str
    learner: Learner
    preparation: Sequence[Estimator | Transformer] = ()
    keep_best: int | None = None
    vocabulary: DataFrame | None = None

    @property
    def params(self) -> dict[str, str]:
        """The parameters to log for a run."""
        params = {
            "model_name": self.learner.name,
            **self.learner.params,
            "features": ",".join(self.features),
            "preparation": ",".join(type(stage).__name__ for stage in self.preparation)
            or None,
            "k_best": self.keep_best,
        }
        return {name: str(value) for name, value in params.items() if value is not None}

    def fit(
        self, df: DataFrame, key_cols: Sequence[str], row_count: int
    ) -> TrainedModel:
        """Fit the pipeline on ``df``, which has ``row_count`` rows and the unique key ``key_cols``.

        Rows are ordered deterministically first, so seeded sampling is independent of the storage
        layout and is reproducible when a lost partition is recomputed.
        """
        if not row_count:
            raise NoTrainingRowsError(f"there are no rows to learn {self.label} from")
        label = F.col(self.label).cast("double").alias("label")
        stages = [
            *self.preparation,
            _FeatureAssembler(self.keep_best),
            *self.learner.stages,
        ]
        partitioned_df = partition_for_fit(
            df,
            key_cols,
            row_count,
            self.learner.rows_worth_a_task,
            self.learner.most_rows_in_a_task,
        )
        examples_df = partitioned_df.select(*self.features, label)
        with cached(
            sort_partitions_by_features(examples_df, examples_df.columns)
        ) as train_df:
            pipeline = Pipeline(stages=stages).fit(train_df)
        return TrainedModel(pipeline, df.select(*self.features).schema, self.vocabulary)
