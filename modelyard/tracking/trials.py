"""Steps shared by all training jobs: fit, save, score, evaluate and record."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard import filesystem
from modelyard.models.recipe import TrainingRecipe
from modelyard.models.trained import TrainedModel
from modelyard.operators.columns import columns_except
from modelyard.operators.splitting import Split, held_out
from modelyard.sources.tables import replace_table
from modelyard.tracking.records import MODEL_PATH, Run
from modelyard.tracking.store import TrackingStore, artifact_folder

MAX_PARALLEL_TRIALS = 4

# Takes the scored test set and the label column name; returns the metrics to log.
Evaluator = Callable[[DataFrame, str], Mapping[str, float | None]]


@dataclass(frozen=True)
class Trial:
    """A recorded run. ``predictions`` holds the scored rows without the feature columns."""

    run: Run
    model: TrainedModel
    predictions: DataFrame
    metrics: Mapping[str, float | None]

    def report(self, *metrics: str) -> DataFrame:
        """Return the predictions with the given test metrics added as constant columns."""
        metric_columns = {
            name: F.lit(self.metrics[name]).cast("double") for name in metrics
        }
        return self.predictions.withColumns(metric_columns)


class Experiment:
    """A group of runs that share a train/test split and evaluation metrics.

    The experiment is searchable by its ``tags``. Predictions are saved for all rows, or only for
    the test set if ``score_training`` is False.
    """

    def __init__(
        self,
        store: TrackingStore,
        name: str,
        split: Split,
        evaluate: Evaluator,
        *,
        tags: Mapping[str, str] | None = None,
        score_training: bool = True,
    ) -> None:
        self.store = store
        self.name = name
        self.split = split
        self.evaluate = evaluate
        self.tags = tags or {}
        self.score_training = score_training

    def fit(
        self,
        run_name: str,
        recipe: TrainingRecipe,
        tags: Mapping[str, str] | None = None,
    ) -> tuple[Run, TrainedModel]:
        """Fit a model on the training set and save it, without recording the run.

        If an earlier attempt at the same run already saved a model, that model is reused.
        """
        spark, split = self.store.spark, self.split
        run = Run(
            self.name,
            run_name,
            recipe.params,
            split.data_version,
            tags or {},
            self.tags,
        )
        model_dir = f"{artifact_folder(self.store.folder, run.run_id)}/{MODEL_PATH}"
        if filesystem.is_committed(spark, model_dir):
            return run, TrainedModel.load(spark, model_dir)
        model = recipe.fit(split.train, split.key, split.train_count)
        model.save(model_dir, example=split.train)
        return run, model

    def run(
        self,
        run_name: str,
        recipe: TrainingRecipe,
        tags: Mapping[str, str] | None = None,
    ) -> Trial:
        """Fit a model on the training set, save its predictions and record the test metrics."""
        run, model = self.fit(run_name, recipe, tags)
        split = self.split
        artifact_dir = artifact_folder(self.store.folder, run.run_id)
        df = split.rows if self.score_training else held_out(split.rows)
        passthrough_columns = columns_except(df, *recipe.features, recipe.label)
        scored = model.score(df).select(
            *passthrough_columns, recipe.label, "prediction"
        )
        predictions = replace_table(scored, artifact_dir, "predictions")
        metrics = self.evaluate(held_out(predictions), recipe.label)
        self.store.record_run(run, metrics, model.signature)
        return Trial(run, model, predictions, metrics)

    def run_all(self, recipes: Mapping[str, TrainingRecipe]) -> list[Trial]:
        """Run one trial per run name and return the results in input order.

        Trials run concurrently because a single fit leaves the cluster idle between iterations.
        """
        with ThreadPoolExecutor(MAX_PARALLEL_TRIALS) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.store.spark)(self.run), name, recipe
                )
                for name, recipe in recipes.items()
            ]
            return [future.result() for future in futures]
