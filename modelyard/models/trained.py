"""A fitted pipeline together with its input signature."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard import filesystem
from modelyard.functions.expressions import all_of
from modelyard.models.signature import (
    cast_to_signature,
    read_signature,
    write_signature,
)
from modelyard.operators.columns import text_columns
from modelyard.operators.encoding import encode
from modelyard.operators.missing import is_present
from modelyard.operators.partitioning import (
    sort_partitions_by_features,
    ensure_min_parallelism,
)
from modelyard.sources.tables import has_table, read_table, replace_table

EXAMPLE_ROWS = 5

_FORESTS = (RandomForestClassificationModel, RandomForestRegressionModel)


@dataclass(frozen=True)
class TrainedModel:
    """A pipeline of preprocessing stages, one ``VectorAssembler`` and a predictor, in that order.

    Features covered by ``vocabulary`` can be passed either encoded or as raw strings.
    """

    pipeline: PipelineModel
    signature: StructType
    vocabulary: DataFrame | None = None

    @property
    def predictor(self) -> Model:
        """The MLlib model at the end of the pipeline."""
        return self.pipeline.stages[-1]

    @property
    def feature_names(self) -> list[str]:
        """The names of the preprocessed feature columns, in feature vector order."""
        return self.pipeline.stages[self._assembler_position].getInputCols()

    @property
    def _assembler_position(self) -> int:
        return [
            isinstance(stage, VectorAssembler) for stage in self.pipeline.stages
        ].index(True)

    def feature_importances(self) -> dict[str, float]:
        """Return a random forest's normalized impurity-based importances by feature name."""
        return dict(
            zip(
                self.feature_names, self.predictor.featureImportances.toArray().tolist()
            )
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply only the preprocessing stages."""
        return PipelineModel(
            self.pipeline.stages[: self._assembler_position]
        ).transform(df)

    def _with_text_coded(self, df: DataFrame) -> DataFrame:
        string_cols = set(text_columns(df)) & set(self.signature.names)
        if self.vocabulary is None or not string_cols:
            return df
        vocabulary_cols = {
            name
            for (name,) in self.vocabulary.select("column_name").distinct().collect()
        }
        return encode(df, self.vocabulary, sorted(string_cols & vocabulary_cols))

    def _outputs(self) -> dict[str, Column]:
        predictor = self.predictor
        if not isinstance(predictor, ClassificationModel):
            return {"prediction": F.col("prediction")}
        outputs = {"prediction": F.col("prediction").cast("int")}
        if (
            isinstance(predictor, ProbabilisticClassificationModel)
            and predictor.numClasses <= 2
        ):
            outputs["probability"] = F.zeroifnull(
                F.get(vector_to_array(F.col("probability")), 1)
            )
        return outputs

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to raw input, plus the class 1 ``probability`` for a binary model.

        Other columns pass through unchanged. Rows that still have missing features after
        preprocessing get null outputs. Raises ``SignatureError`` on a schema mismatch.
        """
        encoded_df = self._with_text_coded(df.withColumn("_row", F.struct("*")))
        input_df = encoded_df.select(
            "_row", *cast_to_signature(encoded_df, self.signature)
        )
        if isinstance(self.predictor, _FORESTS):
            input_df = sort_partitions_by_features(
                ensure_min_parallelism(input_df), self.signature.names
            )
        scored_df = self.pipeline.transform(input_df)
        outputs = self._outputs()
        is_complete = all_of(is_present(scored_df, name) for name in self.feature_names)
        passthrough_cols = (
            F.col("_row")[name].alias(name)
            for name in df.columns
            if name not in outputs
        )
        return scored_df.select(
            *passthrough_cols,
            *(
                F.when(is_complete, value).alias(name)
                for name, value in outputs.items()
            ),
        )

    def save(self, model_dir: str, example: DataFrame) -> None:
        """Save the pipeline, vocabulary, signature and a few input rows from ``example``."""
        spark = example.sparkSession
        json_df = example.select(F.to_json(F.struct(*self.signature.names)))
        sample = [json.loads(row_json) for (row_json,) in json_df.take(EXAMPLE_ROWS)]
        self.pipeline.write().overwrite().save(model_dir)
        if self.vocabulary is not None:
            replace_table(self.vocabulary, model_dir, "vocabulary")
        write_signature(spark, model_dir, self.signature)
        filesystem.write_json(spark, f"{model_dir}/input_example.json", sample)
        filesystem.commit(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TrainedModel:
        """Load a saved model from its self-contained directory."""
        signature = read_signature(spark, model_dir)
        has_vocabulary = has_table(spark, model_dir, "vocabulary")
        vocabulary = (
            read_table(spark, model_dir, "vocabulary") if has_vocabulary else None
        )
        return cls(PipelineModel.load(model_dir), signature, vocabulary)
