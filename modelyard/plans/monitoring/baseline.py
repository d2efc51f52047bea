"""Baseline training distribution and alert thresholds for drift detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import filesystem
from modelyard.operators.drift import assign_bin, count_bins, decile_edges
from modelyard.schemas import CHURN_CATEGORICAL_FEATURES, CHURN_NUMERIC_FEATURES
from modelyard.sources.tables import read_companion, read_table, replace_table
from modelyard.workspace import create_local_df, materialize

# An alert fires when the drift score is strictly greater than its threshold.
DATA_DRIFT_THRESHOLD = 0.1
PREDICTION_DRIFT_THRESHOLD = 0.2
ALERTS = {
    "DATA_DRIFT_ALERT": ("data_drift_score", DATA_DRIFT_THRESHOLD),
    "PREDICTION_DRIFT_ALERT": ("prediction_drift_score", PREDICTION_DRIFT_THRESHOLD),
}

# Pseudo-feature name used to store the 0/1 class counts alongside the feature bin counts.
CLASS_DISTRIBUTION = "class_mix"


def feature_bins(
    edges: Mapping[str, Sequence[float]], codes: Sequence[str]
) -> dict[str, Column]:
    """Build bin expressions: deciles for features in ``edges``, raw values for ``codes``."""
    deciles = {name: assign_bin(name, bounds) for name, bounds in edges.items()}
    return deciles | {name: F.col(name) for name in codes}


def count_bins_and_classes(
    df: DataFrame, bins: Mapping[str, Column], label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per feature bin, plus the 0/1 labels under ``CLASS_DISTRIBUTION``."""
    counts = count_bins(df, {**bins, CLASS_DISTRIBUTION: F.col(label_col)}, by)
    return counts.filter(
        (F.col("feature") != CLASS_DISTRIBUTION) | F.col("bin").isin(0, 1)
    )


@dataclass(frozen=True)
class Baseline:
    """Decile edges of the numeric features, and subscriber counts per feature and bin."""

    edges: Mapping[str, Sequence[float]]
    counts: DataFrame

    @classmethod
    def fit(cls, subscribers: DataFrame) -> Baseline:
        """Compute the baseline from all ``subscribers``, including unlabelled rows."""
        edges = decile_edges(subscribers, CHURN_NUMERIC_FEATURES)
        bins = feature_bins(edges, CHURN_CATEGORICAL_FEATURES)
        return cls(
            edges, materialize(count_bins_and_classes(subscribers, bins, "churn"))
        )

    def save(self, folder: str) -> None:
        """Save counts and edges atomically, so monitoring does not need the training table."""
        spark = self.counts.sparkSession
        records = (
            {"feature": name, "edges": edges} for name, edges in self.edges.items()
        )
        edges = create_local_df(
            spark, records, "feature string, edges array<double>"
        ).coalesce(1)
        replace_table(self.counts, folder, "counts", {"edges": edges})
        filesystem.commit(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Baseline:
        """Load a saved baseline."""
        counts = read_table(spark, folder, "counts")
        return cls(
            dict(read_companion(spark, folder, "counts", "edges").collect()), counts
        )
