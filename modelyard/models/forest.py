"""Externally trained forests, stored on a run as arrays of nodes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.models.signature import build_double_signature

# The split feature (None for a leaf), the split threshold, and a leaf's probability of class 1.
Node = tuple[str | None, float | None, float | None]

# Sentinel node for traversals that cannot continue. Its probability is NaN.
_INVALID_NODE = 0


def _tree_to_arrays(
    tree: Sequence[Node | None], inputs: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return arrays of each node's feature index, threshold, probability and three successors.

    The successors are for values at or below the threshold, above it, and missing. A leaf is its
    own successor, so all rows in a batch can take the same number of steps.
    """
    size = len(tree) + 1
    features = np.zeros(size, dtype=np.intp)
    thresholds = np.zeros(size)
    probabilities = np.full(size, np.nan)
    successors = np.full((size, 3), _INVALID_NODE, dtype=np.intp)
    for node_id, node in enumerate(tree, start=1):
        feature, threshold, probability = node or (None, None, None)
        if feature is None and probability is not None:
            probabilities[node_id], successors[node_id] = probability, node_id
        elif feature in inputs and threshold is not None and not math.isnan(threshold):
            features[node_id], thresholds[node_id] = inputs.index(feature), threshold
            successors[node_id, :2] = 2 * node_id, 2 * node_id + 1
    successors[successors >= size] = _INVALID_NODE
    return features, thresholds, probabilities, successors


@dataclass(frozen=True)
class StoredForest:
    """A forest of decision trees stored in binary heap layout.

    The root is node 1, and node p has the children 2p (value <= threshold) and 2p + 1. A row gets
    a null score if any traversal reaches an absent or incomplete node, a feature that is not in
    ``inputs``, or a missing value.
    """

    trees: Sequence[Sequence[Node | None] | None]
    inputs: Sequence[str]

    @property
    def signature(self) -> StructType:
        """The model's input schema."""
        return build_double_signature(self.inputs)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of class 1, averaged over the trees) and ``prediction`` columns.

        Each batch traverses the trees level by level in NumPy. Expressing a forest as nested
        ``CASE`` expressions would exceed the JVM's code size limits.
        """
        tree_arrays = [
            _tree_to_arrays(tree or [None], self.inputs) for tree in self.trees
        ]

        @F.arrow_udf("double")
        def predict_probability(*columns: pa.Array) -> pa.Array:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            row_offsets = np.arange(len(values)) * len(columns)
            total = np.zeros(len(values))
            for features, thresholds, probabilities, successors in tree_arrays:
                nodes = np.ones(len(values), dtype=np.intp)
                for _ in range((len(probabilities) - 1).bit_length() - 1):
                    value = values.take(row_offsets + features.take(nodes))
                    branch = (value > thresholds.take(nodes)) + 2 * np.isnan(value)
                    nodes = successors.take(3 * nodes + branch)
                total += probabilities.take(nodes)
            return pa.array(total / len(tree_arrays), mask=np.isnan(total))

        probability = predict_probability(
            *(F.col(name).cast("double") for name in self.inputs)
        )
        scored_df = df.withColumn("probability", probability)
        return scored_df.withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )
