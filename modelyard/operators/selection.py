"""Univariate feature scoring and top-k feature selection for classification."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.numeric import ratio_or_zero
from modelyard.operators.statistics import is_constant, summarise_features

# Takes a DataFrame, the feature names and the label column name. Returns one row per feature,
# with the feature name and score as the first two columns.
FeatureScorer = Callable[[DataFrame, Sequence[str], str], DataFrame]


def anova_f(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the one-way ANOVA ``f_score`` of each feature, with ``rows_used`` and ``classes``.

    The input must have no missing values. The score is infinite for a feature that varies only
    between classes, null for a constant feature, and otherwise 0 if there is a single class.
    """

    def build_moments(name: str) -> list[Column]:
        value = F.col(name).cast("double")
        has_zero_variance = is_constant(value)
        return [
            F.count("*").alias("size"),
            F.when(has_zero_variance, F.min(value))
            .otherwise(F.avg(value))
            .alias("mean"),
            F.when(has_zero_variance, 0.0)
            .otherwise(F.var_pop(value))
            .alias("variance"),
        ]

    size, mean = F.col("size"), F.col("mean")
    class_stats = summarise_features(rows, features, build_moments, by=[label])
    feature_window = Window.partitionBy("feature")
    grand_mean = F.sum(size * mean).over(feature_window) / F.sum(size).over(
        feature_window
    )

    n_rows, n_classes = F.sum(size), F.count("*")
    ssb = F.sum(size * (mean - F.col("centre")) ** 2)
    ssw = F.sum(size * F.col("variance"))
    score = F.when(
        ssw > 0, ratio_or_zero(ssb, n_classes - 1) / (ssw / (n_rows - n_classes))
    )
    return (
        class_stats.withColumn("centre", grand_mean)
        .groupBy("feature")
        .agg(
            score.when(~is_constant(mean), math.inf).alias("f_score"),
            n_rows.alias("rows_used"),
            n_classes.alias("classes"),
        )
    )


def select_top_features(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    count: int,
    scorer: FeatureScorer = anova_f,
) -> list[str]:
    """Return the ``count`` highest-scoring features, preserving their input order.

    Features with a null or NaN score rank last, and ties go to the later feature.
    """
    results = scorer(rows, features, label).collect()
    scores = {
        row[0]: row[1]
        for row in results
        if row[1] is not None and not math.isnan(row[1])
    }
    sorted_features = sorted(features, key=lambda name: scores.get(name, -math.inf))
    selected = set(sorted_features[::-1][:count])
    return [name for name in features if name in selected]
