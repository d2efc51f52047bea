"""Logistic regressions fitted for coefficient analysis rather than serving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelyard.functions.expressions import recode
from modelyard.models.learners import logistic_regression
from modelyard.models.recipe import TrainingRecipe
from modelyard.workspace import create_local_df


def logistic_coefficients(
    df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    label: str,
    *,
    multinomial: bool = False,
    max_classes: int = 1_000,
) -> DataFrame:
    """Fit a logistic regression and return one ``coefficient`` row per class and ``term``.

    A term is a feature or ``intercept``. ``objective`` is the minimised sum of the log loss and
    half the squared weights. A binary model lists only the class with the larger label; a
    multinomial model lists every observed class, with intercepts that sum to 0. The result is
    empty with fewer than two classes, and more than ``max_classes`` raises ``ValueError``.
    """
    schema = f"{label} bigint, term string, coefficient double, objective double, rows_used bigint"
    class_counts = dict(df.groupBy(label).count().take(max_classes + 1))
    if len(class_counts) > max_classes:
        raise ValueError(f"{label} has more than {max_classes} classes")
    if len(class_counts) < 2:
        return create_local_df(df.sparkSession, [], schema)

    classes = sorted(class_counts)
    rows_used = sum(class_counts.values())
    indexed_df = df.withColumn(
        label, recode(label, {c: i for i, c in enumerate(classes)})
    )
    recipe = TrainingRecipe(
        features, label, logistic_regression(multinomial=multinomial)
    )
    model = recipe.fit(indexed_df, key_cols, rows_used).predictor
    stats = {
        "objective": model.summary.objectiveHistory[-1] * rows_used,
        "rows_used": rows_used,
    }
    class_coefficients = zip(
        classes if multinomial else classes[1:],
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray().tolist(),
    )
    records = (
        {label: class_value, "term": term, "coefficient": coefficient, **stats}
        for class_value, weights, intercept in class_coefficients
        for term, coefficient in zip([*features, "intercept"], [*weights, intercept])
    )
    return create_local_df(df.sparkSession, records, schema)
