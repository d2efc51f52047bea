"""Feature preprocessing estimators for ML pipelines.

Each estimator fits a plain ``SQLTransformer`` with the training statistics embedded as literals.
A saved pipeline therefore applies identical preprocessing in training and serving, supports
streaming, and loads in any Spark application, with or without this package.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import nan_to_null
from modelyard.operators.columns import unpivot_features
from modelyard.operators.missing import column_means
from modelyard.operators.outliers import quartile_fences
from modelyard.operators.statistics import summarise_features

MAX_LEVELS = 1_000


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _nan_to_null_sql(column: str) -> str:
    return f"nanvl(double({_quote_identifier(column)}), NULL)"


def _build_sql_transformer(
    drop_cols: Sequence[str], expressions: Mapping[str, str]
) -> SQLTransformer:
    passthrough = f"* EXCEPT ({', '.join(map(_quote_identifier, drop_cols))})"
    outputs = [
        f"{sql} AS {_quote_identifier(name)}" for name, sql in expressions.items()
    ]
    return SQLTransformer(
        statement=f"SELECT {', '.join([passthrough, *outputs])} FROM __THIS__"
    )


class _ColumnRewriteEstimator(Estimator):
    """Base estimator that replaces ``columns`` with SQL expressions fitted on the training data."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__()
        self.columns = list(columns)

    @abstractmethod
    def _expressions(self, df: DataFrame) -> dict[str, str]:
        """Return a mapping of output column name to SQL expression."""

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        return _build_sql_transformer(self.columns, self._expressions(dataset))


class MeanImputer(_ColumnRewriteEstimator):
    """Impute missing values with the training mean, or 0 if all training values were missing."""

    def _expressions(self, df: DataFrame) -> dict[str, str]:
        return {
            name: f"coalesce({_nan_to_null_sql(name)}, {_double_literal(mean or 0.0)})"
            for name, mean in column_means(df, self.columns).items()
        }


class OutlierImputer(_ColumnRewriteEstimator):
    """Replace values strictly outside the exact training IQR fences with the training median."""

    def _expressions(self, df: DataFrame) -> dict[str, str]:
        expressions = {name: _nan_to_null_sql(name) for name in self.columns}
        fences_df = quartile_fences(
            unpivot_features(df, self.columns), "value", by=["feature"]
        )
        for stats in fences_df.collect():
            value = _nan_to_null_sql(stats.feature)
            low = _double_literal(stats.lower_fence)
            high = _double_literal(stats.upper_fence)
            is_outlier = f"{value} < {low} OR {value} > {high}"
            expressions[stats.feature] = (
                f"if({is_outlier}, {_double_literal(stats.median_value)}, {value})"
            )
        return expressions


class MinMaxScaling(_ColumnRewriteEstimator):
    """Scale the training range to [0, 1], without clipping out-of-range values.

    Columns that were constant in training are set to ``if_constant`` (null by default).
    """

    def __init__(
        self, columns: Sequence[str], if_constant: float | None = None
    ) -> None:
        super().__init__(columns)
        self.if_constant = if_constant

    def _expressions(self, df: DataFrame) -> dict[str, str]:
        def build_min_max_aggs(name: str) -> list[Column]:
            value = nan_to_null(F.col(name).cast("double"))
            return [F.min(value).alias("low"), F.max(value).alias("high")]

        expressions = dict.fromkeys(self.columns, _double_literal(self.if_constant))
        for name, low, high in summarise_features(
            df, self.columns, build_min_max_aggs
        ).collect():
            if low != high:
                expressions[name] = (
                    f"({_nan_to_null_sql(name)} - {_double_literal(low)}) / {_double_literal(high - low)}"
                )
        return expressions


def one_hot_flags(levels: Mapping[str, Sequence[object]]) -> SQLTransformer:
    """Build a one-hot encoder that replaces each column with ``<column>_<level>`` indicators.

    The first level of each column is dropped. Null and unknown values are encoded as all zeros.
    """
    indicators = {
        f"{name}_{level}": f"int({_quote_identifier(name)} <=> {_string_literal(str(level))})"
        for name, column_levels in levels.items()
        for level in column_levels[1:]
    }
    return _build_sql_transformer(list(levels), indicators)


class OneHotFlags(Estimator):
    """Fit :func:`one_hot_flags` on the distinct training values, sorted in ascending order.

    Each level adds a column, so fitting fails if a column's cardinality exceeds ``max_levels``.
    Use :mod:`modelyard.operators.encoding` for high-cardinality columns.
    """

    def __init__(self, columns: Sequence[str], max_levels: int = MAX_LEVELS) -> None:
        super().__init__()
        self.columns = list(columns)
        self.max_levels = max_levels

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        levels = {}
        for name in self.columns:
            distinct_rows = (
                dataset.select(name).dropna().distinct().take(self.max_levels + 1)
            )
            if len(distinct_rows) > self.max_levels:
                raise ValueError(f"{name} has more than {self.max_levels} levels")
            levels[name] = sorted(level for (level,) in distinct_rows)
        return one_hot_flags(levels)
