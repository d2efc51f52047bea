"""Deduplication by key.

These operators use aggregations rather than window functions: partial aggregation reduces each
task's rows before the shuffle, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.columns import columns_except


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    payload = F.struct(*columns_except(df, *key_cols))
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(payload, F.struct(*order_by)).alias("_kept")
    )
    return deduped_df.select(*key_cols, "_kept.*").select(df.columns)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per key. Null keys form one group."""
    return _deduplicate(F.min_by, df, key_cols, order_by)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` value per key. NaN sorts above any number."""
    return _deduplicate(F.max_by, df, key_cols, order_by)
