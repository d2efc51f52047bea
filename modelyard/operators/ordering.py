"""Order-dependent operators that scale to groups of any size.

``order_by`` sorts ascending and must uniquely identify rows within a group. Large groups are
processed in slices; see :mod:`modelyard.operators.slicing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.slicing import (
    SLICE,
    join_slice_summary,
    with_slice_id,
    preceding_slices_window,
    summarise_slices,
    slice_window,
)


def with_row_number(
    df: DataFrame, name: str, *, by: Sequence[str] = (), order_by: Sequence[str]
) -> DataFrame:
    """Add a long column ``name`` with the 1-based row number within each group."""
    sliced = with_slice_id(df, by, order_by)
    sizes = summarise_slices(sliced, by, F.count("*").alias("_before"))
    offsets = sizes.withColumn(
        "_before", F.sum("_before").over(preceding_slices_window(by))
    )
    numbered = sliced.withColumn(
        name, F.row_number().over(slice_window(by).orderBy(*order_by))
    )
    return (
        join_slice_summary(numbered, offsets, by)
        .withColumn(name, F.col(name) + F.zeroifnull("_before"))
        .drop(SLICE, "_before")
    )


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str] = (),
    order_by: Sequence[str],
) -> DataFrame:
    """Add each column's lag as ``previous_<column>``, which is null on a group's first row."""
    values = F.struct(*columns)
    sliced = with_slice_id(df, by, order_by)
    bounds = summarise_slices(
        sliced, by, F.max_by(values, F.struct(*order_by)).alias("_carried")
    )
    summary = bounds.withColumn(
        "_carried", F.last("_carried").over(preceding_slices_window(by))
    )
    lagged = sliced.withColumn(
        "_lagged", F.lag(values).over(slice_window(by).orderBy(*order_by))
    )
    previous = F.coalesce("_lagged", "_carried")
    return join_slice_summary(lagged, summary, by).select(
        *df.columns, *(previous[name].alias(f"previous_{name}") for name in columns)
    )


def with_neighbours(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str] = (),
    order_by: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` per group."""
    values = F.struct(*columns)
    sort_key = F.struct(*order_by)
    sliced = with_slice_id(df, by, order_by, slice_rows)
    first = F.min_by(values, sort_key)
    last = F.max_by(values, sort_key)
    bounds = summarise_slices(sliced, by, last.alias("_before"), first.alias("_after"))
    summary = bounds.withColumns(
        {
            "_before": F.last("_before").over(preceding_slices_window(by)),
            "_after": F.last("_after").over(preceding_slices_window(by, reverse=True)),
        }
    )
    window = slice_window(by).orderBy(*order_by)
    shifted = sliced.withColumns(
        {"_lagged": F.lag(values).over(window), "_led": F.lead(values).over(window)}
    )
    return join_slice_summary(shifted, summary, by).select(
        *df.columns,
        F.coalesce("_lagged", "_before").alias("previous"),
        F.coalesce("_led", "_after").alias("next"),
    )


def backfill(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str] = (),
    order_by: Sequence[str],
) -> DataFrame:
    """Fill nulls in ``columns`` with the group's next non-null value. Trailing nulls remain.

    Takes the last non-null value over descending windows, because a forward-looking window frame
    would take quadratic time.
    """
    fill_cols = {name: f"_carried_{name}" for name in columns}
    following_slices = preceding_slices_window(by, reverse=True)
    following_rows = (
        slice_window(by)
        .orderBy(*(F.desc(name) for name in order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def first_value(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by)))

    sliced = with_slice_id(df, by, order_by)
    bounds = summarise_slices(
        sliced, by, *(first_value(n).alias(c) for n, c in fill_cols.items())
    )
    summary = bounds.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(following_slices)
            for name in fill_cols.values()
        }
    )
    filled = sliced.withColumns(
        {name: F.last(name, ignorenulls=True).over(following_rows) for name in columns}
    )
    return (
        join_slice_summary(filled, summary, by)
        .withColumns({name: F.coalesce(name, fill_cols[name]) for name in columns})
        .select(df.columns)
    )


def top_rows(
    df: DataFrame, count: int, order_by: Sequence[Column], rank: str
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, numbered from 1 in the ``rank`` column.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    top = df.orderBy(*order_by).limit(count)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))


def last_rows(
    df: DataFrame, count: int, *, by: Sequence[str] = (), order_by: Sequence[str]
) -> DataFrame:
    """Return the last ``count`` rows per group. Spark applies the limit before the shuffle."""
    desc_window = Window.partitionBy(*by).orderBy(*(F.desc(name) for name in order_by))
    numbered = df.withColumn("_from_end", F.row_number().over(desc_window))
    return numbered.filter(F.col("_from_end") <= count).drop("_from_end")
