"""Range partitioning of large groups into slices, so that window functions run in parallel.

A window processes each group in a single task. To avoid that, a small sample of rows provides
slice boundaries: any group containing a boundary is split there, and the window runs per group
and slice. State is propagated between slices through a summary with one row per slice.

Boundaries are literals in the query plan, so slice assignment is stable across task retries.
They affect only how work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from modelyard.functions.expressions import with_pushdown_barrier
from modelyard.operators.joins import fits_broadcast, is_fixed_width, null_safe_join
from modelyard.workspace import materialize

SLICE = "_slice"
_UNSLICED_METADATA = {"uncut": True}

# Average number of distinct sort keys per slice. Slices grow once MAX_CUTS is reached.
ROWS_PER_SLICE = 25_000
MAX_CUTS = 50_000

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _assign_slice_ids(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Where ``SLICE`` is 0, set it to the number of sorted JSON ``boundaries`` below ``_position``.

    Uses a binary search with one projection per level, which supports Spark code generation. A
    higher-order function would be interpreted and many times slower.
    """
    level_type = ArrayType(df.schema["_position"].dataType)
    for height in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**height - 1 :: 2 ** (height + 1)])
        level = F.from_json(F.lit(f"[{pivots}]"), level_type, _JSON_OPTIONS)
        branch_bit = F.when(F.get(level, SLICE) < F.col("_position"), 1).otherwise(0)
        df = df.withColumn(SLICE, 2 * F.col(SLICE) + branch_bit)
    return df.withColumn(SLICE, with_pushdown_barrier(F.col(SLICE)))


def with_slice_id(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Add the ``SLICE`` column, which increases with ``order_by`` and is null in unsliced groups.

    Rows with equal ``by`` and ``order_by`` values share a slice. Scans ``df`` once and collects
    at most ``MAX_CUTS`` boundaries. Set ``slice_rows`` below the default for rows that are wide
    or expensive to process.
    """
    group_hash = F.xxhash64(F.lit(0), *by)
    sort_key = F.struct(group_hash.alias("_group"), *order_by)
    sample_hash = F.xxhash64(*by, *order_by)
    boundaries = (
        df.filter(F.pmod(sample_hash, F.lit(slice_rows or ROWS_PER_SLICE)) == 0)
        .groupBy(F.pmod(F.xxhash64(sample_hash), F.lit(MAX_CUTS)))
        .agg(F.min_by(sort_key, sample_hash).alias("cut"))
        .orderBy("cut")
        .select("cut._group", F.to_json("cut", _JSON_OPTIONS))
        .take(MAX_CUTS)
    )
    if not boundaries:
        return df.withColumn(SLICE, F.lit(None).cast("int")).withMetadata(
            SLICE, _UNSLICED_METADATA
        )
    sliced_groups, json_boundaries = zip(*boundaries)
    initial_cols = {
        "_position": sort_key,
        SLICE: F.when(group_hash.isin(*set(sliced_groups)), 0),
    }
    return _assign_slice_ids(df.withColumns(initial_cols), json_boundaries).drop(
        "_position"
    )


def slice_window(by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by group and slice. An unsliced group is a single partition."""
    return Window.partitionBy(*by, SLICE)


def preceding_slices_window(by: Sequence[str], *, reverse: bool = False) -> WindowSpec:
    """Return a window over a group's preceding slice summaries (following if ``reverse``)."""
    window = Window.partitionBy(*by).orderBy(F.desc(SLICE) if reverse else F.asc(SLICE))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def summarise_slices(
    sliced: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate sliced groups to one row per slice, returning at most ``2 * MAX_CUTS`` rows."""
    return sliced.filter(F.col(SLICE).isNotNull()).groupBy(*by, SLICE).agg(*aggregates)


def join_slice_summary(
    sliced: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its slice summary. The summary columns are null in unsliced groups.

    The summary has a bounded row count and is empty if no group was sliced. If it has
    variable-width columns, its size is checked and a shuffle join is used when it is too large
    to broadcast.
    """
    is_small = sliced.schema[SLICE].metadata == _UNSLICED_METADATA or is_fixed_width(
        summary.schema
    )
    if not is_small:
        summary = materialize(summary)
        is_small = fits_broadcast(summary)
    return null_safe_join(
        sliced, F.broadcast(summary) if is_small else summary, [*by, SLICE]
    )
