"""Data quality checks for tables used by downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from modelyard.functions.numeric import ratio_or_zero
from modelyard.operators.missing import is_present

QUALITY_PASSED = "quality_passed"
QUALITY_FAILED = "quality_failed"

PREVIEW_ROWS = 5


class EmptyTableError(ValueError):
    """Raised when a table required by downstream steps is empty."""


@dataclass(frozen=True)
class TableCheck:
    """A table's row count and a preview of its rows."""

    row_count: int
    preview: list[Row]

    @property
    def passed(self) -> bool:
        """Whether the table is non-empty."""
        return self.row_count > 0


def profile_table(df: DataFrame) -> TableCheck:
    """Count a table's rows and, if it is non-empty, collect up to ``PREVIEW_ROWS`` of them."""
    row_count = df.count()
    return TableCheck(row_count, df.take(PREVIEW_ROWS) if row_count else [])


def check_status(passed: Column) -> Column:
    """Map a boolean check result to its status string."""
    return F.when(passed, QUALITY_PASSED).otherwise(QUALITY_FAILED)


def expect_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check ``columns`` for missing values, returning one row per column with the ``suite_result``.

    All expectations are evaluated in a single scan. An empty table passes.
    """
    results = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(~is_present(df, name)).alias("missing_count"),
        )
        for name in columns
    )
    all_passed = F.forall("results", lambda result: result["missing_count"] == 0)
    return (
        df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"), check_status(all_passed).alias("suite_result"))
        .select(
            "column_name",
            "row_count",
            "missing_count",
            ratio_or_zero("missing_count", "row_count").alias("missing_share"),
            (F.col("missing_count") == 0).alias("passed"),
            "suite_result",
        )
    )
