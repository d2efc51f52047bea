"""Drift between two distributions, measured by the population stability index (PSI).

Both distributions are first aggregated to counts per bin. Counts are additive, so a streaming
job can maintain them per period and score them with the same code as a batch job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.expressions import count_true
from modelyard.functions.numeric import nan_to_null
from modelyard.operators.columns import unpivot_features
from modelyard.operators.joins import null_safe_join
from modelyard.operators.quantiles import DECILES, exact_quantiles

# Lower bound on bin proportions, which keeps the PSI finite when a bin is empty.
SHARE_FLOOR = 1e-4


def decile_edges(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Return the nine exact deciles of each feature, or an empty list if it has no values."""
    quantiles_df = exact_quantiles(
        unpivot_features(df, features), "value", DECILES, by=["feature"]
    )
    edges = {row.feature: row.quantiles for row in quantiles_df.collect()}
    return {name: edges.get(name, []) for name in features}


def assign_bin(feature: str, edges: Sequence[float]) -> Column:
    """Return the bin index: the count of ``edges`` strictly below the value, or null if missing."""
    value = F.col(feature)
    return F.when(
        nan_to_null(value).isNotNull(), count_true(value > edge for edge in edges)
    )


def count_bins(
    df: DataFrame, bin_exprs: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``feature`` and ``bin``, given each feature's bin index expression."""
    bin_cols = [expr.cast("long").alias(name) for name, expr in bin_exprs.items()]
    return (
        df.unpivot(list(by), bin_cols, "feature", "bin")
        .groupBy(*by, "feature", "bin")
        .count()
    )


def _psi_term(observed: Column, expected: Column) -> Column:
    p = F.greatest(observed, F.lit(SHARE_FLOOR))
    q = F.greatest(expected, F.lit(SHARE_FLOOR))
    return (p - q) * F.log(p / q)


def _bin_proportion(by: Sequence[str]) -> Column:
    return F.col("count") / F.sum("count").over(Window.partitionBy(*by))


def population_stability_index(
    observed_df: DataFrame,
    baseline_df: DataFrame,
    *,
    on: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute the PSI (``drift_score``) and total ``count`` of each observed distribution.

    Both inputs hold a ``count`` per ``bin``. ``baseline_df`` has one distribution per ``on`` key,
    and ``observed_df`` one per combination of ``on`` and ``by``. The PSI sums (p - q) * ln(p / q)
    over the union of their bins. To avoid joining baseline-only bins to every period, their
    contribution is computed as the sum of the empty-bin terms of all baseline bins, minus the
    empty-bin terms of the observed bins.
    """
    p, q = F.col("_observed"), F.col("_expected")
    empty_bin_psi = F.sum(_psi_term(F.lit(0.0), q))
    expected_df = baseline_df.select(*on, "bin", _bin_proportion(on).alias("_expected"))
    totals_df = expected_df.groupBy(*on).agg(
        F.count("*").alias("_bins"), empty_bin_psi.alias("_if_empty")
    )
    proportions_df = observed_df.withColumn("_observed", _bin_proportion([*by, *on]))
    observed_psi_df = (
        null_safe_join(proportions_df, expected_df, [*on, "bin"])
        .groupBy(*by, *on)
        .agg(
            F.sum("count").alias("count"),
            F.sum(_psi_term(p, q)).alias("_seen_score"),
            F.count(q).alias("_seen_bins"),
            empty_bin_psi.alias("_seen_if_empty"),
        )
    )
    baseline_only_psi = F.when(
        F.col("_seen_bins") < F.col("_bins"),
        F.col("_if_empty") - F.col("_seen_if_empty"),
    )
    psi = F.col("_seen_score") + F.greatest(baseline_only_psi, F.lit(0.0))
    return null_safe_join(observed_psi_df, totals_df, on).select(
        *by, *on, "count", psi.alias("drift_score")
    )
