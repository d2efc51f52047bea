"""Resample data sources to target mixture weights using entropy balancing.

Among all per-document sampling rates that meet each source's target word count, choose those with
the minimum relative entropy to sampling every document once; see Hainmueller, "Entropy Balancing
for Causal Effects" (2012). The rates are ``exp(tilt * size)``, capped at ``max_copies``, with one
tilt per source solved by Newton's method on the convex dual. Short documents therefore stay near
a rate of one, and long ones absorb most of the change. Rates are then rounded to copy counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.draws import KeyedRandom
from modelyard.llm.texts import join_decisions, word_count
from modelyard.operators.joins import fits_broadcast, null_safe_join
from modelyard.workspace import create_local_df, materialize, scratch_tables

Source = str | None

# A source-to-weight mapping, or a function that builds one from the sorted sources (null last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

LOT_DOCUMENTS = 1_000

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100

# Beyond this exponent, every rate saturates at the cap or at zero.
_EXTREME_TILT = 700.0


def source_targets(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_copies: int
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess over a source's capacity."""
    targets = np.zeros(len(sizes))
    is_active = weights > 0
    while is_active.any():
        remaining = budget - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > max_copies * sizes
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = max_copies * sizes[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def _with_rate(df: DataFrame, tilts: np.ndarray, max_copies: int) -> DataFrame:
    records = ({"number": i, "tilt": tilt} for i, tilt in enumerate(tilts.tolist()))
    tilts_df = create_local_df(df.sparkSession, records, "number int, tilt double")
    rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))
    rate = F.when(F.col("tilt") > -_EXTREME_TILT, rate).otherwise(0.0)
    return (
        df.join(F.broadcast(tilts_df), "number").withColumn("rate", rate).drop("tilt")
    )


def _solve_tilts(
    histogram: DataFrame, sizes: np.ndarray, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for all source tilts by Newton's method on the dual, with one aggregation per step.

    The gradient is a source's expected word count minus its target, and the Hessian is diagonal.
    Steps use the log of the word count, which is nearly linear in the tilt. The ``max_copies`` cap
    makes it non-smooth, so a step that leaves the current bracket falls back to bisection.
    """
    low = np.full(len(sizes), -_EXTREME_TILT)
    high = np.full(len(sizes), math.log(max_copies))
    is_excluded = (targets == 0) & (sizes > 0)
    is_capped = (targets >= max_copies * sizes) & (sizes > 0)
    tilts = np.select([is_excluded, is_capped], [-_EXTREME_TILT, _EXTREME_TILT], 0.0)
    expected = F.col("words") * F.col("rate")
    below_cap = F.col("rate") < max_copies if max_copies > 1 else F.lit(True)
    aggs = F.sum(expected), F.sum(
        F.when(below_cap, expected * F.col("size")).otherwise(0.0)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        words, slopes = np.zeros((2, len(sizes)))
        moments = _with_rate(histogram, tilts, max_copies).groupBy("number").agg(*aggs)
        for source_idx, first_moment, second_moment in moments.collect():
            words[source_idx], slopes[source_idx] = first_moment, second_moment
        unconverged = np.abs(words - targets) > _TOLERANCE * targets
        if not unconverged.any():
            return tilts
        low = np.where(words < targets, tilts, low)
        high = np.where(words > targets, tilts, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            new_tilts = tilts + np.log(targets / words) * words / slopes
        new_tilts = np.where(
            (low < new_tilts) & (new_tilts < high), new_tilts, (low + high) / 2
        )
        tilts = np.where(unconverged, new_tilts, tilts)
    raise RuntimeError(f"the rates did not settle in {_MAX_NEWTON_STEPS} steps")


def round_rates(rates: np.ndarray, words: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round sampling rates to copy counts, keeping the total word count near its expected value.

    Systematic sampling in length order gives each document its rate in expectation. The small
    residual word count error is then reduced by greedily flipping one or two roundings at a time.
    """
    order = np.lexsort((draws, words))
    base_copies = np.floor(rates[order])
    sizes = words[order]
    fractions = rates[order] - base_copies
    round_up = (
        np.diff(np.floor(fractions.cumsum() + draws[order].sum() % 1), prepend=0) > 0
    )
    residual = math.fsum((round_up - fractions) * sizes)
    while True:
        up_indices = np.flatnonzero(~round_up & (fractions > 0))
        down_indices = np.flatnonzero(round_up)
        errors = residual + (
            np.r_[0, sizes[up_indices]][:, None] - np.r_[0, sizes[down_indices]]
        )
        best_up, best_down = np.unravel_index(np.abs(errors).argmin(), errors.shape)
        if not best_up and not best_down:
            return (base_copies + round_up).astype(np.int64)[order.argsort()]
        (
            round_up[up_indices[best_up - 1 : best_up]],
            round_up[down_indices[best_down - 1 : best_down]],
        ) = (True, False)
        residual = errors[best_up, best_down]


def _round_group_rates(lot: pa.Table) -> pa.Table:
    rates, sizes, counts, draws = (
        lot[name].to_numpy() for name in ("rate", "size", "rows", "draw")
    )
    return lot.append_column(
        "copies", pa.array(round_rates(rates, sizes * counts, draws))
    )


def _row_fingerprint() -> Column:
    """Return a hash that distinguishes rows with the same id."""
    return F.xxhash64(F.col("source").isNull(), "source", "text")


def _build_sampling_plan(
    documents: DataFrame,
    weights: Weights,
    fraction: float,
    max_copies: int,
    seed: int,
    max_sources: int,
) -> DataFrame:
    """Build a plan with one row per distinct document and its occurrence count in ``rows``."""
    if fraction < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    spark = documents.sparkSession
    doc_sizes = documents.select(
        "doc_id",
        "source",
        _row_fingerprint().alias("version"),
        word_count("text").alias("size"),
    )
    with scratch_tables(spark) as save:
        unique_docs = save(
            doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
        )
        total_words = F.sum(F.col("size") * F.col("rows")).alias("words")
        totals = (
            unique_docs.groupBy("source")
            .agg(total_words, F.count("*"))
            .take(max_sources + 1)
        )
        if len(totals) > max_sources:
            raise ValueError(f"there are more than {max_sources} sources")
        totals.sort(key=lambda row: (row[0] is None, row[0]))
        sources = [row[0] for row in totals]
        weight_by_source = weights(sources) if callable(weights) else weights
        sizes = np.array([row[1] for row in totals], float)
        source_weights = np.array(
            [weight_by_source.get(source, 0) for source in sources], float
        )
        targets = source_targets(
            sizes, source_weights, fraction * sizes.sum(), max_copies
        )

        columns = "source", "number", "source_size", "target", "lots"
        records = (
            dict(
                zip(
                    columns,
                    (source, i, size, targets[i], math.ceil(count / LOT_DOCUMENTS)),
                )
            )
            for i, (source, size, count) in enumerate(totals)
        )
        schema = "source string, number int, source_size long, target double, lots long"
        sources_df = create_local_df(spark, records, schema)
        sources_df = (
            F.broadcast(sources_df) if fits_broadcast(sources_df) else sources_df
        )
        joined = null_safe_join(unique_docs, sources_df, ["source"])
        histogram = save(joined.groupBy("number", "size").agg(total_words))
        tilts = _solve_tilts(histogram, sizes, targets, max_copies)

        rng = KeyedRandom(["doc_id", "version"], seed)
        rates_df = _with_rate(joined, tilts, max_copies).withColumns(
            {"lot": F.pmod(rng.bits("lot"), "lots"), "draw": rng.uniform("rounding")}
        )
        output_schema = rates_df.withColumn("copies", F.lit(None).cast("long")).schema
        return materialize(
            rates_df.groupBy("number", "lot").applyInArrow(
                _round_group_rates, output_schema
            )
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    max_sources: int = 100_000,
) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``source`` and ``text``.

    The mixture has ``fraction`` times the corpus word count, with at most ``max_copies`` copies
    of any row. The output columns are ``doc_id``, ``size`` (in words), ``source_size``, the
    source's ``target``, ``taken`` (words sampled), ``source``, ``rate`` and ``copies``. The result
    is independent of row order and partitioning.

    Null is treated as a regular source, and sources without a weight are excluded. Null and empty
    texts have size 0 and are sampled once unless their source is excluded. Duplicate rows all count
    and get the same number of copies, and ids may be null. Other columns are ignored. Per-source
    statistics are collected to the driver; more than ``max_sources`` sources raises an error.
    """
    plan = _build_sampling_plan(
        documents, weights, fraction, max_copies, seed, max_sources
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    per_row = plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return per_row.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    max_sources: int = 100_000,
) -> DataFrame:
    """Resample rows using the copy counts from :func:`plan_mix`, preserving all columns."""
    plan = _build_sampling_plan(
        documents, weights, fraction, max_copies, seed, max_sources
    )
    copies = plan.select("doc_id", "version", "copies")
    joined = join_decisions(
        documents, copies, doc_id=F.col("doc_id"), version=_row_fingerprint()
    )
    return joined.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
