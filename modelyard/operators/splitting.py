"""Reproducible train/test splits, either random with an exact size or time-based."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from modelyard.functions.draws import KeyedRandom

TRAIN = "train"
TEST = "test"

_BITS_PER_PASS = 12


@dataclass(frozen=True)
class Split:
    """A train/test split keyed by ``key``, with the assignment in the ``split`` column of ``rows``.

    ``data_version`` is an order-independent fingerprint of the data.
    """

    rows: DataFrame
    key: Sequence[str]
    train_count: int
    test_count: int
    data_version: str

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(F.col("split") == TRAIN).drop("split")

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return held_out(self.rows).drop("split")


def held_out(df: DataFrame) -> DataFrame:
    """Return the test rows of a DataFrame with a ``split`` column."""
    return df.filter(F.col("split") == TEST)


def _format_data_version(row_count: int, checksum: int | None) -> str:
    return f"{row_count}-{(checksum or 0) % 2**64:016x}"


def _histogram(draws: DataFrame, shift: int, *aggs: Column) -> list[Row]:
    """Bucket draws by leading bits and collect each bucket's min, max and count, ascending."""
    buckets = draws.groupBy(F.shiftright("draw", shift).alias("cell")).agg(
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
        F.count("*").alias("size"),
        *aggs,
    )
    return sorted(buckets.collect())


def _find_cutoff(
    draws: DataFrame, buckets: list[Row], shift: int, rank: int
) -> tuple[int, int]:
    """Return the ``rank``-th smallest draw (1-based) and the number of draws at or below it."""
    offset = 0
    for bucket in buckets:
        if offset + bucket.size >= rank:
            break
        offset += bucket.size
    if offset + bucket.size == rank or bucket.low == bucket.high:
        return bucket.high, offset + bucket.size
    subset = draws.filter(F.col("draw").between(bucket.low, bucket.high))
    next_shift = max(shift - _BITS_PER_PASS, 0)
    cutoff, count = _find_cutoff(
        subset, _histogram(subset, next_shift), next_shift, rank - offset
    )
    return cutoff, offset + count


def split_rows(
    df: DataFrame, key: Sequence[str], test_share: float = 0.2, seed: int = 42
) -> Split:
    """Hold out exactly ``test_share`` of the rows, rounded up, without stratifying.

    Each row gets a pseudorandom draw from its ``key`` and the seed, and the smallest draws form
    the test set. The cutoff is found by recursively refining a histogram, so no rows are sorted or
    shuffled and the split is independent of file layout and cluster size. Rows with the same key
    stay in the same split, so duplicates of the key at the cutoff can enlarge the test set.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"the test share lies strictly between 0 and 1, not at {test_share}"
        )
    draw = KeyedRandom(key, seed).bits("split")
    draws = df.select(draw.alias("draw"), F.xxhash64("*").alias("content"))
    shift = 64 - _BITS_PER_PASS
    buckets = _histogram(draws, shift, F.bit_xor("content").alias("checksum"))
    total = sum(b.size for b in buckets)
    target_count = math.ceil(Fraction(str(test_share)) * total)
    cutoff, test_count = (
        _find_cutoff(draws, buckets, shift, target_count) if total else (0, 0)
    )
    split_df = df.withColumn("split", F.when(draw <= cutoff, TEST).otherwise(TRAIN))
    version = _format_data_version(
        total, reduce(operator.xor, (b.checksum for b in buckets), cutoff)
    )
    return Split(split_df, key, total - test_count, test_count, version)


def hold_out_where(df: DataFrame, key: Sequence[str], is_held_out: Column) -> Split:
    """Assign rows matching ``is_held_out`` to the test set and the rest to the training set."""
    split_df = df.withColumn("split", F.when(is_held_out, TEST).otherwise(TRAIN))
    total, test_count, checksum = split_df.agg(
        F.count("*"), F.count_if(F.col("split") == TEST), F.bit_xor(F.xxhash64("*"))
    ).first()
    return Split(
        split_df,
        key,
        total - test_count,
        test_count,
        _format_data_version(total, checksum),
    )


def hold_out_latest(df: DataFrame, key: Sequence[str], period: str) -> Split:
    """Assign rows in the latest ``period`` to the test set and the rest to the training set."""
    (latest,) = df.agg(F.max(period).cast("string")).first()
    is_latest = F.col(period) == F.lit(latest).cast(df.schema[period].dataType)
    return hold_out_where(df, key, is_latest)
