"""Join strategies for skewed keys and for lookup tables that do not fit in memory."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from modelyard.functions.expressions import all_of
from modelyard.operators.columns import columns_except

# Approximate row count at which a key is considered hot. Only the most frequent hot keys are
# salted: any other key accounts for less than 0.1% of the rows and is joined without salting.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 20

# Salted keys are hash partitioned, so many salts are needed to balance even a few partitions.
_MIN_SALTS = 64

_WORD_BYTES = 8

BLOOM_WORDS = 1 << 20

MAX_RANGES = 128
_HISTOGRAM_BITS = 13


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def is_fixed_width(kind: DataType) -> bool:
    """Return whether values of the data type have a small, fixed size in bytes."""
    if isinstance(kind, StructType):
        return all(is_fixed_width(field.dataType) for field in kind)
    return isinstance(kind, AtomicType) and not isinstance(
        kind, (StringType, BinaryType)
    )


def _variable_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return F.lit(0)
    return F.zeroifnull(F.octet_length(F.to_json(field.name)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check if its uncompressed size is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    fixed_bytes = F.lit(_WORD_BYTES * (len(df.columns) + 1)).cast("long")
    row_bytes = sum((_variable_bytes(field) for field in df.schema), fixed_bytes)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join with null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {name: f"_key_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(key)) for name, key in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), condition, "left"
    ).drop(*key_aliases.values())


def find_hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` hashes of the most frequent hot keys, estimated from a sample."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts_df = df.select(*on).sample(fraction, seed=0).groupBy(F.xxhash64(*on)).count()
    hot_keys_df = counts_df.filter(F.col("count") >= fraction * HOT_KEY_ROWS)
    return [
        row[0]
        for row in hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Left join, salting hot keys (including null) to distribute them across all partitions.

    Hot keys are detected by sampling ``df``, and only their rows in ``lookup_df`` are replicated.
    The salt is a hash of the row and its partition ID. This distributes even identical rows and
    keeps the partitioning deterministic across task retries.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``sampled``.
    """
    hot_hashes = find_hot_key_hashes(df if sampled is None else sampled, on)
    if not hot_hashes:
        return df.join(lookup_df, list(on), "left")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    num_salts = F.when(
        key_hash.isin(hot_hashes), max(2 * num_partitions, _MIN_SALTS)
    ).otherwise(1)
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], "left").drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Uses a broadcast join if ``lookup_df`` is small enough, and :func:`salted_join` otherwise.
    The size check scans ``lookup_df``, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df), list(on), "left")
    else:
        joined_df = salted_join(df, lookup_df, on, sampled)
    return joined_df.select(*df.columns, *columns_except(lookup_df, *on))


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter wide rows before a join, using a Bloom filter of the keys in ``keys_df``.

    All matching rows are kept, along with some false positives for the join to remove. The false
    positive rate rises beyond roughly ten million keys. The filter has at most ``BLOOM_WORDS``
    words, so it is safe to broadcast. ``key`` must have the same type on both sides.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(BLOOM_WORDS))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(`{key}`, {seed}))" for seed in range(3))
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def build_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches all integer keys in ``keys_df`` and few others.

    It has at most ``MAX_RANGES`` ranges, split at the widest gaps in a histogram of the keys. In a
    table sorted by the key, an isolated old key then adds one page read, not all pages in between.
    """
    keys_df = keys_df.dropna(subset=[key])
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(
        key, max((max_key - min_key).bit_length() - _HISTOGRAM_BITS, 0)
    )
    bucket_ranges = sorted(
        row[1:] for row in keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(bucket_ranges)
        if start > end + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [min_key, *chain.from_iterable(sorted(widest_gaps)), max_key]
    ranges = (
        f"`{key}` >= {a} AND `{key}` <= {b}" for a, b in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(ranges))


def anti_join_distinct(
    df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``df`` whose join key is not in ``existing_df``.

    ``existing_df`` may be much larger, so a broadcast semi join prefilters it when ``df`` is small.
    """
    keys_df = df.select(*on)
    existing_keys_df = existing_df.select(*on)
    if fits_broadcast(keys_df):
        existing_keys_df = existing_keys_df.join(
            F.broadcast(keys_df), list(on), "left_semi"
        )
    return (
        df.distinct()
        .join(existing_keys_df.distinct(), list(on), "left_anti")
        .select(df.columns)
    )
