"""Shared text helpers: word counts, UTF-8 processing, and joining decisions to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from modelyard.functions.expressions import ColumnOrName
from modelyard.operators.joins import null_safe_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_BATCH_SIZE = 256


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes (empty for null), without copying the whole Arrow array at once."""
    for start in range(0, len(texts), _ROW_BATCH_SIZE):
        batch = texts.slice(start, _ROW_BATCH_SIZE).cast(pa.binary()).fill_null(b"")
        yield from batch.to_numpy(zero_copy_only=False)


def hash_texts(texts: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, texts)), "<u8")


def map_texts(
    func: Callable[[bytes], object], text: ColumnOrName, result_type: str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text in an Arrow UDF, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(text_bytes) for text_bytes in iter_utf8_texts(texts)], arrow_type
        )

    return F.arrow_udf(map_batch, result_type)(text)


def join_decisions(df: DataFrame, decisions_df: DataFrame, **keys: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct and join it to its decision, if it has one.

    ``keys`` maps each join key in ``decisions_df`` to an expression over ``df``. The struct
    prevents name collisions between the input columns and the decision columns.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"), *(key.alias(n) for n, key in keys.items())
    )
    return null_safe_join(keyed_df, decisions_df, list(keys))
