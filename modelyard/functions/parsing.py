"""Strict string parsing. Values that do not match the documented format become null.

Spark's casts are lenient: they accept ``2025-01`` as a date and ``1d`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from modelyard.functions.expressions import ColumnOrName, as_column

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2})?"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether all of ``text`` matches the regex ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_long(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null on overflow."""
    return F.when(is_full_match(text, _INTEGER), as_column(text).try_cast("long"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent."""
    return F.when(is_full_match(text, _DECIMAL), as_column(text).try_cast("double"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm:ss``."""
    return F.when(
        is_full_match(text, _TIMESTAMP), as_column(text).try_cast("timestamp_ntz")
    )


_PARSERS = {
    StringType(): as_column,
    LongType(): parse_long,
    DoubleType(): parse_double,
    TimestampNTZType(): parse_timestamp,
}


def parse_as(
    text: ColumnOrName, data_type: DataType, *, strict: bool = False
) -> Column:
    """Parse ``text`` as ``data_type``. With ``strict``, unparseable values fail the query."""
    if data_type not in _PARSERS:
        raise TypeError(f"text cannot be parsed as {data_type.simpleString()}")
    parsed = _PARSERS[data_type](text)
    if not strict:
        return parsed
    message = F.format_string(
        f"'%s' is not a readable {data_type.simpleString()}", text
    )
    return F.when(is_unparseable(text, parsed), F.raise_error(message)).otherwise(
        parsed
    )


def is_unparseable(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return whether parsing failed: ``text`` is non-null but ``parsed`` is null."""
    return as_column(text).isNotNull() & as_column(parsed).isNull()
