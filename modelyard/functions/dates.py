"""Calendar features and timestamp arithmetic, all independent of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName, as_column

_SATURDAY = 5


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the query start time in UTC as a ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.current_timestamp()), epoch())


def to_date_ntz(timestamp: ColumnOrName) -> Column:
    """Return the date part of a ``timestamp_ntz``."""
    return as_column(timestamp).cast("date")


def hour_of(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours at DST transitions.
    """
    midnight = to_date_ntz(timestamp).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(timestamp), midnight)


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since the Unix epoch."""
    return F.unix_date(to_date_ntz(timestamp)).cast("long") * 24 + F.hour(timestamp)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert an epoch hour (see :func:`to_epoch_hour`) to the ``timestamp_ntz`` at its start."""
    return F.timestamp_add("HOUR", epoch_hour, epoch())


def from_epoch_millis(milliseconds: ColumnOrName) -> Column:
    """Convert ``milliseconds`` since the Unix epoch to a ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", milliseconds, epoch())


def weekend_flag(date: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, else 0."""
    return (F.weekday(date) >= _SATURDAY).cast("int")


def month_flag(
    date: ColumnOrName, months: Sequence[int], otherwise: ColumnOrName
) -> Column:
    """Return 1 if ``date`` falls in one of ``months``, else ``otherwise``."""
    return F.when(F.month(date).isin(*months), 1).otherwise(as_column(otherwise))


def seasonal_wave(date: ColumnOrName, phase_months: Sequence[int]) -> Column:
    """Sum annual sine waves, each with its upward zero crossing in one of ``phase_months``."""
    waves = (
        F.sin(2 * math.pi * (F.month(date) - month) / 12) for month in phase_months
    )
    return sum(waves, F.lit(0.0))


def inflation_index(date: ColumnOrName, base_year: ColumnOrName, rate: float) -> Column:
    """Return 1 plus ``rate`` for each calendar year since ``base_year``, without compounding."""
    return 1 + rate * (F.year(date) - as_column(base_year))
