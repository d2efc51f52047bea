"""Expression helpers shared by the other column functions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the ``conditions`` that are true for each row; null if any of them is null."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def recode(column: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up each value in ``mapping``, returning null for unmapped values."""
    lookup = F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))
    return F.try_element_at(lookup, as_column(column))


def let_bind(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), function)[0]


def with_pushdown_barrier(column: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Predicate pushdown inlines aliases regardless of cost, but cannot push through a generator.
    Because this uses a generator, the result must be selected as a top-level column.
    """
    return F.explode(F.array(column))
