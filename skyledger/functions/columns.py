"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, where null equals null and NaN equals NaN."""
    return ~as_column(left).eqNullSafe(as_column(right))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not inline
    through a generator, so this avoids repeating expensive work such as parsing.
    """
    return F.explode(F.array(value))
