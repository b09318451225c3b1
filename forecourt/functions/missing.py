"""Null and NaN handling."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null so that it does not propagate through aggregations."""
    return nanvl(column, lit(None).cast("double"))


def null_to_zero(column: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(column, lit(0))
