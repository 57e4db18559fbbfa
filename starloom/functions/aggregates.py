"""Ordered group concatenation, with and without DISTINCT, and the change between two totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def group_concat(c, sep: str = ", ", distinct: bool = False) -> Column:
    """Join non-NULL values in ascending order; NULL when the group has none."""
    col = F.col(c) if isinstance(c, str) else c
    values = F.collect_set(col) if distinct else F.collect_list(col)
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def percent_change(now: str, before: str) -> Column:
    """``100 * (now - before) / before``; NULL when either is NULL or ``before`` is zero."""
    change = (F.col(now) - F.col(before)).cast("double")
    return F.when(F.col(before) != 0, F.lit(100.0) * change / F.col(before).cast("double"))
