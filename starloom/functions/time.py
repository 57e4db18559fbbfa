"""Epoch conversions, calendar parts and date arithmetic.

Event times arrive as epoch milliseconds. Two conversions exist because loaders differ:
one keeps the millisecond fraction, the other drops it by integer division. Results are
``timestamp_ntz`` values holding the UTC wall clock, so they compare equal whatever the
reader's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Epoch milliseconds to a UTC timestamp, keeping the fraction."""
    return F.timestamp_millis(_col(ts)).cast("timestamp_ntz")


def epoch_seconds(ts) -> Column:
    """Epoch milliseconds to a UTC timestamp in whole seconds (the fraction is dropped)."""
    return F.timestamp_seconds(F.floor(_col(ts) / F.lit(1000))).cast("timestamp_ntz")


def epoch_date(ts) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_millis(ts))


def month_start(t) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(t), "month")


def last_day_of_month(t) -> Column:
    """Last calendar day of the month of a date or timestamp; NULL for NULL."""
    return F.last_day(_col(t))


def hour_start(t) -> Column:
    return F.date_trunc("hour", _col(t)).cast("timestamp_ntz")


def weekday_monday0(t) -> Column:
    """Monday=0 .. Sunday=6."""
    return F.weekday(_col(t))


def weekday_sunday1(t) -> Column:
    """Sunday=1 .. Saturday=7."""
    return F.dayofweek(_col(t))


def weekday_sunday0(t) -> Column:
    """Sunday=0 .. Saturday=6."""
    return F.dayofweek(_col(t)) - 1


WEEKDAY = {"monday0": weekday_monday0, "sunday1": weekday_sunday1, "sunday0": weekday_sunday0}


def date_parts(t, weekday: str = "sunday0") -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and a weekday numbering."""
    c = _col(t)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        WEEKDAY[weekday](c).alias("weekday"),
    ]


def whole_days_between(start, end) -> Column:
    """Whole elapsed days from ``start`` to ``end`` (a partial day does not count)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def months_back_start(as_of, months: int) -> Column:
    """First day of the month ``months`` before the month of ``as_of``."""
    return F.trunc(F.add_months(_col(as_of), -months), "month")
