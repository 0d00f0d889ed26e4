"""Date coarsening and delivery-time arithmetic on zone-less timestamps.

Timestamps are ``TIMESTAMP_NTZ`` (wall-clock), so day arithmetic is unaffected by the session
time zone or daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veiled_orders.functions._col import ColumnOrName, as_col


def to_month(c: ColumnOrName) -> Column:
    """First day of the value's month as a DATE; NULL stays NULL."""
    return F.trunc(as_col(c).cast("date"), "month")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (negative when
    ``end`` comes first); NULL if either is NULL. 1 March 23:00 to 5 March 01:00 is 3."""
    return F.extract(F.lit("DAY"), as_col(end) - as_col(start)).cast("int")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    between = as_col(end) - as_col(start)
    parts = (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1))
    return sum(F.extract(F.lit(part), between) * seconds for part, seconds in parts).cast("bigint")


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Date boundaries crossed from ``start`` to ``end``: date(end) - date(start).
    1 March 23:00 to 5 March 01:00 is 4."""
    return F.datediff(as_col(end).cast("date"), as_col(start).cast("date"))


def on_time(delivered: ColumnOrName, estimated: ColumnOrName) -> Column:
    """``delivered <= estimated`` on full timestamps; NULL when either is NULL."""
    return as_col(delivered) <= as_col(estimated)
