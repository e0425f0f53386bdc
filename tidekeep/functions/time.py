"""Zoneless timestamps, run clocks and retention cutoffs.

All times are ``timestamp_ntz``.  A Python ``datetime`` literal would be zoned in
Spark, so every literal is built from its ISO text and cast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open history version, as stored in ``valid_to``.
OPEN_END = "9999-12-31 00:00:00"


def ts_text(value: str | _dt.datetime) -> str:
    """ISO text of a timestamp given as text or ``datetime``."""
    if isinstance(value, _dt.datetime):
        return value.isoformat(sep=" ")
    return str(value)


def ts(value) -> Column:
    """A ``timestamp_ntz`` column from text, ``datetime`` or an existing column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(ts_text(value)).cast("timestamp_ntz")


def open_end() -> Column:
    """The ``valid_to`` of an open version."""
    return ts(OPEN_END)


def parse_ts(value: str | _dt.datetime) -> _dt.datetime:
    """A Python ``datetime`` for a run clock given as text or ``datetime``."""
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def days_before(as_of, days) -> Column:
    """``as_of`` minus whole days, keeping the time of day (``timestampadd``).

    ``days`` may be a Python int or an integer column.  A time beyond the
    timestamp range gives NULL, which no row is older than.
    """
    days_col = (days if isinstance(days, Column) else F.lit(days)).cast("long")
    longest = F.lit(106_751_991)  # the days a day-time interval can hold
    back = F.when(F.abs(days_col) <= longest, F.make_dt_interval((-days_col).cast("int")))
    return F.try_add(ts(as_of), back)


def whole_seconds(value: str | _dt.datetime) -> str:
    """Run time without its fraction of a second, as ISO text."""
    return ts_text(parse_ts(value).replace(microsecond=0))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("SECOND", start, end)
