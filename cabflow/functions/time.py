"""Wall-clock calendar and duration expressions.

Trip times are local wall-clock values (``timestamp_ntz``); none of these
expressions depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_seconds(start: Column, end: Column) -> Column:
    """end - start in seconds, each end cut to whole seconds first.

    0.9 s to 1.1 s gives 1.  Negative and zero durations stay; NULL if either
    end is NULL.
    """
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def calendar_date(ts: Column) -> Column:
    """The calendar date of a wall-clock time."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the wall-clock month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def week_start(ts: Column) -> Column:
    """The Monday on or before the wall-clock date of ``ts``."""
    return F.trunc(F.to_date(ts), "week")


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour, still a wall-clock time.

    Built from the calendar parts, so no session time zone (and no clock
    change) can move it, unlike ``date_trunc`` which returns a zoned timestamp.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal that no session or process time zone shifts."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
