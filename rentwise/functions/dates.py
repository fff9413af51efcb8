"""Date expressions: month labels, calendar-day differences and last-month ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp.

    Built from the year and month fields directly, so no time-zone conversion takes part and
    the label is the same whatever the session's time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(c).cast("string"), 2, "0"))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``, ignoring time of day."""
    end_c = F.col(end) if isinstance(end, str) else end
    start_c = F.col(start) if isinstance(start, str) else start
    return F.datediff(F.to_date(end_c), F.to_date(start_c))


def previous_month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``as_of``'s month."""
    first_this = as_of.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), last_prev


def parse_date(text: Column | str, pattern: str = "yyyy-M-dd") -> Column:
    """A date from text in ``pattern``, or null if it is none; the default accepts an unpadded month (2024-7-01)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(c, pattern)
