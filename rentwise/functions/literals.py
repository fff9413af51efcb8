"""Typed timestamp literals that mean the same on every cluster, whatever its time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal (a local wall-clock time, no zone)."""
    text = value if isinstance(value, str) else value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def instant(value: dt.datetime) -> Column:
    """A ``timestamp`` literal for an instant; a naive value is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")
