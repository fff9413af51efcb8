"""Current state of versioned tables.

Fact tables receive corrections as new rows with the same id and a later modification stamp,
plus exact repeats.  The current state keeps, per key, the row with the greatest stamp.

The reduction is a hash aggregate of ``max_by(column, stamp)`` per column: Spark combines
partially on the map side before the shuffle, needs no sort, and the shuffle is keyed by the
(near-unique) id, so no single key can dominate a task.  Rows that share key and stamp are
identical, so every column is taken from the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | list[str], stamp: str = "last_update") -> DataFrame:
    """One row per key: the stored row with the greatest ``stamp``; column order is kept.

    Rows with a null stamp are never chosen; the tables keep the stamp filled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.col(c), F.col(stamp)).alias(c) for c in others if c != stamp]
    aggs.append(F.max(F.col(stamp)).alias(stamp))
    reduced = df.groupBy(*keys).agg(*aggs)
    return reduced.select(*df.columns)


def current_payments(payment: DataFrame) -> DataFrame:
    """Per payment_id the stored row with the latest last_update."""
    return latest_versions(payment, "payment_id")


def current_rentals(rental: DataFrame) -> DataFrame:
    """Per rental_id the stored row with the latest last_update."""
    return latest_versions(rental, "rental_id")
