"""Keeping an imported copy of a whole database current from its modified rows.

All tables of one refresh are committed together, so reports never meet a payment whose customer is
still missing, and the mark is saved only after every table is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.literals import instant
from rentwise.operators.versions import latest_versions
from rentwise.session import work_path
from rentwise.sources.tables import RENTAL_TABLES, TableSource
from rentwise.sources.versioned import commit_tables, committed_tables, newest_commit

# Keys of more than one column; other tables are keyed by their first.
LINK_KEYS = {"film_category": ["film_id", "category_id"], "film_actor": ["actor_id", "film_id"]}

REFRESH_MARK = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
REFRESH_UNTIL = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def table_key(name: str, table: DataFrame) -> list[str]:
    return LINK_KEYS.get(name) or table.columns[:1]


def start_copy(sources: dict[str, DataFrame], target: str, mark: dt.datetime, stamp: str = "last_update") -> dict[str, DataFrame]:
    """Store, for every table, the newest version of each key from before ``mark``."""
    spark = next(iter(sources.values())).sparkSession
    before = {name: latest_versions(table.where(F.col(stamp) < instant(mark)), table_key(name, table), stamp) for name, table in sources.items()}
    return commit_tables(spark, target, before, mark)


def refresh_copy(sources: dict[str, DataFrame], target: str, until: dt.datetime, stamp: str = "last_update") -> DataFrame:
    """Bring the copy up to date with rows modified from its mark up to ``until``, and report per table.

    Columns: ``table_name``, ``delta_rows`` (modified rows, repeats counted), ``new_keys`` and ``changed_keys``
    (of these rows' keys, those the copy lacked and had) and ``snapshot_rows``.  Nothing is deleted.  A table
    without modified rows keeps its files.  Only modified rows leave the source, by a filter on ``stamp``.
    """
    spark = next(iter(sources.values())).sparkSession
    commit, copy = newest_commit(spark, target), committed_tables(spark, target)
    if commit is None:
        raise ValueError(f"no copy under {target}; start one first")
    deltas = {name: table.where((F.col(stamp) >= instant(commit["mark"])) & (F.col(stamp) < instant(until))) for name, table in sources.items()}

    counts = None
    for name, delta in deltas.items():
        key = table_key(name, delta)
        # both sides are reduced to keys first, so a key that was modified very often is one row of the join
        held = copy[name].select(*key, F.lit(True).alias("held"))
        keys = delta.groupBy(*key).agg(F.count("*").alias("rows")).join(held, key, "left")
        part = keys.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("rows"), F.lit(0)).alias("delta_rows"),
            F.count_if(F.col("held").isNull()).alias("new_keys"), F.count("held").alias("changed_keys"),
        )
        counts = part if counts is None else counts.unionByName(part)
    report = counts.collect()  # one row for each table

    merged = {
        row["table_name"]: latest_versions(copy[row["table_name"]].unionByName(deltas[row["table_name"]]), table_key(row["table_name"], copy[row["table_name"]]), stamp)
        for row in report if row["delta_rows"]
    }
    after = commit_tables(spark, target, merged, until)
    rows = [(*row, after[row["table_name"]].count()) for row in report]
    return spark.createDataFrame(rows, "table_name string, delta_rows long, new_keys long, changed_keys long, snapshot_rows long")


def run_schema_refresh_import(spark: SparkSession, base: str) -> DataFrame:
    """Start a copy of the rental database as of 2024 and bring it up to date with that year's changes."""
    src, target = TableSource(spark, base), work_path(spark, "database-copy")
    sources = {name: src.table(name) for name in RENTAL_TABLES}
    start_copy(sources, target, REFRESH_MARK)
    return refresh_copy(sources, target, REFRESH_UNTIL)


def _refresh_sql(name: str, key: str) -> str:
    return f"""
SELECT '{name}' AS table_name, CAST(COALESCE(SUM(delta), 0) AS BIGINT) AS delta_rows,
       COUNT(*) FILTER (WHERE delta > 0 AND held = 0) AS new_keys,
       COUNT(*) FILTER (WHERE delta > 0 AND held > 0) AS changed_keys, COUNT(*) AS snapshot_rows
FROM (SELECT COUNT(*) FILTER (WHERE last_update >= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS delta,
             COUNT(*) FILTER (WHERE last_update < TIMESTAMPTZ '2024-01-01 00:00:00+00') AS held
      FROM {name} WHERE last_update < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY {key})"""


_FIRST_COLUMNS = {
    "payment": "payment_id", "rental": "rental_id", "renter": "customer_id", "inventory": "inventory_id", "film": "film_id",
    "category": "category_id", "actor": "actor_id", "staff": "staff_id", "store": "store_id",
}
SCHEMA_REFRESH_IMPORT_SQL = "\nUNION ALL".join(_refresh_sql(name, _FIRST_COLUMNS.get(name) or ", ".join(LINK_KEYS[name])) for name in RENTAL_TABLES)
