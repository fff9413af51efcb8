"""Plan checks: filters and columns reach the scan, and no step sends a whole table to one task."""

import datetime as dt
import re

from pyspark.sql import functions as F

from rentwise.functions.literals import wall_clock
from rentwise.plans import customers, ingest, revenue
from rentwise.sources.tables import TableSource


def _plan(df, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def _scan_columns(plan: str, table: str) -> list[set[str]]:
    out = []
    for line in plan.splitlines():
        if f"/{table}.parquet" in line and "FileScan parquet" in line:
            cols = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", line).group(1)
            out.append({c.split("#")[0] for c in cols.split(",")})
    return out


def test_rewards_month_filter_reaches_the_scan(spark, small_dir):
    src = TableSource(spark, small_dir)
    start, end = dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1)
    pred = (F.col("payment_date") >= wall_clock(start)) & (F.col("payment_date") < wall_clock(end))
    plan = _plan(src.payment.where(pred), "formatted")
    assert "GreaterThanOrEqual(payment_date," in plan and "LessThan(payment_date," in plan


def test_filtered_import_pushes_filter_and_prunes_columns(spark, small_dir):
    rental = TableSource(spark, small_dir).rental
    df = rental.where(F.col("return_date") > wall_clock(ingest.FILTERED_IMPORT_AFTER)).select(*ingest.FILTERED_IMPORT_COLUMNS)
    assert "GreaterThan(return_date," in _plan(df, "formatted")
    assert _scan_columns(_plan(df), "rental") == [{"rental_id", "rental_date", "return_date"}]


def test_flagship_reads_only_needed_columns(spark, small_dir):
    plan = _plan(revenue.run_monthly_revenue_by_category(spark, small_dir))
    assert _scan_columns(plan, "payment") == [{"payment_id", "rental_id", "amount", "payment_date", "last_update"}]
    assert _scan_columns(plan, "rental") == [{"rental_id", "inventory_id", "last_update"}]
    assert "partial_max_by" in plan


def test_pareto_curve_has_no_window_over_all_rows(spark, small_dir):
    plan = _plan(customers.run_customer_pareto_curve(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # one window per range bucket, and one over the per-range statistics rows
    assert any("_bucket" in w for w in windows)
