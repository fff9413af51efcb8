"""How late and corrected payments changed the revenue of months that were already closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import month_key
from rentwise.functions.money import MONEY
from rentwise.sources.tables import TableSource


def revenue_restatement(payment: DataFrame) -> DataFrame:
    """Per payment month: revenue as known when the month closed, what came late, corrections, and revenue now.

    A month closes when the next one begins in UTC.  ``late_revenue`` is from payments of which nothing was known
    then, and ``correction`` is the rest of the change.  Exact repeats of rows count once.

    The few versions of each payment are gathered under its nearly unique id; all else is sums per month.
    """
    year, month = F.year("payment_date"), F.month("payment_date")
    close = F.make_timestamp_ltz(year + F.floor(month / 12).cast("int"), month % 12 + 1, *[F.lit(1), F.lit(0), F.lit(0), F.lit(0)], F.lit("UTC"))
    version = F.struct("last_update", month_key("payment_date").alias("month"), "amount")
    versions = payment.select("payment_id", version.alias("version"), F.struct(month_key("payment_date").alias("month"), close.alias("close")).alias("dated"))
    versions = versions.groupBy("payment_id").agg(F.collect_set("version").alias("versions"), F.collect_set("dated").alias("dated"))
    versions = versions.select(F.array_max("versions").alias("now"), "versions", F.explode("dated").alias("dated"))
    known = F.array_max(F.filter("versions", lambda v: v["last_update"] < F.col("dated.close")))
    rows = versions.select(F.col("dated.month").alias("payment_month"), "now", known.alias("known"))

    in_month = lambda name: F.when(F.col(f"{name}.month") == F.col("payment_month"), F.col(f"{name}.amount"))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
    sums = rows.groupBy("payment_month").agg(
        total(in_month("known")).alias("closed_revenue"),
        total(F.when(F.col("known").isNull(), in_month("now"))).alias("late_revenue"),
        total(in_month("now")).alias("current_revenue"),
    )
    correction = (F.col("current_revenue") - F.col("closed_revenue") - F.col("late_revenue")).cast(MONEY)
    return sums.select("payment_month", "closed_revenue", "late_revenue", correction.alias("correction"), "current_revenue")


def run_revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    return revenue_restatement(TableSource(spark, base).payment)


REVENUE_RESTATEMENT_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', payment_date) AS m FROM payment),
closed AS (
  SELECT m, payment_id, arg_max(amount, last_update) AS amount, arg_max(date_trunc('month', payment_date), last_update) AS dated
  FROM months JOIN payment ON last_update < timezone('UTC', CAST(m + INTERVAL 1 MONTH AS TIMESTAMP)) GROUP BY m, payment_id),
now AS (SELECT payment_id, arg_max(amount, last_update) AS amount, arg_max(date_trunc('month', payment_date), last_update) AS dated FROM payment GROUP BY payment_id),
sums AS (
  SELECT m, COALESCE((SELECT SUM(amount) FROM closed c WHERE c.m = months.m AND c.dated = months.m), 0) AS closed_revenue,
         COALESCE((SELECT SUM(amount) FROM now n WHERE n.dated = months.m AND NOT EXISTS (SELECT 1 FROM closed c WHERE c.m = months.m AND c.payment_id = n.payment_id)), 0) AS late_revenue,
         COALESCE((SELECT SUM(amount) FROM now n WHERE n.dated = months.m), 0) AS current_revenue FROM months)
SELECT strftime(m, '%Y-%m') AS payment_month, CAST(closed_revenue AS DECIMAL(18,2)) AS closed_revenue, CAST(late_revenue AS DECIMAL(18,2)) AS late_revenue,
       CAST(current_revenue - closed_revenue - late_revenue AS DECIMAL(18,2)) AS correction, CAST(current_revenue AS DECIMAL(18,2)) AS current_revenue
FROM sums
"""
