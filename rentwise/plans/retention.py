"""Which customers keep coming back: retention of monthly cohorts over a whole calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators.versions import current_payments
from rentwise.plans.reference_sql import CURRENT_PAYMENTS_CTE
from rentwise.sources.tables import TableSource


def retention_cohorts(payment: DataFrame) -> DataFrame:
    """Customers by the month of their first payment, and how many of them pay in each month since.

    Columns: ``cohort_month`` (yyyy-MM), ``months_since``, ``cohort_size``, ``active_customers`` and ``retention``, the
    share of the two.  Every month up to the last one with any payment has a row, also if nobody paid.

    Payments are reduced to the months of each customer at once, so a customer with very many payments
    is a short list; what follows grows with the calendar only.
    """
    month = F.trunc(F.col("payment_date"), "month")
    months = current_payments(payment).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count("*").alias("active_customers"))

    last = counts.agg(F.max("month")).scalar()
    sizes = counts.where("cohort = month").select("cohort", F.col("active_customers").alias("cohort_size"))
    calendar = sizes.select("cohort", "cohort_size", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))).alias("month"))
    found = calendar.join(counts, ["cohort", "month"], "left").fillna(0, ["active_customers"])
    return found.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def run_customer_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return retention_cohorts(TableSource(spark, base).payment)


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, paid AS (SELECT DISTINCT customer_id, date_trunc('month', payment_date) AS month FROM cur_pay),
started AS (SELECT customer_id, MIN(month) AS cohort FROM paid GROUP BY customer_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM started GROUP BY cohort),
calendar AS (SELECT cohort, cohort_size, UNNEST(generate_series(CAST(cohort AS TIMESTAMP), (SELECT CAST(MAX(month) AS TIMESTAMP) FROM paid), INTERVAL 1 MONTH)) AS month FROM sizes)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', c.cohort, c.month) AS INTEGER) AS months_since,
       c.cohort_size, COUNT(p.customer_id) AS active_customers, COUNT(p.customer_id) / CAST(c.cohort_size AS DOUBLE) AS retention
FROM calendar c LEFT JOIN (SELECT s.cohort, p.* FROM paid p JOIN started s USING (customer_id)) p ON p.cohort = c.cohort AND p.month = c.month
GROUP BY c.cohort, c.month, c.cohort_size
"""
