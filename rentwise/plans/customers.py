"""Customer analytics: lifetime value, its distribution, the Pareto curve, payment
distributions, country revenue, payment summaries and the monthly rewards report.

Customers are skewed (one may hold a large share of all payments), so every report first
reduces payments to one row per customer - or per customer and month - with hash aggregates
that combine on the map side, and only then joins customer attributes.  No join ever sees the
raw payment rows of a hot customer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from rentwise.functions import MONEY, days_between, divide_half_up, full_name, money_sum, month_key
from rentwise.functions.dates import previous_month_bounds
from rentwise.functions.literals import wall_clock
from rentwise.operators.global_order import with_global_position
from rentwise.operators.versions import current_payments, current_rentals, latest_versions
from rentwise.plans.reference_sql import CURRENT_PAYMENTS_CTE, CURRENT_RENTALS_CTE, half_up
from rentwise.sources.catalog import catalog_tables, replace_table
from rentwise.sources.tables import ALL_TABLES, TableSource

CLV_COLUMNS = [
    "customer_id",
    "customer_name",
    "clv",
    "total_trans",
    "active_months",
    "avg_trans_value",
    "tenure_days",
    "avg_monthly_revenue",
]

# ---------------------------------------------------------------- lifetime value


def lifetime_value(payments: DataFrame, renter: DataFrame) -> DataFrame:
    """Per paying customer known to ``renter``: clv, payment count, active months, mean payment,
    tenure in days and mean revenue per active month (unordered).

    ``payments`` must be current versions.  The distinct month count is exact: payments are
    first reduced per (customer, month), then per customer.
    """
    per_month = payments.groupBy("customer_id", month_key("payment_date").alias("ym")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("s"),
        F.min("payment_date").alias("first_ts"),
        F.max("payment_date").alias("last_ts"),
    )
    per_customer = per_month.groupBy("customer_id").agg(
        F.sum("s").cast(MONEY).alias("clv"),
        F.sum("n").alias("total_trans"),
        F.count(F.lit(1)).alias("active_months"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    names = renter.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
    return per_customer.join(names, "customer_id").select(
        "customer_id",
        "customer_name",
        "clv",
        "total_trans",
        "active_months",
        divide_half_up(F.col("clv"), F.col("total_trans")).alias("avg_trans_value"),
        days_between("last_ts", "first_ts").alias("tenure_days"),
        divide_half_up(F.col("clv"), F.col("active_months")).alias("avg_monthly_revenue"),
    )


def customer_lifetime_value(src: TableSource) -> DataFrame:
    return lifetime_value(current_payments(src.payment), src.renter).orderBy(
        F.col("clv").desc(), F.col("customer_id")
    )


def run_customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    return customer_lifetime_value(TableSource(spark, base))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE},
agg AS (
  SELECT customer_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS clv, COUNT(*) AS total_trans,
         COUNT(DISTINCT strftime(payment_date, '%Y-%m')) AS active_months,
         CAST(date_diff('day', CAST(MIN(payment_date) AS DATE), CAST(MAX(payment_date) AS DATE)) AS INTEGER) AS tenure_days
  FROM cur_pay GROUP BY customer_id)
SELECT a.customer_id, r.first_name || ' ' || r.last_name AS customer_name, a.clv, a.total_trans, a.active_months,
       {half_up('a.clv', 'a.total_trans')} AS avg_trans_value, a.tenure_days,
       {half_up('a.clv', 'a.active_months')} AS avg_monthly_revenue
FROM agg a JOIN renter r ON r.customer_id = a.customer_id
ORDER BY a.clv DESC, a.customer_id
"""


def top_clv_customers(src: TableSource, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, ties by customer_id."""
    return lifetime_value(current_payments(src.payment), src.renter).orderBy(
        F.col("clv").desc(), F.col("customer_id")
    ).limit(k)


def run_top_clv_customers(spark: SparkSession, base: str) -> DataFrame:
    return top_clv_customers(TableSource(spark, base))


TOP_CLV_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMER_LIFETIME_VALUE_SQL}) t ORDER BY clv DESC, customer_id LIMIT 20"


# ---------------------------------------------------------------- distribution of lifetime value


def clv_statistics(clv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row: mean, sample deviation, extremes and approximate quartiles of ``clv``.

    The quartiles come from one ``percentile_approx`` call; each is an input value whose rank is
    within n/accuracy of the exact rank.
    """
    q = F.percentile_approx(F.col("clv"), [0.25, 0.5, 0.75], accuracy)
    return clv.agg(
        (F.sum("clv").cast(DoubleType()) / F.count("clv")).alias("avg_clv"),
        F.stddev_samp(F.col("clv").cast(DoubleType())).alias("stddev_clv"),
        F.min("clv").cast(MONEY).alias("min_clv"),
        F.max("clv").cast(MONEY).alias("max_clv"),
        q.alias("_q"),
    ).select(
        "avg_clv",
        "stddev_clv",
        "min_clv",
        "max_clv",
        F.col("_q")[0].cast(MONEY).alias("p25_clv"),
        F.col("_q")[1].cast(MONEY).alias("median_clv"),
        F.col("_q")[2].cast(MONEY).alias("p75_clv"),
    )


def run_clv_statistics(spark: SparkSession, base: str) -> DataFrame:
    src = TableSource(spark, base)
    return clv_statistics(lifetime_value(current_payments(src.payment), src.renter))


# ---------------------------------------------------------------- Pareto curve


def pareto_curve(clv: DataFrame) -> DataFrame:
    """Customers by clv descending (ties by id) with position, cumulative revenue and the
    cumulative shares of revenue and of customers, both in percent."""
    ranked = with_global_position(
        clv.select("customer_id", "customer_name", "clv", "total_trans"),
        [F.col("clv").desc(), F.col("customer_id").asc()],
        value="clv",
        position="row_num",
        running="cumulative_revenue",
    )
    total = F.col("_total_value").cast(DoubleType())
    return ranked.select(
        "customer_id",
        "customer_name",
        "clv",
        "total_trans",
        "row_num",
        F.col("cumulative_revenue").cast(MONEY).alias("cumulative_revenue"),
        F.when(F.col("_total_value") == 0, F.lit(None).cast(DoubleType()))
        .otherwise(F.col("cumulative_revenue").cast(DoubleType()) / total * F.lit(100.0))
        .alias("pct_revenue"),
        (F.col("row_num").cast(DoubleType()) / F.col("_total_rows").cast(DoubleType()) * F.lit(100.0)).alias(
            "pct_customer"
        ),
        F.col("_total_rows").alias("_n"),
    )


def _curve(src: TableSource) -> DataFrame:
    return pareto_curve(lifetime_value(current_payments(src.payment), src.renter))


def run_customer_pareto_curve(spark: SparkSession, base: str) -> DataFrame:
    return _curve(TableSource(spark, base)).drop("_n").orderBy("row_num")


CUSTOMER_PARETO_CURVE_SQL = f"""
WITH clv AS ({CUSTOMER_LIFETIME_VALUE_SQL}),
r AS (
  SELECT *, row_number() OVER w AS rn, SUM(clv) OVER (w ROWS UNBOUNDED PRECEDING) AS cum,
         SUM(clv) OVER () AS t, COUNT(*) OVER () AS n
  FROM clv WINDOW w AS (ORDER BY clv DESC, customer_id))
SELECT customer_id, customer_name, clv, total_trans, rn AS row_num, CAST(cum AS DECIMAL(18,2)) AS cumulative_revenue,
       CASE WHEN t = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(t AS DOUBLE) * 100.0 END AS pct_revenue,
       CAST(rn AS DOUBLE) / CAST(n AS DOUBLE) * 100.0 AS pct_customer
FROM r ORDER BY row_num
"""


def _top_count(n_col, fraction: str) -> F.Column:
    # floor(n x fraction) in exact decimal arithmetic
    return F.floor(n_col.cast(DecimalType(38, 0)) * F.lit(Decimal(fraction)).cast(DecimalType(38, 10))).cast("bigint")


def top_percent_customers(curve: DataFrame, fraction: str = "0.01") -> DataFrame:
    """Rows with row_num <= floor(n x fraction); empty below 1/fraction customers."""
    return (
        curve.where(F.col("row_num") <= _top_count(F.col("_n"), fraction))
        .select("customer_id", "customer_name", "clv", "total_trans", "pct_revenue")
    )


def run_top_percent_customers(spark: SparkSession, base: str) -> DataFrame:
    return top_percent_customers(_curve(TableSource(spark, base)))


TOP_PERCENT_CUSTOMERS_SQL = f"""
WITH c AS ({CUSTOMER_PARETO_CURVE_SQL}), n AS (SELECT COUNT(*) AS n FROM c)
SELECT customer_id, customer_name, clv, total_trans, pct_revenue FROM c, n WHERE row_num <= n.n // 100
"""


def top_percent_revenue_share(curve: DataFrame, fraction: str = "0.01") -> DataFrame:
    """One row: top_customers = floor(n x fraction) and the largest pct_revenue among them."""
    top = _top_count(F.col("_n"), fraction)
    return curve.agg(
        F.coalesce(F.max(top), F.lit(0).cast("bigint")).alias("top_customers"),
        F.max(F.when(F.col("row_num") <= top, F.col("pct_revenue"))).alias("revenue_share"),
    )


def run_top_percent_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    return top_percent_revenue_share(_curve(TableSource(spark, base)))


TOP_PERCENT_REVENUE_SHARE_SQL = f"""
WITH c AS ({CUSTOMER_PARETO_CURVE_SQL}), n AS (SELECT COUNT(*) // 100 AS top FROM c)
SELECT n.top AS top_customers, (SELECT MAX(pct_revenue) FROM c WHERE row_num <= n.top) AS revenue_share FROM n
"""


def customers_for_revenue_share(curve: DataFrame, pct: float = 80.0) -> DataFrame:
    """One row: the smallest pct_customer whose cumulative revenue share reaches ``pct``."""
    return curve.agg(F.min(F.when(F.col("pct_revenue") >= F.lit(pct), F.col("pct_customer"))).alias("pct_customer"))


def run_customers_for_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    return customers_for_revenue_share(_curve(TableSource(spark, base)))


CUSTOMERS_FOR_REVENUE_SHARE_SQL = f"""
WITH c AS ({CUSTOMER_PARETO_CURVE_SQL})
SELECT MIN(pct_customer) FILTER (WHERE pct_revenue >= 80) AS pct_customer FROM c
"""

# ---------------------------------------------------------------- payment distributions


def payments_by_customer(src: TableSource) -> DataFrame:
    """Current payments per customer_id, known to renter or not; hot customers first."""
    return (
        current_payments(src.payment)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("payment_count"))
        .orderBy(F.col("payment_count").desc(), F.col("customer_id"))
    )


def run_payments_by_customer(spark: SparkSession, base: str) -> DataFrame:
    return payments_by_customer(TableSource(spark, base))


PAYMENTS_BY_CUSTOMER_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT customer_id, COUNT(*) AS payment_count FROM cur_pay GROUP BY 1 ORDER BY 2 DESC, 1
"""


def payments_by_month(src: TableSource) -> DataFrame:
    """Current payments per wall-clock ``yyyy-MM`` of payment_date."""
    return (
        current_payments(src.payment)
        .groupBy(month_key("payment_date").alias("payment_month"))
        .agg(F.count(F.lit(1)).alias("payment_count"))
        .orderBy("payment_month")
    )


def run_payments_by_month(spark: SparkSession, base: str) -> DataFrame:
    return payments_by_month(TableSource(spark, base))


PAYMENTS_BY_MONTH_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT strftime(payment_date, '%Y-%m') AS payment_month, COUNT(*) AS payment_count FROM cur_pay GROUP BY 1 ORDER BY 1
"""


def partition_key_skew(src: TableSource) -> DataFrame:
    """Compare month, store and customer as partition keys for current payments.

    One scan feeds all three candidates through grouping sets; the group sizes then reduce to
    one row per candidate: groups, mean and sample deviation of the sizes, and the extremes.
    Payments that reach no store are not a store group.
    """
    pays = current_payments(src.payment).select("payment_id", "customer_id", "rental_id", "payment_date")
    stores = current_rentals(src.rental).select("rental_id", "inventory_id").join(
        src.inventory.select("inventory_id", "store_id"), "inventory_id"
    )
    base = pays.join(stores.select("rental_id", "store_id"), "rental_id", "left").select(
        month_key("payment_date").alias("month"), F.col("store_id"), F.col("customer_id")
    )
    sizes = base.groupingSets([["month"], ["store_id"], ["customer_id"]], "month", "store_id", "customer_id").agg(
        F.count(F.lit(1)).alias("size"), F.grouping_id().alias("gid")
    )
    named = sizes.select(
        F.when(F.col("gid") == 3, "month").when(F.col("gid") == 5, "store").otherwise("customer").alias("candidate"),
        "size",
        "store_id",
        "gid",
    ).where(~((F.col("gid") == 5) & F.col("store_id").isNull()))
    return (
        named.groupBy("candidate")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.avg(F.col("size").cast(DoubleType())).alias("mean_size"),
            F.stddev_samp(F.col("size").cast(DoubleType())).alias("stddev_size"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
        )
        .orderBy("candidate")
    )


def run_partition_key_skew(spark: SparkSession, base: str) -> DataFrame:
    return partition_key_skew(TableSource(spark, base))


PARTITION_KEY_SKEW_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE},
s AS (SELECT r.rental_id, i.store_id FROM cur_rent r JOIN inventory i ON r.inventory_id = i.inventory_id),
b AS (SELECT strftime(p.payment_date, '%Y-%m') AS month, s.store_id, p.customer_id FROM cur_pay p LEFT JOIN s ON p.rental_id = s.rental_id),
g AS (
  SELECT 'month' AS candidate, COUNT(*) AS size FROM b GROUP BY month
  UNION ALL SELECT 'store', COUNT(*) FROM b WHERE store_id IS NOT NULL GROUP BY store_id
  UNION ALL SELECT 'customer', COUNT(*) FROM b GROUP BY customer_id)
SELECT candidate, COUNT(*) AS groups, AVG(CAST(size AS DOUBLE)) AS mean_size, STDDEV_SAMP(CAST(size AS DOUBLE)) AS stddev_size,
       MIN(size) AS min_size, MAX(size) AS max_size
FROM g GROUP BY candidate ORDER BY candidate
"""

# ---------------------------------------------------------------- table sizes


def table_row_counts(src: TableSource, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Stored row count of every table, repeats and versions included."""
    parts = [src.table(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return table_row_counts(TableSource(spark, base))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in ALL_TABLES)

# ---------------------------------------------------------------- country revenue and summaries


def _per_customer_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))


def country_revenue(src: TableSource) -> DataFrame:
    """Payments and revenue per customer country; payments of unknown customers drop out."""
    per_customer = _per_customer_totals(current_payments(src.payment))
    return (
        per_customer.join(src.renter.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(F.sum("n").alias("total_orders"), money_sum("s").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), F.col("country"))
    )


def run_country_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Country revenue, replacing the ``country_revenue`` table of the work database."""
    return replace_table(country_revenue(TableSource(spark, base)), "country_revenue").orderBy(
        F.col("total_revenue").desc(), F.col("country")
    )


COUNTRY_REVENUE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT r.country, COUNT(*) AS total_orders, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_revenue
FROM cur_pay p JOIN renter r ON r.customer_id = p.customer_id GROUP BY 1 ORDER BY 3 DESC, 1
"""


def customer_payment_summary(renter: DataFrame, payments: DataFrame) -> DataFrame:
    """Every renter with payment count (0 if none), total spent and mean payment (null if none)."""
    per_customer = _per_customer_totals(payments)
    joined = renter.select("customer_id", "first_name", "last_name", "country").join(
        per_customer, "customer_id", "left"
    )
    spent = F.col("s").cast(MONEY)
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "country",
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("total_orders"),
        spent.alias("total_spent"),
        divide_half_up(spent, F.col("n")).alias("avg_order_value"),
    ).orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id"))


def run_customer_payment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Read renter and payment through the catalogue, replace the ``customer_payment_summary``
    table with the summary and return it.  ``rentwise.sources.jdbc`` offers the same two steps
    against an external database."""
    tables = catalog_tables(spark, base, ["renter", "payment"])
    summary = customer_payment_summary(tables["renter"], current_payments(tables["payment"]))
    return replace_table(summary, "customer_payment_summary").orderBy(
        F.col("total_spent").desc_nulls_last(), F.col("customer_id")
    )


CUSTOMER_PAYMENT_SUMMARY_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE},
a AS (SELECT customer_id, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(18,2)) AS s FROM cur_pay GROUP BY 1)
SELECT r.customer_id, r.first_name, r.last_name, r.country, COALESCE(a.n, 0) AS total_orders, a.s AS total_spent,
       CASE WHEN a.n IS NULL THEN NULL ELSE {half_up('a.s', 'a.n')} END AS avg_order_value
FROM renter r LEFT JOIN a ON a.customer_id = r.customer_id
ORDER BY total_spent DESC NULLS LAST, r.customer_id
"""

# ---------------------------------------------------------------- monthly rewards


def current_payments_where(payment: DataFrame, predicate) -> DataFrame:
    """Current payments whose current version satisfies ``predicate``.

    Only ids with some stored version matching the predicate are reduced: their id range is
    read first (the filter is pushed into the scan), then every version of those ids - found by
    an id-range filter that Parquet statistics prune, plus a semi join - is reduced, and the
    predicate is checked again on the winner.
    """
    matching = payment.where(predicate)
    bounds = matching.agg(F.min("payment_id").alias("lo"), F.max("payment_id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return payment.limit(0)
    ids = matching.select("payment_id").distinct()
    versions = payment.where(F.col("payment_id").between(bounds["lo"], bounds["hi"])).join(ids, "payment_id", "left_semi")
    return latest_versions(versions, "payment_id").where(predicate)


def rewards_report(
    payment: DataFrame,
    renter: DataFrame,
    min_count: int = 3,
    min_amount: Decimal | str = "10.00",
    as_of: dt.date = dt.date(2024, 12, 15),
) -> DataFrame:
    """Renter rows of customers whose count and total of current payments in the calendar month
    before ``as_of`` are both strictly above the minimums.  A zero minimum is rejected."""
    min_amount = Decimal(str(min_amount))
    if min_count == 0 or min_amount == 0:
        raise ValueError("rewards_report: minimum count and minimum amount must be non-zero")
    first, last = previous_month_bounds(as_of)
    # whole wall-clock days first..last as a half-open range, so the scan can use it
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    in_month = (F.col("payment_date") >= wall_clock(start)) & (F.col("payment_date") < wall_clock(end))
    pays = current_payments_where(payment, in_month)
    qualifying = (
        pays.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
        .where((F.col("n") > min_count) & (F.col("s") > F.lit(min_amount)))
    )
    return renter.join(qualifying.select("customer_id"), "customer_id", "left_semi")


def run_monthly_rewards_report(spark: SparkSession, base: str) -> DataFrame:
    src = TableSource(spark, base)
    return rewards_report(src.payment, src.renter)


def rewardee_count(rewardees: DataFrame) -> DataFrame:
    """One row: the number of rewardees the report selects."""
    return rewardees.agg(F.count(F.lit(1)).alias("rewardees"))


def run_monthly_rewardee_count(spark: SparkSession, base: str) -> DataFrame:
    return rewardee_count(run_monthly_rewards_report(spark, base))


MONTHLY_REWARDS_REPORT_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE},
q AS (SELECT customer_id FROM cur_pay
      WHERE CAST(payment_date AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
      GROUP BY customer_id HAVING COUNT(*) > 3 AND SUM(amount) > 10.00)
SELECT r.* FROM renter r WHERE r.customer_id IN (SELECT customer_id FROM q)
"""

MONTHLY_REWARDEE_COUNT_SQL = f"SELECT COUNT(*) AS rewardees FROM ({MONTHLY_REWARDS_REPORT_SQL}) t"

# ---------------------------------------------------------------- a quick look


def any_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` stored rows, unchanged."""
    return df.limit(n)


def run_any_payment_rows(spark: SparkSession, base: str) -> DataFrame:
    return any_rows(TableSource(spark, base).payment)


# ---------------------------------------------------------------- churn


def customer_churn(payments: DataFrame, renter: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Customers whose last payment lies more than ``days`` calendar days before ``as_of``.

    ``payments`` must be current versions.  ``clv`` sums all of a customer's payments.  Customers who
    never paid, or who are missing from ``renter``, are not listed.
    """
    per_customer = payments.groupBy("customer_id").agg(
        F.max("payment_date").alias("last_payment_date"), money_sum("amount").alias("clv")
    )
    names = renter.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
    idle = per_customer.withColumn("days_since_payment", days_between(F.lit(as_of), "last_payment_date"))
    return (
        idle.where(F.col("days_since_payment") > days)
        .join(names, "customer_id")
        .select("customer_id", "customer_name", "last_payment_date", "days_since_payment", "clv")
    )


def run_customer_churn(spark: SparkSession, base: str) -> DataFrame:
    src = TableSource(spark, base)
    return customer_churn(current_payments(src.payment), src.renter, dt.date(2024, 12, 31))


CUSTOMER_CHURN_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE},
p AS (SELECT customer_id, MAX(payment_date) AS last_payment_date, CAST(SUM(amount) AS DECIMAL(18,2)) AS clv
      FROM cur_pay GROUP BY customer_id)
SELECT p.customer_id, r.first_name || ' ' || r.last_name AS customer_name, p.last_payment_date,
       CAST(date_diff('day', CAST(p.last_payment_date AS DATE), DATE '2024-12-31') AS INTEGER) AS days_since_payment, p.clv
FROM p JOIN renter r ON r.customer_id = p.customer_id
WHERE date_diff('day', CAST(p.last_payment_date AS DATE), DATE '2024-12-31') > 90
"""
