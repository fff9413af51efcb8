"""Revenue reports over the payment-to-category chain.

All of them start from current payments and current rentals.  Aggregations that end in a
small key space (month x category, store, category) are pre-aggregated on the largest
grouping that still carries what the next join needs, so the fan-out of films with several
categories is applied to partial sums rather than to every payment row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import MONEY, divide_half_up, full_name, money_sum, month_key
from rentwise.operators.chain import (
    film_categories,
    named_categories,
    paid_rentals,
    payment_category_rows,
    payment_category_rows_broadcast,
    payment_category_rows_dimension_first,
)
from rentwise.operators.versions import current_payments, current_rentals
from rentwise.plans.reference_sql import CHAIN_FROM, CURRENT_PAYMENTS_CTE, CURRENT_RENTALS_CTE, half_up
from rentwise.session import work_path
from rentwise.sources.sql import sql_over
from rentwise.sources.tables import TableSource
from rentwise.sources.text import write_single_csv


def _paid_copies(src: TableSource) -> DataFrame:
    """Current payments that reach an existing inventory copy: payment columns + film_id, store_id."""
    pays = current_payments(src.payment)
    facts = paid_rentals(pays, current_rentals(src.rental))
    copies = src.inventory.select("inventory_id", "film_id", "store_id")
    return facts.join(copies, "inventory_id")


# ---------------------------------------------------------------- monthly revenue by category


def monthly_revenue_by_category(src: TableSource) -> DataFrame:
    """Revenue per calendar month of payment and film category.

    Columns: year_month, category_name, total_revenue decimal(18,2); ordered by month, then
    revenue descending.  Payments are first summed per (film, month) so the category fan-out
    and the final shuffle only see partial sums.
    """
    per_film_month = (
        _paid_copies(src)
        .groupBy("film_id", month_key("payment_date").alias("year_month"))
        .agg(F.sum("amount").alias("revenue"))
    )
    cats = film_categories(src.film, src.film_category, src.category).select("film_id", "category_name")
    return (
        per_film_month.join(cats, "film_id")
        .groupBy("year_month", "category_name")
        .agg(money_sum("revenue").alias("total_revenue"))
        .orderBy(F.col("year_month"), F.col("total_revenue").desc(), F.col("category_name"))
    )


def run_monthly_revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_by_category(TableSource(spark, base))


MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE}
SELECT strftime(p.payment_date, '%Y-%m') AS year_month, c.name AS category_name,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_revenue
FROM {CHAIN_FROM}
GROUP BY 1, 2
ORDER BY 1, 3 DESC, 2
"""

# ---------------------------------------------------------------- pivot by month

# The months of the tables' time span: January 2021 to December 2024.
PIVOT_FIRST_MONTH = dt.date(2021, 1, 1)
PIVOT_MONTHS = 48


def span_months(first: dt.date = PIVOT_FIRST_MONTH, count: int = PIVOT_MONTHS) -> list[str]:
    """``yyyy-MM`` labels of ``count`` consecutive months starting at ``first``."""
    out = []
    y, m = first.year, first.month
    for _ in range(count):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def revenue_pivot(monthly: DataFrame, months: list[str] | None = None) -> DataFrame:
    """One row per category and a ``revenue_yyyy_mm`` column per month of ``months``.

    The month list is passed to ``pivot`` explicitly, so no extra job discovers it and the
    columns are the same whatever months occur.  Cells are rounded half up to 2 places; a
    month without revenue is null.
    """
    months = months or span_months()
    wide = monthly.groupBy("category_name").pivot("year_month", months).agg(F.first("total_revenue"))
    cols = [F.round(F.col(m), 2).cast(MONEY).alias("revenue_" + m.replace("-", "_")) for m in months]
    return wide.select("category_name", *cols).orderBy("category_name")


def run_category_month_revenue_pivot(spark: SparkSession, base: str) -> DataFrame:
    return revenue_pivot(monthly_revenue_by_category(TableSource(spark, base)))


def _pivot_sql() -> str:
    cols = ",\n       ".join(
        f"CAST(ROUND(SUM(total_revenue) FILTER (WHERE year_month = '{m}'), 2) AS DECIMAL(18,2)) "
        f"AS revenue_{m.replace('-', '_')}"
        for m in span_months()
    )
    return (
        f"WITH monthly AS ({MONTHLY_REVENUE_BY_CATEGORY_SQL})\n"
        f"SELECT category_name,\n       {cols}\nFROM monthly GROUP BY category_name ORDER BY category_name"
    )


CATEGORY_MONTH_REVENUE_PIVOT_SQL = _pivot_sql()

# ---------------------------------------------------------------- the chain itself


def run_payment_category_facts(spark: SparkSession, base: str) -> DataFrame:
    src = TableSource(spark, base)
    return payment_category_rows(src.payment, src.rental, src.inventory, src.film, src.film_category, src.category)


def run_payment_category_facts_dimension_first(spark: SparkSession, base: str) -> DataFrame:
    """The same rows as the chain, written from the category end towards the payments."""
    src = TableSource(spark, base)
    return payment_category_rows_dimension_first(
        src.payment, src.rental, src.inventory, src.film, src.film_category, src.category
    )


def run_payment_category_facts_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """The same rows with the catalogue dimension broadcast when its counted size allows."""
    src = TableSource(spark, base)
    return payment_category_rows_broadcast(src.payment, src.rental, src.inventory, src.film, src.film_category, src.category)


PAYMENT_CATEGORY_FACTS_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE}
SELECT p.payment_id, p.customer_id, p.amount, p.payment_date, p.rental_id, i.inventory_id,
       f.film_id, i.store_id, c.category_id, c.name AS category_name
FROM {CHAIN_FROM}
"""

# ---------------------------------------------------------------- sales by film category


def sales_by_film_category(src: TableSource) -> DataFrame:
    """Total sales per category name; a film in several categories counts fully in each."""
    per_film = (
        _paid_copies(src)
        .groupBy("film_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    cats = film_categories(src.film, src.film_category, src.category).select("film_id", "category_name")
    return (
        per_film.join(cats, "film_id")
        .groupBy(F.col("category_name").alias("category"))
        .agg(money_sum("revenue").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("category"))
    )


def run_sales_by_film_category(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_film_category(TableSource(spark, base))


SALES_BY_FILM_CATEGORY_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE}
SELECT c.name AS category, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM {CHAIN_FROM}
GROUP BY 1 ORDER BY 2 DESC, 1
"""

# ---------------------------------------------------------------- category sales summary


def category_sales_summary(src: TableSource) -> DataFrame:
    """Per category: payments, distinct rentals paid for, revenue and mean payment.

    The distinct rental count is exact; it is computed from per-(category, rental) partial
    rows so the distinct step never holds a whole category in one task.
    """
    per_rental = (
        _paid_copies(src)
        .groupBy("film_id", "rental_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    )
    cats = named_categories(src.film_category, src.category).select("film_id", "category_name")
    per_cat_rental = (
        per_rental.join(cats, "film_id")
        .groupBy("category_name", "rental_id")
        .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    )
    totals = per_cat_rental.groupBy("category_name").agg(
        F.sum("n").alias("transactions"),
        F.count(F.lit(1)).alias("total_items"),
        money_sum("revenue").alias("total_revenue"),
    )
    return totals.select(
        "category_name",
        "transactions",
        "total_items",
        "total_revenue",
        divide_half_up(F.col("total_revenue"), F.col("transactions")).alias("avg_transaction_value"),
    ).orderBy(F.col("total_revenue").desc(), F.col("category_name"))


def run_category_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """The summary, also saved as one text file with a header (one row per category)."""
    summary = category_sales_summary(TableSource(spark, base))
    write_single_csv(summary, work_path(spark, "category-sales-summary"))
    return summary


CATEGORY_SALES_SUMMARY_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE},
agg AS (
  SELECT c.name AS category_name, COUNT(*) AS transactions, COUNT(DISTINCT p.rental_id) AS total_items,
         CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_revenue
  FROM cur_pay p JOIN cur_rent r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film_category fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id GROUP BY 1)
SELECT category_name, transactions, total_items, total_revenue,
       {half_up('total_revenue', 'transactions')} AS avg_transaction_value
FROM agg ORDER BY total_revenue DESC, category_name
"""

# ---------------------------------------------------------------- film sales summary


def film_sales_summary(src: TableSource) -> DataFrame:
    """Per film: number of current payments and their total, highest revenue first."""
    per_film = _paid_copies(src).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("total_quantity"), money_sum("amount").alias("total_revenue")
    )
    return (
        per_film.join(src.film.select("film_id", "title"), "film_id")
        .select("film_id", "title", "total_quantity", "total_revenue")
        .orderBy(F.col("total_revenue").desc(), F.col("film_id"))
    )


def run_film_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """The summary, also saved as one text file with a header.

    The single file is written by one task after a parallel sort; it is meant for a report
    that a person opens, so its size is that of the film catalogue.
    """
    summary = film_sales_summary(TableSource(spark, base))
    write_single_csv(summary, work_path(spark, "film-sales-summary"))
    return summary


FILM_SALES_SUMMARY_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE}
SELECT f.film_id, f.title, COUNT(*) AS total_quantity, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_revenue
FROM cur_pay p JOIN cur_rent r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
GROUP BY 1, 2 ORDER BY 4 DESC, 1
"""

# ---------------------------------------------------------------- by store


def payments_by_store(src: TableSource) -> DataFrame:
    """Number of current payments per store that owns the rented copy."""
    return (
        _paid_copies(src)
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("payment_count"))
        .orderBy(F.col("payment_count").desc(), F.col("store_id"))
    )


def run_payments_by_store(spark: SparkSession, base: str) -> DataFrame:
    return payments_by_store(TableSource(spark, base))


PAYMENTS_BY_STORE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE}
SELECT i.store_id, COUNT(*) AS payment_count
FROM cur_pay p JOIN cur_rent r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def store_monthly_revenue(src: TableSource) -> DataFrame:
    """Revenue and payments per store of the rented copy and wall-clock payment month."""
    return (
        _paid_copies(src)
        .groupBy("store_id", month_key("payment_date").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("payment_count"), money_sum("amount").alias("total_revenue"))
        .orderBy("store_id", "year_month")
    )


def run_store_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return store_monthly_revenue(TableSource(spark, base))


STORE_MONTHLY_REVENUE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE}
SELECT i.store_id, strftime(p.payment_date, '%Y-%m') AS year_month, COUNT(*) AS payment_count,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_revenue
FROM cur_pay p JOIN cur_rent r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def sales_by_store(src: TableSource) -> DataFrame:
    """Total sales per store with its ``city,country`` label and manager, by country then city."""
    per_store = _paid_copies(src).groupBy("store_id").agg(money_sum("amount").alias("total_sales"))
    stores = src.store.select("store_id", "manager_staff_id", "city", "country")
    managers = src.staff.select(
        F.col("staff_id").alias("manager_staff_id"), full_name("first_name", "last_name").alias("manager")
    )
    return (
        per_store.join(stores, "store_id")
        .join(managers, "manager_staff_id")
        .orderBy("country", "city", "store_id")
        .select(
            "store_id",
            F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
            "manager",
            "total_sales",
        )
    )


def run_sales_by_store(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_store(TableSource(spark, base))


SALES_BY_STORE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE},
per_store AS (
  SELECT i.store_id, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_sales
  FROM cur_pay p JOIN cur_rent r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
  GROUP BY 1)
SELECT s.store_id, s.city || ',' || s.country AS store, m.first_name || ' ' || m.last_name AS manager, ps.total_sales
FROM per_store ps JOIN store s ON ps.store_id = s.store_id JOIN staff m ON m.staff_id = s.manager_staff_id
ORDER BY s.country, s.city, s.store_id
"""

# ---------------------------------------------------------------- shared film dimension


def film_dimension(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Film with its categories; a film without category keeps one row with null category.

    Several revenue reports share it, so :func:`cached_film_dimension` persists it once per
    session (memory, spilling to disk).
    """
    films = film.select("film_id", "title", "rental_rate", "rental_duration", "language_id")
    cats = category.select("category_id", F.col("name").alias("category_name"))
    links = film_category.select("film_id", "category_id").join(F.broadcast(cats), "category_id")
    return films.join(links, "film_id", "left").select(
        "film_id", "title", "rental_rate", "rental_duration", "language_id", "category_id", "category_name"
    )


def cached_film_dimension(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    from pyspark import StorageLevel

    return film_dimension(film, film_category, category).persist(StorageLevel.MEMORY_AND_DISK)


def run_film_dimension(spark: SparkSession, base: str) -> DataFrame:
    src = TableSource(spark, base)
    return cached_film_dimension(src.film, src.film_category, src.category)


FILM_DIMENSION_SQL = """
SELECT f.film_id, f.title, f.rental_rate, f.rental_duration, f.language_id, fc.category_id, c.name AS category_name
FROM film f LEFT JOIN (film_category fc JOIN category c ON c.category_id = fc.category_id) ON fc.film_id = f.film_id
"""

# ---------------------------------------------------------------- revenue by film attribute


def film_attribute_revenue(src: TableSource) -> DataFrame:
    """Films, copies, payments and revenue by category, rental rate, allowed days and language.

    All four breakdowns come from the session's shared film dimension.  Payments are summed per copy
    before they meet the inventory, so a film's popularity never makes a join row-heavy.  A film with
    two categories counts fully in both, and once under every other attribute.
    """
    films = cached_film_dimension(src.film, src.film_category, src.category)
    attributes = {"category": "category_name", "rental_rate": "rental_rate", "rental_duration": "rental_duration", "language_id": "language_id"}
    pairs = [F.struct(F.lit(name).alias("attribute"), F.col(column).cast("string").alias("level")) for name, column in attributes.items()]
    levels = films.select("film_id", F.inline(F.array(*pairs))).distinct()

    paid = paid_rentals(current_payments(src.payment), current_rentals(src.rental))
    per_copy = paid.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    per_film = (
        src.inventory.select("inventory_id", "film_id")
        .join(per_copy, "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))
    )
    none = F.lit(0).cast("long")
    return (
        levels.join(per_film, "film_id", "left")
        .groupBy("attribute", "level")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.coalesce(F.sum("copies"), none).alias("copies"),
            F.coalesce(F.sum("payments"), none).alias("payments"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )


def run_film_attribute_revenue(spark: SparkSession, base: str) -> DataFrame:
    return film_attribute_revenue(TableSource(spark, base))


FILM_ATTRIBUTE_REVENUE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE},
paid AS (SELECT i.film_id, COUNT(*) AS payments, SUM(p.amount) AS revenue
         FROM cur_pay p JOIN cur_rent r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1),
stock AS (SELECT film_id, COUNT(*) AS copies FROM inventory GROUP BY 1),
levels AS (
  SELECT film_id, 'category' AS attribute, category_name AS level FROM ({FILM_DIMENSION_SQL}) d
  UNION SELECT film_id, 'rental_rate', CAST(rental_rate AS VARCHAR) FROM film
  UNION SELECT film_id, 'rental_duration', CAST(rental_duration AS VARCHAR) FROM film
  UNION SELECT film_id, 'language_id', CAST(language_id AS VARCHAR) FROM film)
SELECT attribute, level, COUNT(*) AS films, CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS copies,
       CAST(COALESCE(SUM(payments), 0) AS BIGINT) AS payments, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM levels l LEFT JOIN stock s ON s.film_id = l.film_id LEFT JOIN paid p ON p.film_id = l.film_id
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- revenue per staff member and day

_STAFF_DAILY_REVENUE = """
SELECT s.staff_id, s.store_id, d.payment_day, d.payments, d.revenue
FROM (SELECT staff_id, CAST(payment_date AS DATE) AS payment_day, COUNT(*) AS payments, SUM(amount) AS revenue
      FROM {payments} GROUP BY staff_id, CAST(payment_date AS DATE)) d, {staff} s
WHERE d.staff_id = s.staff_id
"""


def staff_daily_revenue(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Payments taken and their sum per staff member and day, from current payments; written in SQL."""
    return sql_over(payments.sparkSession, _STAFF_DAILY_REVENUE, payments=payments, staff=staff)


def run_staff_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    src = TableSource(spark, base)
    return staff_daily_revenue(current_payments(src.payment), src.staff)


STAFF_DAILY_REVENUE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT s.staff_id, s.store_id, CAST(p.payment_date AS DATE) AS payment_day, COUNT(*) AS payments, SUM(p.amount) AS revenue
FROM cur_pay p JOIN (SELECT *, row_number() OVER () AS n FROM staff) s ON p.staff_id = s.staff_id
GROUP BY s.staff_id, s.store_id, CAST(p.payment_date AS DATE), s.n
"""
