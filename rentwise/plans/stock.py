"""Stock, holders and balances: the rental database's routines, each run for all keys at once.

Open rentals are the current rentals with a null return date.  Copy-level answers join
inventory against the *distinct* ids of open copies (or a per-copy reduction), so the join
is one-to-one whatever the rental volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import MONEY, days_between, month_key
from rentwise.functions.literals import wall_clock
from rentwise.operators.versions import current_payments, current_rentals
from rentwise.plans.reference_sql import CURRENT_PAYMENTS_CTE, CURRENT_RENTALS_CTE
from rentwise.sources.tables import TableSource


def open_rentals(rental: DataFrame) -> DataFrame:
    """Current rentals that are out: ``return_date`` is null in the newest version."""
    return current_rentals(rental).where(F.col("return_date").isNull())


def _open_copy_ids(rental: DataFrame) -> DataFrame:
    return open_rentals(rental).select("inventory_id").distinct()


def copies_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies on the shelf: never rented, or every current rental returned."""
    return inventory.select("inventory_id", "film_id", "store_id").join(
        _open_copy_ids(rental), "inventory_id", "left_anti"
    )


def copies_out(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies rented out now; rentals of unknown copies give nothing."""
    return inventory.select("inventory_id", "film_id", "store_id").join(
        _open_copy_ids(rental), "inventory_id", "left_semi"
    )


def run_film_copies_in_stock(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return copies_in_stock(s.inventory, s.rental)


def run_film_copies_out(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return copies_out(s.inventory, s.rental)


_OPEN_IDS = f"WITH {CURRENT_RENTALS_CTE}, o AS (SELECT DISTINCT inventory_id FROM cur_rent WHERE return_date IS NULL)"
FILM_COPIES_IN_STOCK_SQL = f"""{_OPEN_IDS}
SELECT inventory_id, film_id, store_id FROM inventory WHERE inventory_id NOT IN (SELECT inventory_id FROM o)
"""
FILM_COPIES_OUT_SQL = f"""{_OPEN_IDS}
SELECT inventory_id, film_id, store_id FROM inventory WHERE inventory_id IN (SELECT inventory_id FROM o)
"""


def film_stock_counts(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies in stock and out per film and store (the counts the stock routines return)."""
    flagged = _open_copy_ids(rental).withColumn("_out", F.lit(1))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(flagged, "inventory_id", "left")
    return copies.groupBy("film_id", "store_id").agg(
        F.count_if(F.col("_out").isNull()).alias("copies_in_stock"),
        F.count_if(F.col("_out").isNotNull()).alias("copies_out"),
    )


def run_film_stock_counts(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return film_stock_counts(s.inventory, s.rental)


FILM_STOCK_COUNTS_SQL = f"""{_OPEN_IDS}
SELECT i.film_id, i.store_id, COUNT(*) FILTER (WHERE o.inventory_id IS NULL) AS copies_in_stock,
       COUNT(*) FILTER (WHERE o.inventory_id IS NOT NULL) AS copies_out
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id GROUP BY 1, 2
"""


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with ``in_stock`` = no current rental of it is open."""
    flagged = _open_copy_ids(rental).withColumn("_out", F.lit(True))
    return inventory.select("inventory_id").join(flagged, "inventory_id", "left").select(
        "inventory_id", F.col("_out").isNull().alias("in_stock")
    )


def run_inventory_in_stock(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return inventory_in_stock(s.inventory, s.rental)


INVENTORY_IN_STOCK_SQL = f"""{_OPEN_IDS}
SELECT i.inventory_id, o.inventory_id IS NULL AS in_stock FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id
"""


def inventory_holder(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with the customer of its open current rental; with several open, the latest
    rental_date wins, then the highest customer_id; null when none is open."""
    holders = open_rentals(rental).groupBy("inventory_id").agg(
        F.max_by("customer_id", F.struct("rental_date", "customer_id")).alias("customer_id")
    )
    return inventory.select("inventory_id").join(holders, "inventory_id", "left")


def run_inventory_holder(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return inventory_holder(s.inventory, s.rental)


INVENTORY_HOLDER_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
h AS (SELECT inventory_id, customer_id FROM cur_rent WHERE return_date IS NULL
      QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, customer_id DESC) = 1)
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN h ON h.inventory_id = i.inventory_id
"""

# ---------------------------------------------------------------- balance

BALANCE_AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)


def customer_balance(
    renter: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    payment: DataFrame,
    as_of: dt.datetime = BALANCE_AS_OF,
) -> DataFrame:
    """Per renter: rental fees + one per overdue day - payments, up to and including ``as_of``.

    Fees and overdue days come from current rentals dated up to ``as_of`` whose copy exists; a
    return after ``as_of`` still counts its overdue days and an open rental adds none.  The
    copy's film terms are joined as a dimension keyed by inventory_id before meeting the
    rentals; rentals and payments are each reduced to one row per customer before the final
    join with renter.
    """
    cut = F.lit(as_of).cast("timestamp_ntz")
    terms = inventory.select("inventory_id", "film_id").join(
        film.select("film_id", "rental_rate", "rental_duration"), "film_id"
    )
    rents = current_rentals(rental).where(F.col("rental_date") <= cut).join(terms, "inventory_id")
    late_days = F.greatest(
        days_between("return_date", "rental_date") - F.col("rental_duration").cast("int"), F.lit(0)
    )
    fees = rents.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("fees"), F.sum(F.coalesce(late_days, F.lit(0))).alias("overdue")
    )
    paid = (
        current_payments(payment)
        .where(F.col("payment_date") <= cut)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("paid"))
    )
    zero = F.lit(0).cast(MONEY)
    balance = (
        F.coalesce(F.col("fees").cast(MONEY), zero)
        + F.coalesce(F.col("overdue").cast(MONEY), zero)
        - F.coalesce(F.col("paid").cast(MONEY), zero)
    )
    return (
        renter.select("customer_id")
        .join(fees, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select("customer_id", balance.cast(MONEY).alias("balance"))
    )


def run_customer_balance(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return customer_balance(s.renter, s.rental, s.inventory, s.film, s.payment)


CUSTOMER_BALANCE_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE},
r AS (
  SELECT cr.customer_id, SUM(f.rental_rate) AS fees,
         SUM(COALESCE(GREATEST(date_diff('day', CAST(cr.rental_date AS DATE), CAST(cr.return_date AS DATE)) - f.rental_duration, 0), 0)) AS overdue
  FROM cur_rent cr JOIN inventory i ON i.inventory_id = cr.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE cr.rental_date <= TIMESTAMP '2024-12-31 23:59:59' GROUP BY cr.customer_id),
p AS (SELECT customer_id, SUM(amount) AS paid FROM cur_pay WHERE payment_date <= TIMESTAMP '2024-12-31 23:59:59' GROUP BY customer_id)
SELECT c.customer_id, CAST(COALESCE(r.fees, 0) + COALESCE(r.overdue, 0) - COALESCE(p.paid, 0) AS DECIMAL(18,2)) AS balance
FROM renter c LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
"""


# ---------------------------------------------------------------- overdue returns and copy use


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned current rentals kept longer than the film allows: days late and the fee those
    days add to the balance (one per day)."""
    terms = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id")
    late = days_between("return_date", "rental_date") - F.col("rental_duration").cast("int")
    return (
        current_rentals(rental)
        .where(F.col("return_date").isNotNull())
        .join(terms, "inventory_id")
        .select("rental_id", "customer_id", "inventory_id", "film_id", late.alias("days_late"))
        .where(F.col("days_late") > 0)
        .withColumn("late_fee", F.col("days_late").cast(MONEY))
    )


def run_overdue_rentals(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return overdue_rentals(s.rental, s.inventory, s.film)


OVERDUE_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
r AS (SELECT cr.rental_id, cr.customer_id, cr.inventory_id, f.film_id,
             CAST(date_diff('day', CAST(cr.rental_date AS DATE), CAST(cr.return_date AS DATE)) - f.rental_duration AS INTEGER) AS days_late
      FROM cur_rent cr JOIN inventory i ON i.inventory_id = cr.inventory_id JOIN film f ON f.film_id = i.film_id
      WHERE cr.return_date IS NOT NULL)
SELECT *, CAST(days_late AS DECIMAL(18,2)) AS late_fee FROM r WHERE days_late > 0
"""


def copy_monthly_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals per inventory copy and wall-clock rental month, for every copy and month
    in which it was rented; copies never rented in a month have no row there."""
    return (
        current_rentals(rental)
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .groupBy("inventory_id", "film_id", "store_id", month_key("rental_date").alias("rental_month"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


def run_copy_monthly_rentals(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return copy_monthly_rentals(s.rental, s.inventory)


COPY_MONTHLY_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT i.inventory_id, i.film_id, i.store_id, strftime(r.rental_date, '%Y-%m') AS rental_month, COUNT(*) AS rentals
FROM cur_rent r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2, 3, 4
"""


def idle_copies(inventory: DataFrame, rental: DataFrame, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Inventory copies without a current rental in the ``months`` before ``as_of``.

    Copies never rented are listed too, with a null ``last_rental_date``.  Rentals from ``as_of`` on
    do not count as use, but a copy that is out at any time is not in stock.
    """
    end = wall_clock(as_of)
    start = end - F.make_ym_interval(F.lit(0), F.lit(months))
    rented = F.col("rental_date")
    use = current_rentals(rental).groupBy("inventory_id").agg(
        F.bool_or((rented >= start) & (rented < end)).alias("used"),
        F.max(F.when(rented < start, rented)).alias("last_rental_date"),
        F.bool_or(F.col("return_date").isNull()).alias("out"),
    )
    return (
        inventory.select("store_id", "inventory_id", "film_id")
        .join(use, "inventory_id", "left")
        .where(~F.coalesce("used", F.lit(False)))
        .select("store_id", "inventory_id", "film_id", "last_rental_date", (~F.coalesce("out", F.lit(False))).alias("in_stock"))
    )


def run_idle_copies(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return idle_copies(s.inventory, s.rental, dt.datetime(2025, 1, 1))


IDLE_COPIES_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT i.store_id, i.inventory_id, i.film_id,
       (SELECT MAX(rental_date) FROM cur_rent r WHERE r.inventory_id = i.inventory_id AND rental_date < '2024-07-01') AS last_rental_date,
       NOT EXISTS (SELECT 1 FROM cur_rent r WHERE r.inventory_id = i.inventory_id AND return_date IS NULL) AS in_stock
FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM cur_rent r WHERE r.inventory_id = i.inventory_id
                  AND rental_date >= '2024-07-01' AND rental_date < '2025-01-01')
"""
