"""Rentals whose payments don't match the fee due: a report in SQL over tables opened by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.plans.reference_sql import CURRENT_PAYMENTS_CTE, CURRENT_RENTALS_CTE
from rentwise.sources.sql import open_tables

# Only the newest version of a rental or payment counts.  Payments are summed per rental before the
# join, and rental_id is nearly unique, so no customer's rows gather in one task.
BILLING_GAPS = """
WITH rentals AS (
  SELECT rental_id, max_by(struct(customer_id, inventory_id, rental_date, return_date), last_update) AS now
  FROM rental GROUP BY rental_id
), payments AS (
  SELECT payment_id, max_by(struct(rental_id, amount), last_update) AS now FROM payment GROUP BY payment_id
), paid AS (
  SELECT now.rental_id, sum(now.amount) AS amount FROM payments WHERE now.rental_id IS NOT NULL GROUP BY now.rental_id
), due AS (
  SELECT r.rental_id, r.now.customer_id,
         f.rental_rate + greatest(coalesce(datediff(r.now.return_date, r.now.rental_date) - f.rental_duration, 0), 0) AS amount_due
  FROM rentals r JOIN inventory i ON i.inventory_id = r.now.inventory_id JOIN film f ON f.film_id = i.film_id
)
SELECT d.rental_id, d.customer_id, CAST(d.amount_due AS DECIMAL(18,2)) AS amount_due,
       CAST(coalesce(p.amount, 0) AS DECIMAL(18,2)) AS amount_paid,
       CAST(d.amount_due - coalesce(p.amount, 0) AS DECIMAL(18,2)) AS gap
FROM due d LEFT JOIN paid p ON p.rental_id = d.rental_id
WHERE d.amount_due <> coalesce(p.amount, 0)
"""


def run_rental_billing_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Under- and overpaid rentals: the fee is the film's rate and one for each overdue day."""
    open_tables(spark, base)
    return spark.sql(BILLING_GAPS)


RENTAL_BILLING_GAPS_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE}, judged AS (
  SELECT r.rental_id, r.customer_id,
         f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0 ELSE greatest(datediff('day', r.rental_date, r.return_date) - f.rental_duration, 0) END AS due,
         COALESCE((SELECT SUM(amount) FROM cur_pay p WHERE p.rental_id = r.rental_id), 0) AS paid
  FROM cur_rent r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id))
SELECT rental_id, customer_id, CAST(due AS DECIMAL(18,2)) AS amount_due, CAST(paid AS DECIMAL(18,2)) AS amount_paid, CAST(due - paid AS DECIMAL(18,2)) AS gap
FROM judged WHERE due <> paid
"""
