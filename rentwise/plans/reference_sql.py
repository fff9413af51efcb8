"""Shared building blocks of the reference SQL that tests run on DuckDB beside the jobs.

Each job module keeps its own full statement as a top-level constant; these fragments are the
parts several statements share.  Tables are visible as views under their own names.
"""

# Current version per key: the stored row with the latest last_update.
CURRENT_PAYMENTS_CTE = (
    "cur_pay AS (SELECT * FROM payment "
    "QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)"
)
CURRENT_RENTALS_CTE = (
    "cur_rent AS (SELECT * FROM rental "
    "QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"
)

# Payment-to-category chain over the current versions.
CHAIN_FROM = (
    "cur_pay p JOIN cur_rent r ON p.rental_id = r.rental_id "
    "JOIN inventory i ON r.inventory_id = i.inventory_id "
    "JOIN film f ON i.film_id = f.film_id "
    "JOIN film_category fc ON fc.film_id = f.film_id "
    "JOIN category c ON c.category_id = fc.category_id"
)


def half_up(num: str, den: str) -> str:
    """DuckDB text for ``num / den`` rounded half up (away from zero) to 2 places, exactly.

    ``num`` is a decimal money value and ``den`` a positive integer; the work is done in integer
    cents so no binary rounding can creep in.
    """
    cents = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"(sign({cents}) * ((abs({cents}) * 2 + {d}) // (2 * {d})))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"
