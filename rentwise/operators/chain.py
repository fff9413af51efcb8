"""The payment-to-category chain: payment, rental, inventory, film, film_category, category.

Join plan, chosen for large fact tables:

* the two fact tables are first reduced to their current versions (keyed hash aggregates);
* current payments meet current rentals on ``rental_id`` - both sides are shuffled on the
  same key, and the rental side is already partitioned that way by its own reduction;
* the catalogue side (inventory, film, film_category, category) is joined into a dimension
  keyed by ``inventory_id`` *before* it meets the facts, so the big fact stream takes part in
  one more join only.  ``category`` has a fixed, tiny size and is broadcast; every other
  dimension grows with the data and is left to adaptive execution, which turns a join into a
  broadcast only when the measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.operators.versions import current_payments, current_rentals


def named_categories(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """``film_id, category_id, category_name`` for each film's categories, whether or not the film is in the catalogue."""
    cats = category.select("category_id", F.col("name").alias("category_name"))
    return film_category.select("film_id", "category_id").join(F.broadcast(cats), "category_id")


def film_categories(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """``film_id, category_id, category_name`` for every film that exists and each of its categories."""
    return named_categories(film_category, category).join(film.select("film_id"), "film_id").select("film_id", "category_id", "category_name")


def copy_categories(
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    film_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Dimension keyed by copy: ``inventory_id, film_id, store_id, category_id, category_name``
    plus any ``film_columns`` (such as the title) carried from film."""
    copies = inventory.select("inventory_id", "film_id", "store_id")
    dim = copies.join(film_categories(film, film_category, category), "film_id")
    if film_columns:
        dim = dim.join(film.select("film_id", *film_columns), "film_id")
    return dim


def paid_rentals(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """Current payments joined to their current rental: payment columns plus ``inventory_id``.

    ``payments`` and ``rentals`` must already be current versions.  Payments with a null or
    unknown rental_id drop out.
    """
    rent = rentals.select("rental_id", "inventory_id")
    return payments.where(F.col("rental_id").isNotNull()).join(rent, "rental_id")


def payment_category_rows(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """One row per current payment and category of its film, through the whole chain.

    Columns: payment_id, customer_id, amount, payment_date, rental_id, inventory_id, film_id,
    store_id, category_id, category_name.  A payment missing any link gives no row; a film
    in two categories gives two rows.
    """
    pays = current_payments(payment).select("payment_id", "customer_id", "amount", "payment_date", "rental_id")
    facts = paid_rentals(pays, current_rentals(rental))
    dim = copy_categories(inventory, film, film_category, category)
    return facts.join(dim, "inventory_id").select(
        "payment_id",
        "customer_id",
        "amount",
        "payment_date",
        "rental_id",
        "inventory_id",
        "film_id",
        "store_id",
        "category_id",
        "category_name",
    )


def payment_category_rows_dimension_first(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """The same rows, written from the category end of the chain towards the payments."""
    cats = category.select("category_id", F.col("name").alias("category_name"))
    chain = (
        cats.join(film_category.select("film_id", "category_id"), "category_id")
        .join(film.select("film_id"), "film_id")
        .join(inventory.select("inventory_id", "film_id", "store_id"), "film_id")
        .join(current_rentals(rental).select("rental_id", "inventory_id"), "inventory_id")
        .join(
            current_payments(payment).select("payment_id", "customer_id", "amount", "payment_date", "rental_id"),
            "rental_id",
        )
    )
    return chain.select(
        "payment_id",
        "customer_id",
        "amount",
        "payment_date",
        "rental_id",
        "inventory_id",
        "film_id",
        "store_id",
        "category_id",
        "category_name",
    )


def payment_category_rows_broadcast(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    max_dimension_rows: int = 2_000_000,
) -> DataFrame:
    """The same rows with the four-table catalogue dimension broadcast when it is small enough.

    The dimension's size is counted first; beyond ``max_dimension_rows`` the plan falls back to
    the shuffled join of :func:`payment_category_rows`.
    """
    dim = copy_categories(inventory, film, film_category, category)
    if dim.count() > max_dimension_rows:
        return payment_category_rows(payment, rental, inventory, film, film_category, category)
    pays = current_payments(payment).select("payment_id", "customer_id", "amount", "payment_date", "rental_id")
    facts = paid_rentals(pays, current_rentals(rental))
    return facts.join(F.broadcast(dim), "inventory_id").select(
        "payment_id",
        "customer_id",
        "amount",
        "payment_date",
        "rental_id",
        "inventory_id",
        "film_id",
        "store_id",
        "category_id",
        "category_name",
    )
