import pytest
from compare import assert_same_rows

from rentwise.plans import customers, revenue, stock, views

CASES = [
    (views.run_customer_directory, views.CUSTOMER_DIRECTORY_SQL),
    (views.run_staff_directory, views.STAFF_DIRECTORY_SQL),
    (views.run_film_catalog, views.FILM_CATALOG_SQL),
    (views.run_film_catalog_capitalized, views.FILM_CATALOG_CAPITALIZED_SQL),
    (views.run_actor_portfolio, views.ACTOR_PORTFOLIO_SQL),
    (stock.run_film_copies_in_stock, stock.FILM_COPIES_IN_STOCK_SQL),
    (stock.run_film_copies_out, stock.FILM_COPIES_OUT_SQL),
    (stock.run_inventory_in_stock, stock.INVENTORY_IN_STOCK_SQL),
    (stock.run_inventory_holder, stock.INVENTORY_HOLDER_SQL),
    (stock.run_customer_balance, stock.CUSTOMER_BALANCE_SQL),
    (stock.run_film_stock_counts, stock.FILM_STOCK_COUNTS_SQL),
    (stock.run_overdue_rentals, stock.OVERDUE_RENTALS_SQL),
    (stock.run_copy_monthly_rentals, stock.COPY_MONTHLY_RENTALS_SQL),
    (stock.run_idle_copies, stock.IDLE_COPIES_SQL),
    (customers.run_customer_churn, customers.CUSTOMER_CHURN_SQL),
    (revenue.run_staff_daily_revenue, revenue.STAFF_DAILY_REVENUE_SQL),
    (revenue.run_film_attribute_revenue, revenue.FILM_ATTRIBUTE_REVENUE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES)
def test_views_and_routines_match_sql(spark, small_dir, duck_small, run, sql):
    assert_same_rows(run(spark, small_dir), duck_small, sql)


@pytest.mark.parametrize("run,sql", CASES)
def test_views_and_routines_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same_rows(run(spark, odd_dir), duck_odd, sql)


def test_stock_partitions_inventory(spark, small_dir):
    from rentwise.sources.tables import TableSource

    s = TableSource(spark, small_dir)
    a = stock.copies_in_stock(s.inventory, s.rental)
    b = stock.copies_out(s.inventory, s.rental)
    assert a.count() + b.count() == s.inventory.count()
    assert a.join(b, "inventory_id").count() == 0


def test_capitalize_keeps_leading_space(spark):
    from pyspark.sql import functions as F

    from rentwise.functions import capitalize_first

    rows = spark.createDataFrame([(" mARY",), ("éLODIE",), ("",), (None,)], "s string")
    got = [r[0] for r in rows.select(capitalize_first(F.col("s"))).collect()]
    assert got == [" mary", "Élodie", "", None]
