from compare import assert_same_rows

from rentwise.plans import revenue
from rentwise.sources.tables import TableSource
from tests_support import chain_variants_equal


def test_monthly_revenue_matches_sql(spark, small_dir, duck_small):
    df = revenue.run_monthly_revenue_by_category(spark, small_dir)
    assert df.columns == ["year_month", "category_name", "total_revenue"]
    assert_same_rows(df, duck_small, revenue.MONTHLY_REVENUE_BY_CATEGORY_SQL, ordered=True)


def test_pivot_matches_sql(spark, small_dir, duck_small):
    df = revenue.run_category_month_revenue_pivot(spark, small_dir)
    assert len(df.columns) == 49 and df.columns[1] == "revenue_2021_01" and df.columns[-1] == "revenue_2024_12"
    assert_same_rows(df, duck_small, revenue.CATEGORY_MONTH_REVENUE_PIVOT_SQL, ordered=True)


def test_chain_rows_match_sql(spark, small_dir, duck_small):
    df = revenue.run_payment_category_facts(spark, small_dir)
    assert_same_rows(df, duck_small, revenue.PAYMENT_CATEGORY_FACTS_SQL)


def test_chain_join_orders_agree(spark, small_dir):
    assert chain_variants_equal(TableSource(spark, small_dir))


def test_sales_by_film_category(spark, small_dir, duck_small):
    df = revenue.run_sales_by_film_category(spark, small_dir)
    assert_same_rows(df, duck_small, revenue.SALES_BY_FILM_CATEGORY_SQL, ordered=True)


def test_category_sales_summary(spark, small_dir, duck_small):
    df = revenue.run_category_sales_summary(spark, small_dir)
    assert_same_rows(df, duck_small, revenue.CATEGORY_SALES_SUMMARY_SQL, ordered=True)


def test_film_sales_summary(spark, small_dir, duck_small):
    df = revenue.run_film_sales_summary(spark, small_dir)
    assert_same_rows(df, duck_small, revenue.FILM_SALES_SUMMARY_SQL, ordered=True)


def test_payments_by_store(spark, small_dir, duck_small):
    df = revenue.run_payments_by_store(spark, small_dir)
    assert_same_rows(df, duck_small, revenue.PAYMENTS_BY_STORE_SQL, ordered=True)


def test_sales_by_store(spark, small_dir, duck_small):
    df = revenue.run_sales_by_store(spark, small_dir)
    assert_same_rows(df, duck_small, revenue.SALES_BY_STORE_SQL, ordered=True)


def test_film_dimension(spark, small_dir, duck_small):
    df = revenue.run_film_dimension(spark, small_dir)
    assert_same_rows(df, duck_small, revenue.FILM_DIMENSION_SQL)


def test_odd_tables_monthly_revenue(spark, odd_dir, duck_odd):
    df = revenue.run_monthly_revenue_by_category(spark, odd_dir)
    assert_same_rows(df, duck_odd, revenue.MONTHLY_REVENUE_BY_CATEGORY_SQL)


def test_join_order_variants_match_sql(spark, small_dir, duck_small):
    assert_same_rows(revenue.run_payment_category_facts_dimension_first(spark, small_dir), duck_small, revenue.PAYMENT_CATEGORY_FACTS_SQL)
    assert_same_rows(revenue.run_payment_category_facts_broadcast(spark, small_dir), duck_small, revenue.PAYMENT_CATEGORY_FACTS_SQL)


def test_store_monthly_revenue(spark, small_dir, odd_dir, duck_small, duck_odd):
    assert_same_rows(revenue.run_store_monthly_revenue(spark, small_dir), duck_small, revenue.STORE_MONTHLY_REVENUE_SQL, ordered=True)
    assert_same_rows(revenue.run_store_monthly_revenue(spark, odd_dir), duck_odd, revenue.STORE_MONTHLY_REVENUE_SQL)
