import math

import pytest
from compare import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from rentwise.operators.global_order import with_global_position
from rentwise.plans import customers as cu


@pytest.mark.parametrize(
    "run,sql,ordered",
    [
        (cu.run_customer_lifetime_value, cu.CUSTOMER_LIFETIME_VALUE_SQL, True),
        (cu.run_top_clv_customers, cu.TOP_CLV_CUSTOMERS_SQL, True),
        (cu.run_customer_pareto_curve, cu.CUSTOMER_PARETO_CURVE_SQL, True),
        (cu.run_top_percent_customers, cu.TOP_PERCENT_CUSTOMERS_SQL, False),
        (cu.run_top_percent_revenue_share, cu.TOP_PERCENT_REVENUE_SHARE_SQL, False),
        (cu.run_customers_for_revenue_share, cu.CUSTOMERS_FOR_REVENUE_SHARE_SQL, False),
        (cu.run_payments_by_customer, cu.PAYMENTS_BY_CUSTOMER_SQL, True),
        (cu.run_payments_by_month, cu.PAYMENTS_BY_MONTH_SQL, True),
        (cu.run_partition_key_skew, cu.PARTITION_KEY_SKEW_SQL, True),
        (cu.run_table_row_counts, cu.TABLE_ROW_COUNTS_SQL, False),
        (cu.run_country_revenue, cu.COUNTRY_REVENUE_SQL, True),
        (cu.run_customer_payment_summary, cu.CUSTOMER_PAYMENT_SUMMARY_SQL, True),
        (cu.run_monthly_rewards_report, cu.MONTHLY_REWARDS_REPORT_SQL, False),
        (cu.run_monthly_rewardee_count, cu.MONTHLY_REWARDEE_COUNT_SQL, False),
    ],
)
def test_customer_reports_match_sql(spark, small_dir, duck_small, run, sql, ordered):
    assert_same_rows(run(spark, small_dir), duck_small, sql, ordered=ordered)


@pytest.mark.parametrize(
    "run,sql",
    [
        (cu.run_customer_lifetime_value, cu.CUSTOMER_LIFETIME_VALUE_SQL),
        (cu.run_customer_pareto_curve, cu.CUSTOMER_PARETO_CURVE_SQL),
        (cu.run_monthly_rewards_report, cu.MONTHLY_REWARDS_REPORT_SQL),
        (cu.run_partition_key_skew, cu.PARTITION_KEY_SKEW_SQL),
    ],
)
def test_customer_reports_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same_rows(run(spark, odd_dir), duck_odd, sql)


def test_clv_statistics_bounds(spark, small_dir):
    row = cu.run_clv_statistics(spark, small_dir).first()
    clv = sorted(r["clv"] for r in cu.run_customer_lifetime_value(spark, small_dir).select("clv").collect())
    n = len(clv)
    assert row["min_clv"] == clv[0] and row["max_clv"] == clv[-1]
    for q, v in ((0.25, row["p25_clv"]), (0.5, row["median_clv"]), (0.75, row["p75_clv"])):
        target = math.ceil(q * n)
        positions = [i + 1 for i, x in enumerate(clv) if x == v]
        assert positions and min(abs(p - target) for p in positions) <= n / 10000 + 1
    assert row["min_clv"] <= row["p25_clv"] <= row["median_clv"] <= row["p75_clv"] <= row["max_clv"]
    mean = sum(float(x) for x in clv) / n
    assert abs(row["avg_clv"] - mean) < 1e-6


def test_pareto_curve_ends_at_hundred(spark, small_dir):
    last = cu.run_customer_pareto_curve(spark, small_dir).orderBy(F.col("row_num").desc()).first()
    assert last["pct_customer"] == 100.0 and abs(last["pct_revenue"] - 100.0) < 1e-9


def test_global_position_with_ties_matches_brute_force(spark):
    # made-up values with many ties and a null to exercise range boundaries
    rows = [(i, (i * 7) % 5 if i % 11 else None) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, v long")
    out = with_global_position(df, [F.col("v").desc_nulls_last(), F.col("id")], value="v", partitions=7)
    got = sorted((r["id"], r["row_num"], r["running_total"]) for r in out.collect())
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    run, want = 0, []
    for pos, (i, v) in enumerate(ordered, start=1):
        run += v or 0
        want.append((i, pos, run))
    assert got == sorted(want)


def test_rewards_rejects_zero_minimum(spark, small_dir):
    from rentwise.sources.tables import TableSource

    src = TableSource(spark, small_dir)
    with pytest.raises(ValueError):
        cu.rewards_report(src.payment, src.renter, min_count=0)
    with pytest.raises(ValueError):
        cu.rewards_report(src.payment, src.renter, min_amount="0")


def test_any_payment_rows(spark, small_dir, duck_small):
    rows = cu.run_any_payment_rows(spark, small_dir).collect()
    assert len(rows) == 20
    stored = set(duck_rows(duck_small, "SELECT * FROM payment"))
    from compare import spark_rows

    assert set(spark_rows(cu.run_any_payment_rows(spark, small_dir))) <= stored
