"""Retention, billing gaps and age-adjusted odds against SQL and on small made-up tables."""

import datetime as dt

import pytest
from compare import assert_same_rows

from rentwise.plans import billing, cohort, restatement, retention, revenue
from rentwise.sources.tables import TableSource


@pytest.mark.parametrize(
    "run,sql",
    [
        (retention.run_customer_retention_cohorts, retention.CUSTOMER_RETENTION_COHORTS_SQL),
        (billing.run_rental_billing_gaps, billing.RENTAL_BILLING_GAPS_SQL),
        (cohort.run_age_adjusted_risk, cohort.AGE_ADJUSTED_RISK_SQL),
        (restatement.run_revenue_restatement, restatement.REVENUE_RESTATEMENT_SQL),
        (revenue.run_category_sales_summary, revenue.CATEGORY_SALES_SUMMARY_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reports_match_sql(spark, request, run, sql, folder):
    base, con = request.getfixturevalue(f"{folder}_dir"), request.getfixturevalue(f"duck_{folder}")
    assert_same_rows(run(spark, base), con, sql)


def test_months_without_payments_have_rows(spark):
    # made-up payments of three customers; nobody pays in February or March
    rows = [(1, 7, "2024-01-31"), (2, 7, "2024-04-01"), (3, 8, "2024-01-01"), (4, 9, "2024-04-30"), (4, 9, "2024-04-30")]
    stamped = [(i, c, dt.datetime.fromisoformat(day), dt.datetime(2024, 5, 1)) for i, c, day in rows]
    frame = spark.createDataFrame(stamped, "payment_id long, customer_id long, payment_date timestamp_ntz, last_update timestamp")
    found = sorted(map(tuple, retention.retention_cohorts(frame).collect()))
    assert found == [("2024-01", 0, 2, 2, 1.0), ("2024-01", 1, 2, 0, 0.0), ("2024-01", 2, 2, 0, 0.0), ("2024-01", 3, 2, 1, 0.5), ("2024-04", 0, 1, 1, 1.0)]


def test_age_explains_a_factor_that_comes_with_it(spark):
    # made-up patients: the old are ill more often and have diabetes more often, but within an age it changes nothing
    groups = [(30, 1, 1, 2), (30, 1, 0, 8), (30, 0, 1, 20), (30, 0, 0, 80), (70, 1, 1, 40), (70, 1, 0, 10), (70, 0, 1, 4), (70, 0, 0, 1), (99, 1, 1, 50)]
    rows = [(age, has, 120, 2, None, ill) for age, has, ill, count in groups for _ in range(count)]
    frame = spark.createDataFrame(rows, "age int, diabetes int, systolic int, sex int, exercise_induced_angina int, heart_disease int")
    found = {row.factor: row for row in cohort.adjusted_odds(frame).collect()}
    assert found["diabetes"].patients == 165 and found["diabetes"].crude_odds_ratio > 5
    assert found["diabetes"].adjusted_odds_ratio == pytest.approx(1)
    assert tuple(found["sex"])[1:] == (0, None, None) and tuple(found["hypertension"])[1:] == (165, None, None)


def test_category_summary_counts_films_missing_from_the_catalogue(spark, small_dir):
    src = TableSource(spark, small_dir)
    src.film = src.film.where("false")
    assert revenue.category_sales_summary(src).count() > 0
