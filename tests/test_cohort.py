import math

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from rentwise.functions.stats import chi2_upper_tail
from rentwise.plans import cohort

CASES = [
    (cohort.run_cohort_cleaning, cohort.COHORT_CLEANING_SQL, False),
    (cohort.run_chest_pain_rank_by_age_band, cohort.CHEST_PAIN_RANK_BY_AGE_BAND_SQL, True),
    (cohort.run_most_common_chest_pain_by_age_band, cohort.MOST_COMMON_CHEST_PAIN_BY_AGE_BAND_SQL, False),
    (cohort.run_diabetes_outcome_rates, cohort.DIABETES_OUTCOME_RATES_SQL, True),
    (cohort.run_hypertension_outcome_rates, cohort.HYPERTENSION_OUTCOME_RATES_SQL, True),
    (cohort.run_contingency_counts, cohort.CONTINGENCY_COUNTS_SQL, True),
    (cohort.run_expected_frequencies, cohort.EXPECTED_FREQUENCIES_SQL, True),
]


@pytest.mark.parametrize("run,sql,ordered", CASES)
def test_cohort_matches_sql(spark, small_dir, duck_small, run, sql, ordered):
    assert_same_rows(run(spark, small_dir), duck_small, sql, ordered=ordered)


@pytest.mark.parametrize("run,sql,ordered", CASES)
def test_cohort_on_odd_rows(spark, odd_dir, duck_odd, run, sql, ordered):
    assert_same_rows(run(spark, odd_dir), duck_odd, sql, ordered=ordered)


def _two_by_two(spark, with_ill, with_well, without_ill, without_well):
    rows = (
        [(1, 1)] * with_ill + [(1, 0)] * with_well + [(0, 1)] * without_ill + [(0, 0)] * without_well
    )
    return spark.createDataFrame(rows, "factor int, heart_disease int")


def test_published_diabetes_result(spark):
    df = _two_by_two(spark, 87, 53, 410, 324)
    r = cohort.chi_square_test(df, F.col("factor"), F.col("heart_disease")).first()
    assert r["dof"] == 1
    assert abs(r["statistic"] - 1.6456097526) < 1e-9
    assert abs(r["p_value"] - 0.1995575221) < 1e-9
    assert r["reject_null"] is False


def test_published_hypertension_result(spark):
    df = _two_by_two(spark, 206, 210, 291, 167)
    r = cohort.chi_square_test(df, F.col("factor"), F.col("heart_disease")).first()
    assert abs(r["statistic"] - 16.8969412448) < 1e-9
    assert abs(r["p_value"] - 3.9465126771e-05) < 1e-14
    assert r["reject_null"] is True


def test_three_by_two_table_takes_no_correction(spark):
    rows = [(0, 1)] * 10 + [(0, 0)] * 20 + [(1, 1)] * 15 + [(1, 0)] * 15 + [(2, 1)] * 30 + [(2, 0)] * 5
    df = spark.createDataFrame(rows, "f int, y int")
    r = cohort.chi_square_test(df, F.col("f"), F.col("y")).first()
    obs = {(0, 1): 10, (0, 0): 20, (1, 1): 15, (1, 0): 15, (2, 1): 30, (2, 0): 5}
    n = sum(obs.values())
    rt = {a: sum(v for (x, _), v in obs.items() if x == a) for a in (0, 1, 2)}
    ct = {b: sum(v for (_, y), v in obs.items() if y == b) for b in (0, 1)}
    stat = sum((obs[(a, b)] - rt[a] * ct[b] / n) ** 2 / (rt[a] * ct[b] / n) for a in rt for b in ct)
    assert r["dof"] == 2 and abs(r["statistic"] - stat) < 1e-9
    assert abs(r["p_value"] - math.exp(-stat / 2)) < 1e-12


def test_chi2_tail_against_known_values():
    # upper-tail critical values: 3.841459 for 1 dof, 7.814728 for 3 dof, 11.0705 for 5 dof at 0.05
    assert abs(chi2_upper_tail(3.841459, 1) - 0.05) < 1e-6
    assert abs(chi2_upper_tail(7.814728, 3) - 0.05) < 1e-6
    assert abs(chi2_upper_tail(11.0705, 5) - 0.05) < 1e-5
    assert abs(chi2_upper_tail(1.0, 4) - 0.9097959895689501) < 1e-12


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(a,) for a in (28, 29, 37, 38, 77, 78)] + [(None,)], "age int")
    got = [r[0] for r in df.select(cohort.age_band(F.col("age"))).collect()]
    assert got == [None, "29-37", "29-37", "38-45", "70-77", None, None]


def test_hypertension_threshold(spark):
    df = spark.createDataFrame([(130,), (131,), (None,)], "s int")
    got = [r[0] for r in df.select(cohort.hypertension_label(F.col("s"))).collect()]
    assert got == ["No Hypertension", "Hypertension", "No Hypertension"]
