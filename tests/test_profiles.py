import math

import pytest
from compare import assert_same_rows

from rentwise.plans import profiles


@pytest.mark.parametrize(
    "run,sql",
    [
        (profiles.run_word_count, profiles.WORD_COUNT_SQL),
        (profiles.run_id_bucket_profile, profiles.ID_BUCKET_PROFILE_SQL),
    ],
)
def test_profiles_match_sql(spark, small_dir, odd_dir, duck_small, duck_odd, run, sql):
    assert_same_rows(run(spark, small_dir), duck_small, sql)
    assert_same_rows(run(spark, odd_dir), duck_odd, sql)


def test_word_count_keeps_empty_tokens(spark):
    # made-up descriptions with double, leading and trailing spaces
    df = spark.createDataFrame([("a  b",), (" a",), ("b ",), (None,), ("",)], "description string")
    got = {r["word"]: r["count"] for r in profiles.word_count(df).collect()}
    assert got == {"a": 2, "b": 2, "": 4}


def test_random_groups_exact_counts_and_bounded_means(spark):
    n = 12_345
    out = {r["group_id"]: r for r in profiles.random_group_benchmark(spark, n, seed=7).collect()}
    assert len(out) == 100
    for g, r in out.items():
        assert r["row_count"] == n // 100 + (1 if g < n % 100 else 0)
        assert abs(r["mean_value"] - 0.5) <= 6 / math.sqrt(12 * r["row_count"])


def test_random_values_do_not_depend_on_partitioning(spark):
    a = profiles.generated_rows(spark, 5000, seed=3, partitions=1).orderBy("id").collect()
    b = profiles.generated_rows(spark, 5000, seed=3, partitions=9).orderBy("id").collect()
    assert a == b
    assert all(0.0 <= r["value"] < 1.0 for r in a)


def test_random_group_job_counts_payment_rows(spark, small_dir, duck_small):
    n = duck_small.sql("SELECT COUNT(*) FROM payment").fetchall()[0][0]
    rows = profiles.run_random_group_benchmark(spark, small_dir).collect()
    assert sum(r["row_count"] for r in rows) == n
