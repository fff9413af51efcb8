from compare import spark_rows
from pyspark.sql import functions as F

from rentwise.operators.skew import frequent_keys, salted_lookup_join
from rentwise.operators.versions import latest_versions


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # made-up facts: key 18 holds a third of the rows, key 99 has no dimension row
    facts = spark.createDataFrame(
        [(i, 18 if i % 3 == 0 else (99 if i % 50 == 1 else i % 40), float(i)) for i in range(3000)],
        "id long, customer_id long, amount double",
    )
    dim = spark.createDataFrame([(c, f"country-{c % 7}") for c in range(0, 41)], "customer_id long, country string")
    assert 18 in frequent_keys(facts, "customer_id", 0.1)
    for how in ("inner", "left"):
        salted = salted_lookup_join(facts, dim, "customer_id", ["id"], how=how, salts=8, min_share=0.1)
        plain = facts.join(dim, "customer_id", how)
        assert sorted(spark_rows(salted)) == sorted(spark_rows(plain.select(*salted.columns)))


def test_hot_key_rows_spread_over_salts(spark):
    facts = spark.createDataFrame([(i, 7) for i in range(2000)], "id long, k long")
    dim = spark.createDataFrame([(7, "x")], "k long, v string")
    joined = salted_lookup_join(facts, dim, "k", ["id"], salts=8, min_share=0.5)
    assert joined.count() == 2000
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


def test_latest_versions_picks_newest_and_keeps_columns(spark):
    rows = [(1, "old", 1), (1, "new", 2), (1, "new", 2), (2, None, 5), (3, "x", 1)]
    df = spark.createDataFrame(rows, "id long, v string, last_update int")
    got = sorted(tuple(r) for r in latest_versions(df, "id").collect())
    assert got == [(1, "new", 2), (2, None, 5), (3, "x", 1)]
    assert latest_versions(df, "id").columns == ["id", "v", "last_update"]
    again = latest_versions(latest_versions(df, "id"), "id")
    assert sorted(spark_rows(again)) == sorted(spark_rows(latest_versions(df, "id")))
    assert latest_versions(df.where(F.lit(False)), "id").count() == 0


def test_sql_over_named_frames(spark):
    from rentwise.sources.sql import sql_over

    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    b = spark.createDataFrame([(1, 10.0), (1, 5.0), (3, 1.0)], "id long, amount double")
    # a comma join with its keys in WHERE becomes an inner equi-join
    out = sql_over(spark, "SELECT a.id, v, SUM(amount) AS s FROM {a} a, {b} b WHERE a.id = b.id GROUP BY a.id, v", a=a, b=b)
    assert [tuple(r) for r in out.collect()] == [(1, "x", 15.0)]


def test_cascade_key_updates(spark):
    from rentwise.plans.maintenance import cascade_key_updates

    child = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 10)], "id long, parent long")
    changes = spark.createDataFrame([(10, 100)], "old_key long, new_key long")
    got = sorted(tuple(r) for r in cascade_key_updates(child, "parent", changes).collect())
    assert got == [(1, 100), (2, 11), (3, None), (4, 100)]


def test_rebalance_and_partition_counts(spark):
    from rentwise.plans.layout import partition_counts, rebalance

    df = rebalance(spark.range(1000), 7)
    counts = [r["rows"] for r in partition_counts(df).collect()]
    assert len(counts) == 7 and sum(counts) == 1000 and max(counts) - min(counts) <= 7


def test_parse_date_with_unpadded_month(spark):
    import datetime as dt

    from rentwise.functions.dates import parse_date, previous_month_bounds

    df = spark.createDataFrame([("2024-7-01",), ("2024-12-31",)], "t string")
    assert [r[0] for r in df.select(parse_date("t")).collect()] == [dt.date(2024, 7, 1), dt.date(2024, 12, 31)]
    assert previous_month_bounds(dt.date(2025, 1, 15)) == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    assert previous_month_bounds(dt.date(2024, 3, 31)) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
