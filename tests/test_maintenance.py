import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from rentwise.plans import maintenance as mt

CASES = [
    (mt.run_audit_primary_keys, mt.AUDIT_PRIMARY_KEYS_SQL),
    (mt.run_audit_orphan_references, mt.AUDIT_ORPHAN_REFERENCES_SQL),
    (mt.run_audit_column_domains, mt.AUDIT_COLUMN_DOMAINS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES)
def test_maintenance_matches_sql(spark, small_dir, duck_small, run, sql):
    assert_same_rows(run(spark, small_dir), duck_small, sql)


@pytest.mark.parametrize("run,sql", CASES)
def test_maintenance_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same_rows(run(spark, odd_dir), duck_odd, sql)


def test_sync_updates_counts_null_changes(spark):
    derived = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "film_id long, title string, description string")
    updates = spark.createDataFrame(
        [(1, 1, "a", "now set"), (2, 2, "b", None), (3, 3, "c", "y")],
        "old_film_id long, film_id long, title string, description string",
    )
    got = sorted(tuple(r) for r in mt.sync_updates(derived, updates, "film_id").collect())
    assert got == [(1, "a", "now set"), (2, "b", None), (3, "c", "y")]


def test_sync_updates_moves_key(spark):
    derived = spark.createDataFrame([(1, "a", None)], "film_id long, title string, description string")
    updates = spark.createDataFrame([(1, 9, "a", None)], "old_film_id long, film_id long, title string, description string")
    assert [tuple(r) for r in mt.sync_updates(derived, updates, "film_id").collect()] == [(9, "a", None)]


def test_set_rule_treats_empty_as_empty_set(spark):
    df = spark.createDataFrame([("",), ("Trailers",), ("Trailers,Bloopers",), ("trailers",), (None,)], "special_features string")
    got = [r[0] for r in df.select(mt._violation("special_features", "set", mt.SPECIAL_FEATURES)).collect()]
    assert got == [False, False, True, True, False]


def test_restrict_and_set_null(spark):
    # made-up parents and children: renter 2 is named by a payment, 3 is not; rental 10 is deleted
    renter = spark.createDataFrame([(1, True), (2, False), (3, False)], "customer_id long, active boolean")
    payment = spark.createDataFrame(
        [(100, 2, 10), (101, 1, 11), (102, 1, None), (100, 2, 10)], "payment_id long, customer_id long, rental_id long"
    )
    requested = renter.where("NOT active").select("customer_id")
    refused, allowed = mt.restrict_deletions(requested, "customer_id", payment, "customer_id")
    assert [r[0] for r in refused.collect()] == [2] and [r[0] for r in allowed.collect()] == [3]
    assert sorted(r[0] for r in mt.delete_rows(renter, allowed, "customer_id").collect()) == [1, 2]
    gone = spark.createDataFrame([(10,), (10,)], "rental_id long")
    out = sorted(tuple(r) for r in mt.set_null_on_delete(payment, "rental_id", gone).collect())
    assert out == [(100, 2, None), (100, 2, None), (101, 1, 11), (102, 1, None)]


def test_insert_batch_continues_ids(spark):
    import datetime as dt

    table = spark.createDataFrame([(5, "a"), (9, "b")], "id long, v string")
    batch = spark.createDataFrame([(30, "y"), (20, "x")], "src long, v string")
    rows = mt.insert_batch(table.withColumn("last_update", F.current_timestamp()), batch, "id", [F.col("src")], dt.datetime(2025, 1, 1))
    got = sorted((r["id"], r["v"]) for r in rows.collect())
    assert got == [(10, "x"), (11, "y")]
