"""Stream jobs on made-up landing files: late older versions, repeats, corrections, restarts."""

import datetime as dt
import os
from decimal import Decimal

from rentwise.streaming import files, totals, upsert, versions

SCHEMA = "payment_id long, customer_id long, amount decimal(5,2), last_update timestamp"


def _t(h):
    return dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)


def _land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_upsert_keeps_newest_and_survives_restart(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    # made-up payments: id 1 corrected at 02:00, its older 01:00 version lands later
    _land(spark, landing, [(1, 7, Decimal("2.00"), _t(2)), (2, 8, Decimal("1.00"), _t(1))])
    upsert.stream_upsert(spark, landing, schema, target, ckpt, "payment_id")
    upsert.compact(spark, target, "payment_id")
    _land(spark, landing, [(1, 7, Decimal("9.99"), _t(1)), (2, 8, Decimal("1.00"), _t(1)), (3, 7, Decimal("0.00"), _t(3))])
    upsert.stream_upsert(spark, landing, schema, target, ckpt, "payment_id")
    got = sorted((r["payment_id"], r["amount"]) for r in upsert.current_table(spark, target, "payment_id").collect())
    assert got == [(1, Decimal("2.00")), (2, Decimal("1.00")), (3, Decimal("0.00"))]


def test_compaction_can_be_repeated(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    # made-up payments: the second wave corrects id 1 and adds id 3
    waves = [
        [(1, 7, Decimal("2.00"), _t(1)), (2, 8, Decimal("1.00"), _t(1))],
        [(1, 7, Decimal("5.00"), _t(2)), (3, 7, Decimal("0.00"), _t(3))],
    ]
    for wave in waves:
        _land(spark, landing, wave)
        upsert.stream_upsert(spark, landing, schema, target, ckpt, "payment_id")
        upsert.compact(spark, target, "payment_id")
    upsert.compact(spark, target, "payment_id")  # nothing new to fold
    got = sorted((r["payment_id"], r["amount"]) for r in upsert.current_table(spark, target, "payment_id").collect())
    assert got == [(1, Decimal("5.00")), (2, Decimal("1.00")), (3, Decimal("0.00"))]


def test_a_late_correction_opens_its_own_folder_only(spark, scratch):
    def files_read(rows):
        rows.collect()
        return rows._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numFiles").value()

    # made-up payments, spread over ten folders by key
    first = spark.createDataFrame([(i << 16, 7, Decimal("2.00"), _t(1)) for i in range(10)], SCHEMA)
    versions.capture_changes(first, 0, scratch, "payment_id", "last_update").unpersist()
    late = spark.createDataFrame([(3 << 16, 7, Decimal("5.00"), _t(2))], SCHEMA)
    assert files_read(versions.versions_like(spark, scratch, first, "payment_id", 1)) == 10
    assert files_read(versions.versions_like(spark, scratch, late, "payment_id", 1)) == 1
    changes = versions.capture_changes(late, 1, scratch, "payment_id", "last_update")
    assert sorted((r["amount"], r["_sign"]) for r in changes.collect()) == [(Decimal("2.00"), -1), (Decimal("5.00"), 1)]
    by_name = late.selectExpr("CAST(payment_id AS STRING) AS payment_id", "customer_id", "amount", "last_update")
    assert versions.capture_changes(by_name, 0, os.path.join(scratch, "names"), "payment_id", "last_update").count() == 1


def test_customer_totals_follow_corrections(spark, scratch):
    landing, state, ckpt = (os.path.join(scratch, x) for x in ("landing", "state", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, [(1, 7, Decimal("2.00"), _t(1)), (2, 7, Decimal("3.00"), _t(1))])
    totals.stream_customer_totals(spark, landing, schema, ckpt, state)
    totals.compact_state(spark, state, ["customer_id"])
    # a correction moves payment 2 to customer 8; a repeat of payment 1 changes nothing
    _land(spark, landing, [(2, 8, Decimal("4.50"), _t(2)), (1, 7, Decimal("2.00"), _t(1))])
    totals.stream_customer_totals(spark, landing, schema, ckpt, state)
    got = sorted(tuple(r) for r in totals.customer_totals(spark, state).collect())
    assert got == [(7, 1, Decimal("2.00")), (8, 1, Decimal("4.50"))]


def test_append_loads_each_file_once(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "target", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, [(1, 7, Decimal("2.00"), _t(1)), (1, 7, Decimal("2.00"), _t(1))])
    files.stream_append(spark, landing, schema, target, ckpt)
    files.stream_append(spark, landing, schema, target, ckpt)
    _land(spark, landing, [(2, 8, Decimal("1.00"), _t(1))])
    files.stream_append(spark, landing, schema, target, ckpt)
    assert sorted(r["payment_id"] for r in files.appended_rows(spark, target).collect()) == [1, 1, 2]
