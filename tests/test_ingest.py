import os

import pytest
from compare import assert_same_rows, duck_rows, spark_rows
from pyspark.sql import functions as F

from rentwise.operators.ranges import range_bounds, read_in_ranges
from rentwise.operators.versions import latest_versions
from rentwise.plans import ingest
from rentwise.sources.tables import RENTAL_TABLES, TableSource

SQL_CASES = [
    (ingest.run_filtered_import, ingest.FILTERED_IMPORT_SQL),
    (ingest.run_null_token_import, ingest.NULL_TOKEN_IMPORT_SQL),
    (ingest.run_lastmodified_merge_import, ingest.LASTMODIFIED_MERGE_IMPORT_SQL),
    (ingest.run_payment_latest_versions, ingest.PAYMENT_LATEST_VERSIONS_SQL),
    (ingest.run_source_catalog_listing, ingest.SOURCE_CATALOG_LISTING_SQL),
    (ingest.run_table_full_import, ingest.PAYMENT_ROWS_SQL),
    (ingest.run_parallel_range_import, ingest.PAYMENT_ROWS_SQL),
    (ingest.run_incremental_append_import, ingest.PAYMENT_ROWS_SQL),
]


@pytest.mark.parametrize("run,sql", SQL_CASES)
def test_imports_match_sql(spark, small_dir, duck_small, run, sql):
    assert_same_rows(run(spark, small_dir), duck_small, sql)


@pytest.mark.parametrize("run,sql", SQL_CASES)
def test_imports_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same_rows(run(spark, odd_dir), duck_odd, sql)


def test_full_import_refuses_existing_target(spark, small_dir, scratch):
    target = os.path.join(scratch, "exists")
    os.makedirs(target)
    marker = os.path.join(target, "keep.txt")
    with open(marker, "w") as fh:
        fh.write("x")
    with pytest.raises(Exception):
        ingest.import_table(TableSource(spark, small_dir).payment, target)
    assert os.listdir(target) == ["keep.txt"]


def test_null_token_import_keeps_text_exactly(spark, scratch):
    # made-up rows: outer spaces, an embedded quote and comma, an empty string and nulls
    df = spark.createDataFrame(
        [(1, "  A, \"B\"  ", "", None), (2, None, "x", 5)], "film_id long, title string, special_features string, length smallint"
    )
    got = sorted(ingest.import_with_null_tokens(df, os.path.join(scratch, "t")).collect())
    assert [tuple(r) for r in got] == [
        ("1", '  A, "B"  ', "", "999999"),
        ("2", "Empty description", "x", "5"),
    ]


def test_range_bounds_cover_everything(spark):
    rows = [(i,) for i in range(-5, 40)] + [(None,), (1000,)]
    df = spark.createDataFrame(rows, "k long")
    for n, lo, hi in [(1, 0, 10), (3, 0, 30), (8, 10, 20), (5, 100, 50)]:
        got = sorted((r[0] is None, r[0] or 0) for r in read_in_ranges(df, "k", lo, hi, n).collect())
        assert got == sorted((r[0] is None, r[0] or 0) for r in rows)
    assert len(range_bounds(0, 100, 8)) == 8


def test_incremental_append_marks_and_replays(spark, small_dir, scratch):
    payment = TableSource(spark, small_dir).payment
    target = os.path.join(scratch, "landing")
    ids = sorted(r[0] for r in payment.select("payment_id").distinct().collect())
    first_mark = ids[len(ids) // 2]
    part = payment.where(F.col("payment_id") <= first_mark)
    r1 = ingest.incremental_append(part, target, "payment_id", None)
    assert r1.mark == first_mark
    r2 = ingest.incremental_append(payment, target, "payment_id", r1.mark)
    assert r2.appended.where(F.col("payment_id") <= first_mark).count() == 0
    assert ingest.load_mark(spark, os.path.join(target, "_mark")) == max(ids)
    r3 = ingest.incremental_append(payment, target, "payment_id", r2.mark)
    assert r3.appended.count() == 0 and r3.mark == r2.mark
    assert sorted(spark_rows(ingest.landed_rows(spark, target))) == sorted(spark_rows(payment))


def test_merge_replay_changes_nothing(spark, small_dir, scratch):
    rental = TableSource(spark, small_dir).rental
    target = os.path.join(scratch, "snap")
    ingest.initial_snapshot(rental, target, "rental_id", ingest.MERGE_MARK)
    once = ingest.merge_modified(rental, target, "rental_id", ingest.MERGE_UNTIL)
    twice = ingest.merge_modified(rental, target, "rental_id", ingest.MERGE_UNTIL)
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))
    one_step = latest_versions(rental.where(F.col("last_update") < F.lit("2025-01-01 00:00:00+00:00").cast("timestamp")), "rental_id")
    assert sorted(spark_rows(once)) == sorted(spark_rows(one_step))


def test_whole_schema_manifest(spark, small_dir, duck_small):
    manifest = {r["object_name"]: r for r in ingest.run_whole_schema_import(spark, small_dir).collect()}
    assert len(manifest) == 18
    for t in RENTAL_TABLES:
        assert manifest[t]["object_kind"] == "table"
        assert manifest[t]["row_count"] == duck_rows(duck_small, f"SELECT COUNT(*) FROM {t}")[0][0]
    assert sum(1 for r in manifest.values() if r["object_kind"] == "view") == 7


def test_sales_text_round_trip(spark, scratch):
    import datetime as dt

    from rentwise.sources.text import write_text

    # made-up sale lines: a title with a comma, quotes and outer spaces
    rows = [(dt.date(2024, 2, 29), ' Say "Hi", Bob ', "Drama", 1, 2.99), (dt.date(2021, 1, 1), "Plain", "Comedy", 3, 0.0)]
    df = spark.createDataFrame(rows, ingest.SALES_SCHEMA)
    path = os.path.join(scratch, "sales")
    write_text(df, path, header=True)
    assert sorted(tuple(r) for r in ingest.read_sales_text(spark, path).collect()) == sorted(rows)


def test_combine_extracts_keeps_repeats_and_text(spark, scratch):
    from rentwise.sources.text import write_text

    # made-up customer rows: quoted commas, an outer space in a city and a null email
    a = spark.createDataFrame(
        [("1", "Ann", "Oslo", "Norway", "2021-01-01", None), ("2", "Bo, Jr.", " Oslo", "Norway", "2022-05-01", "b@x")],
        "customer_id string, name string, city string, country string, create_date string, email string",
    )
    pa, pb = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    write_text(a, pa, header=True)
    write_text(a.where("customer_id = '1'"), pb, header=True)
    rep = ingest.combine_extracts(spark, [pa, pb], os.path.join(scratch, "c"), "Norway")
    assert sorted(tuple(r) for r in rep.by_city.collect()) == [(" Oslo", 1), ("Oslo", 2)]
    assert rep.of_country.count() == 3
    assert [r["customer_id"] for r in rep.newest_first.collect()] == ["2", "1", "1"]
    assert sorted(tuple(r) for r in rep.combined.collect())[0] == ("1", "Ann", "Oslo", "Norway", "2021-01-01", None)
