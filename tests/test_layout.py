import os

import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from rentwise.plans import layout
from rentwise.session import work_path

CASES = [
    (layout.run_payments_month_layout, layout.PAYMENTS_MONTH_LAYOUT_SQL),
    (layout.run_rentals_store_layout, layout.RENTALS_STORE_LAYOUT_SQL),
    (layout.run_payments_customer_buckets, layout.PAYMENTS_CUSTOMER_BUCKETS_SQL),
    (layout.run_archive_old_payment_months, layout.ARCHIVE_OLD_PAYMENT_MONTHS_SQL),
    (layout.run_flattened_payment_fact, layout.FLATTENED_PAYMENT_FACT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES)
def test_layouts_match_sql(spark, small_dir, duck_small, run, sql):
    assert_same_rows(run(spark, small_dir), duck_small, sql)


@pytest.mark.parametrize("run,sql", CASES)
def test_layouts_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same_rows(run(spark, odd_dir), duck_odd, sql)


def test_month_range_read_prunes_folders(spark, small_dir, scratch):
    from rentwise.operators.versions import current_payments
    from rentwise.sources.tables import TableSource

    path = os.path.join(scratch, "months")
    layout.write_month_layout(current_payments(TableSource(spark, small_dir).payment), path, "payment_date", "payment_month")
    df = layout.read_month_range(spark, path, "payment_date", "payment_month", *layout.LAYOUT_RANGE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(payment_month" in plan
    assert df.count() > 0


def test_buckets_need_no_shuffle_for_customer_grouping(spark, small_dir):
    df = layout.run_payments_customer_buckets(spark, small_dir)
    plan = df.groupBy("customer_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_archive_repeat_changes_nothing(spark, small_dir):
    from rentwise.operators.versions import current_payments
    from rentwise.sources.tables import TableSource

    live = layout.new_table_name(spark, "t_live")
    archive = layout.new_table_name(spark, "t_archive")
    layout.save_month_table(current_payments(TableSource(spark, small_dir).payment), live, "payment_date", "payment_month")
    moved = layout.archive_months(spark, live, archive, "payment_month", layout.ARCHIVE_CUTOFF)
    assert moved and all(m < "2023-01" for m in moved)
    before = sorted(spark_rows(spark.table(archive))), sorted(spark_rows(spark.table(live)))
    assert layout.archive_months(spark, live, archive, "payment_month", layout.ARCHIVE_CUTOFF) == []
    after = sorted(spark_rows(spark.table(archive))), sorted(spark_rows(spark.table(live)))
    assert before == after


def test_refresh_replaces_only_present_months(spark, small_dir, scratch):
    from rentwise.sources.tables import TableSource

    rows = layout.flattened_payment_rows(TableSource(spark, small_dir))
    path = os.path.join(scratch, "fact")
    layout.refresh_months(rows, path)
    month = sorted(r[0] for r in rows.select("year_month").distinct().collect())[0]
    layout.refresh_months(rows.where(F.col("year_month") == month).withColumn("amount", F.col("amount") * 0), path)
    stored = spark.read.parquet(path)
    assert stored.where((F.col("year_month") == month) & (F.col("amount") != 0)).count() == 0
    others = stored.where(F.col("year_month") != month)
    assert sorted(spark_rows(others.select(*rows.columns))) == sorted(spark_rows(rows.where(F.col("year_month") != month)))


def test_rebalanced_payments_are_spread_evenly(spark, small_dir):
    found = {row.layout: row for row in layout.run_payment_partition_balance(spark, small_dir).collect()}
    stored, even = found["stored"], found["rebalanced"]
    assert stored.rows == even.rows > 0 and even.partitions == 2
    assert even.largest - even.smallest <= stored.partitions


@pytest.mark.parametrize("rows,files", [(30_000, 12), (0, 3), (2, 5)])
def test_balanced_files_hold_every_row_once(spark, rows, files):
    # one made-up customer has almost all rows
    frame = spark.range(rows, numPartitions=3).selectExpr("id DIV 2 AS payment_id", "IF(id % 50 = 0, id, 18) AS customer_id")
    target = work_path(spark, "balanced")
    counts = {row.file_no: row.row_count for row in layout.write_balanced(frame, files, target).collect()}
    assert sorted(counts) == list(range(files)) and sum(counts.values()) == rows
    assert max(counts.values()) - min(counts.values()) <= 3
    stored = spark.read.schema(frame.schema).parquet(target)
    assert stored.exceptAll(frame).count() == 0
