"""Cases that large or unusual data bring: exact ratios, empty tables, odd titles, lost saves, file counts."""

import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rentwise.functions import divide_half_up
from rentwise.plans import customers, ingest, layout
from rentwise.sources.tables import TableSource


def test_ratios_are_rounded_once(spark):
    cases = [("50.00", 10001, "0.00"), ("0.01", 2, "0.01"), ("-0.01", 2, "-0.01"), ("-50.00", 10001, "0.00"), ("10.00", 3, "3.33"), ("0.05", 10, "0.01"), ("1.00", 0, None), (None, 3, None)]
    rows = [(i, a and Decimal(a), b) for i, (a, b, _) in enumerate(cases)]
    frame = spark.createDataFrame(rows, "i int, a decimal(18,2), b long").orderBy("i")
    found = [r.x for r in frame.select(divide_half_up(F.col("a"), F.col("b")).alias("x")).collect()]
    assert found == [c and Decimal(c) for _, _, c in cases]


def test_an_empty_table_has_a_row_count(spark, scratch):
    spark.createDataFrame([], "a int").write.parquet(os.path.join(scratch, "film.parquet"))
    assert [tuple(r) for r in customers.table_row_counts(TableSource(spark, scratch), ("film",)).collect()] == [("film", 0)]


def test_a_title_named_null_stays(spark, scratch):
    frame = spark.createDataFrame([("null", 1), (None, None), ("", 2)], "title string, length int")
    found = ingest.import_with_null_tokens(frame, os.path.join(scratch, "text"), "no text", "no number")
    assert sorted(tuple(r) for r in found.collect()) == [("", "2"), ("no text", "no number"), ("null", "1")]


def test_a_stopped_save_leaves_the_last_mark(spark, scratch):
    path = os.path.join(scratch, "_mark")
    assert ingest.load_mark(spark, path, 5) == 5
    for mark in (7, 9, 8):
        ingest.save_mark(spark, path, mark, LongType())
    os.makedirs(os.path.join(path, "_temporary", "0"))  # what a stopped write leaves behind
    assert ingest.load_mark(spark, path) == 8


def test_layouts_write_few_files(spark, scratch):
    rows = spark.range(4000).repartition(16).selectExpr("id", "id % 20 AS store_id")
    layout.write_store_layout(rows, scratch + "/stores")
    assert 20 <= len(glob.glob(scratch + "/stores/*/*.parquet")) <= 40
