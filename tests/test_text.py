"""How text files are divided among tasks."""

import os

from rentwise.sources.text import read_csv_header, write_single_csv


def test_files_without_line_breaks_are_read_by_several_tasks(spark, scratch):
    path = os.path.join(scratch, "lines")
    rows = spark.range(60_000).selectExpr("id", "concat('film number ', id) AS title")
    write_single_csv(rows, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(200_000))
    try:
        whole, split = read_csv_header(spark, path), read_csv_header(spark, path, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 5
        assert split.distinct().count() == whole.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
