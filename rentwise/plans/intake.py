"""Loading payment text files in which some lines are damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.dates import parse_date

LINE_FIELDS = ("payment_id", "customer_id", "rental_id", "amount", "payment_day")
DAY_FORMAT = "yyyy-M-dd"


def judged_lines(lines: DataFrame) -> DataFrame:
    """One row for each payment line in ``value``: typed fields, or ``rejected_for`` and the ``bad_line``.

    A line has five comma-separated fields.  The first fault found is the reason: ``fields`` (another number of
    them, or an id that is no number), ``amount`` or ``date``.  An empty rental id is null.
    """
    parts = F.split("value", ",", -1)
    # fields that aren't there are null, and so are those that don't parse
    raw = lines.select("value", F.size(parts).alias("n"), *(F.get(parts, F.lit(i)).alias(name) for i, name in enumerate(LINE_FIELDS)))
    typed = raw.select(
        "value", "n", (F.col("rental_id") == "").alias("no_rental"),
        *(F.col(name).try_cast("long").alias(name) for name in LINE_FIELDS[:3]),
        F.when(F.col("amount").rlike(r"^-?\d+\.\d{2}$"), F.col("amount").try_cast("decimal(5,2)")).alias("amount"),
        parse_date(F.col("payment_day"), DAY_FORMAT).alias("payment_day"),
    )
    numbered = F.col("payment_id").isNotNull() & F.col("customer_id").isNotNull() & (F.col("rental_id").isNotNull() | F.col("no_rental"))
    reason = (
        F.when((F.col("n") != len(LINE_FIELDS)) | ~numbered, "fields")
        .when(F.col("amount").isNull(), "amount")
        .when(F.col("payment_day").isNull(), "date")
    )
    judged = typed.withColumn("rejected_for", reason)
    good = F.col("rejected_for").isNull()
    return judged.select(*(F.when(good, F.col(name)).alias(name) for name in LINE_FIELDS), "rejected_for", F.when(~good, F.col("value")).alias("bad_line"))


def load_payment_lines(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load a payment text file into ``target``; returns all lines as judged.

    Good rows and the quarantine are written in one pass, to the folders ``rejected=false`` and
    ``rejected=true``.  Large files are read by many tasks.
    """
    judged = judged_lines(spark.read.text(path))
    judged.withColumn("rejected", F.col("rejected_for").isNotNull()).write.partitionBy("rejected").parquet(target)
    return spark.read.schema(judged.schema).parquet(target).drop("rejected")
