"""Whole-table profiles: word counts of film descriptions, payment id buckets and the
generated-rows aggregation benchmark.

Hot keys (a very common word, a crowded bucket) are absorbed by partial aggregation: every
task combines its own rows before the shuffle, so a key's total arrives as one partial row per
task rather than one row per occurrence.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from rentwise.sources.tables import TableSource

log = logging.getLogger(__name__)


def word_count(texts: DataFrame, column: str = "description") -> DataFrame:
    """Occurrences of every token, splitting at each single space; most frequent first.

    Tokens keep case and punctuation; two spaces in a row give an empty token, which counts.
    """
    words = texts.where(F.col(column).isNotNull()).select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
    return words.groupBy("word").count().orderBy(F.col("count").desc(), F.col("word"))


def run_word_count(spark: SparkSession, base: str) -> DataFrame:
    return word_count(TableSource(spark, base).film)


WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(description, ' ')) AS word FROM film WHERE description IS NOT NULL)
GROUP BY word ORDER BY count DESC, word
"""


def id_bucket_profile(payment: DataFrame, buckets: int = 100) -> DataFrame:
    """Rows and mean amount per non-negative ``payment_id mod buckets``, every stored row counted."""
    return (
        payment.groupBy(F.pmod(F.col("payment_id"), F.lit(buckets)).cast(IntegerType()).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("_s"))
        .select(
            "bucket",
            "payment_count",
            (F.col("_s").cast(DoubleType()) / F.col("payment_count").cast(DoubleType())).alias("avg_amount"),
        )
        .orderBy("bucket")
    )


def run_id_bucket_profile(spark: SparkSession, base: str) -> DataFrame:
    return id_bucket_profile(TableSource(spark, base).payment)


ID_BUCKET_PROFILE_SQL = """
SELECT CAST(((payment_id % 100) + 100) % 100 AS INTEGER) AS bucket, COUNT(*) AS payment_count,
       CAST(SUM(amount) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_amount
FROM payment GROUP BY 1 ORDER BY 1
"""

# ---------------------------------------------------------------- generated rows

ROWS_PER_PARTITION = 1_000_000


def seeded_uniform(ids, seed: int) -> F.Column:
    """A uniform value in [0, 1) from a 64-bit hash of (seed, id): the same for the same seed
    and id whatever the partitioning, unlike ``rand``, whose stream depends on the partition."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), ids), 11)
    return bits.cast(DoubleType()) * F.lit(1.0 / (1 << 53))


def generated_rows(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Ids 0..n-1 with a seeded uniform ``value``, generated on the executors."""
    parts = partitions or max(1, -(-n // ROWS_PER_PARTITION))
    return spark.range(0, n, 1, parts).select("id", seeded_uniform(F.col("id"), seed).alias("value"))


def random_group_profile(rows: DataFrame, groups: int = 100) -> DataFrame:
    """Count and mean value per ``id mod groups``."""
    return (
        rows.groupBy((F.col("id") % groups).alias("group_id"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.avg("value").alias("mean_value"))
        .orderBy("group_id")
    )


def random_group_benchmark(spark: SparkSession, n: int, seed: int = 42, groups: int = 100) -> DataFrame:
    rows = generated_rows(spark, n, seed)
    log.info("random group benchmark: %d rows in %d partitions", n, rows.rdd.getNumPartitions())
    return random_group_profile(rows, groups)


def run_random_group_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """One generated id per stored payment row (repeats included)."""
    n = TableSource(spark, base).payment.count()
    return random_group_benchmark(spark, n)
