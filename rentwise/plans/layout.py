"""Storage layouts: month and store folders, customer buckets, archiving old months and the
flattened payment fact refreshed month by month.

Partitioned writes add no shuffle of their own: each task writes the folders its rows belong
to (Spark sorts rows by folder within the task), so a crowded month or store is spread over
every writing task instead of landing in one.  Tables that need a catalogue (buckets,
archiving) live in a work database located under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import month_key
from rentwise.functions.literals import wall_clock
from rentwise.operators.chain import copy_categories, paid_rentals
from rentwise.operators.skew import frequent_keys, salted_lookup_join
from rentwise.operators.versions import current_payments, current_rentals
from rentwise.plans.reference_sql import CURRENT_PAYMENTS_CTE, CURRENT_RENTALS_CTE
from rentwise.session import partitions_for_rows, work_path
from rentwise.sources.catalog import work_database
from rentwise.sources.tables import TableSource

def new_table_name(spark: SparkSession, prefix: str) -> str:
    return f"{work_database(spark)}.{prefix}_{uuid.uuid4().hex[:10]}"


# ---------------------------------------------------------------- partition balance


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions (a round-robin shuffle)."""
    return df.repartition(partitions)


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per partition of ``df``, as it is partitioned now: ``partition_id, rows``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def partition_balance(df: DataFrame, partitions: int) -> DataFrame:
    """How evenly rows are spread as ``df`` is read and after spreading them over ``partitions``.

    ``layout`` (``stored`` or ``rebalanced``), ``partitions`` that hold rows, ``rows``, and those of
    the ``smallest`` and ``largest`` partition.
    """

    def sizes(rows: DataFrame, name: str) -> DataFrame:
        return partition_counts(rows).withColumn("layout", F.lit(name))

    both = sizes(df, "stored").unionByName(sizes(rebalance(df, partitions), "rebalanced"))
    return both.groupBy("layout").agg(
        F.count("*").alias("partitions"), F.sum("rows").alias("rows"), F.min("rows").alias("smallest"), F.max("rows").alias("largest")
    )


def run_payment_partition_balance(spark: SparkSession, base: str) -> DataFrame:
    """Balance of the payment rows, stored and spread over partitions of 500,000 rows (two at least)."""
    payments = TableSource(spark, base).payment
    return partition_balance(payments, max(2, partitions_for_rows(payments.count())))


BALANCED_FILES = 12


def write_balanced(df: DataFrame, files: int, target: str) -> DataFrame:
    """Write all rows to ``files`` files of nearly equal size; returns ``file_no`` from 0 and ``row_count`` read back.

    Rows are dealt out one by one, whatever they hold, so no frequent value makes a file larger.  Spark sorts
    them before dealing, so a task that is tried again deals them alike and no row is lost or doubled.
    """
    spark = df.sparkSession
    rebalance(df, files).write.option("maxRecordsPerFile", 0).parquet(target)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    counts = spark.read.schema(df.schema).parquet(target).groupBy(number.alias("file_no")).agg(F.count("*").alias("row_count"))
    numbers = spark.range(files).select(F.col("id").cast("int").alias("file_no"))  # an empty file has no rows to count
    return numbers.join(counts, "file_no", "left").fillna(0, ["row_count"])


def run_payment_balanced_files(spark: SparkSession, base: str) -> DataFrame:
    return write_balanced(TableSource(spark, base).payment, BALANCED_FILES, work_path(spark, "payment-files"))


# ---------------------------------------------------------------- month folders


def _by_folder(df: DataFrame, column: str) -> DataFrame:
    """Gather the rows of a folder in few tasks, so that files follow the data and not tasks x folders.

    Adaptive execution still splits a folder that holds much more than the others.
    """
    return df.hint("rebalance", F.col(column))


def write_month_layout(df: DataFrame, path: str, ts: str, month_col: str) -> None:
    """Replace ``path`` with one folder per wall-clock ``yyyy-MM`` of ``ts``."""
    _by_folder(df.withColumn(month_col, month_key(ts)), month_col).write.mode("overwrite").partitionBy(month_col).parquet(path)


def read_month_range(
    spark: SparkSession, path: str, ts: str, month_col: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Rows with start <= ts < end.  The matching month labels are a filter on the folder
    column, so only folders inside the range are listed and opened."""
    last = end - dt.timedelta(microseconds=1)
    months = (F.col(month_col) >= start.strftime("%Y-%m")) & (F.col(month_col) <= last.strftime("%Y-%m"))
    rows = (F.col(ts) >= wall_clock(start)) & (F.col(ts) < wall_clock(end))
    return spark.read.parquet(path).where(months & rows).drop(month_col)


LAYOUT_RANGE = (dt.datetime(2024, 10, 1), dt.datetime(2025, 1, 1))


def run_payments_month_layout(spark: SparkSession, base: str) -> DataFrame:
    path = work_path(spark, "payments-by-month")
    write_month_layout(current_payments(TableSource(spark, base).payment), path, "payment_date", "payment_month")
    return read_month_range(spark, path, "payment_date", "payment_month", *LAYOUT_RANGE)


PAYMENTS_MONTH_LAYOUT_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT * FROM cur_pay WHERE payment_date >= TIMESTAMP '2024-10-01 00:00:00' AND payment_date < TIMESTAMP '2025-01-01 00:00:00'
"""

# ---------------------------------------------------------------- store folders


def rentals_with_store(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals with the store of their copy (null when the copy is missing)."""
    return current_rentals(rental).join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")


def write_store_layout(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one folder per store_id (null stores get their own folder)."""
    _by_folder(df, "store_id").write.mode("overwrite").partitionBy("store_id").parquet(path)


def folder_counts(spark: SparkSession, path: str, column: str, schema=None) -> DataFrame:
    """Rows per folder of a layout; only the folder column is read.

    Given the written ``schema``, the folder column keeps its type instead of the one guessed
    from folder names.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).groupBy(column).agg(F.count(F.lit(1)).alias("rental_count"))


def run_rentals_store_layout(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    path = work_path(spark, "rentals-by-store")
    rows = rentals_with_store(s.rental, s.inventory)
    write_store_layout(rows, path)
    return folder_counts(spark, path, "store_id", rows.schema).orderBy(F.col("store_id").asc_nulls_last())


RENTALS_STORE_LAYOUT_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT i.store_id, COUNT(*) AS rental_count FROM cur_rent r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

# ---------------------------------------------------------------- customer buckets

CUSTOMER_BUCKETS = 64


def save_bucketed(df: DataFrame, table: str, column: str, then: str, buckets: int = CUSTOMER_BUCKETS) -> DataFrame:
    """Save ``df`` as a named table hashed into ``buckets`` on ``column``, each bucket sorted by it.

    Later joins and groupings on ``column`` read the buckets as they are, with no shuffle.  Rows are
    first dealt out by ranges of bucket, ``column`` and ``then``: a bucket's few files follow one
    another in order, and a frequent key is still written by several tasks.
    """
    bucket = F.pmod(F.hash(column), F.lit(buckets))
    df.repartitionByRange(bucket, F.col(column), F.col(then)).write.mode("overwrite").bucketBy(buckets, column).sortBy(column).format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def run_payments_customer_buckets(spark: SparkSession, base: str) -> DataFrame:
    table = new_table_name(spark, "payments_by_customer")
    return save_bucketed(current_payments(TableSource(spark, base).payment), table, "customer_id", then="payment_id")


PAYMENTS_CUSTOMER_BUCKETS_SQL = f"WITH {CURRENT_PAYMENTS_CTE} SELECT * FROM cur_pay"

# ---------------------------------------------------------------- archiving old months

ARCHIVE_CUTOFF = dt.date(2023, 1, 1)


def save_month_table(df: DataFrame, table: str, ts: str, month_col: str) -> DataFrame:
    """Save ``df`` as a named table with one partition per ``yyyy-MM`` of ``ts``."""
    _by_folder(df.withColumn(month_col, month_key(ts)), month_col).write.mode("overwrite").partitionBy(month_col).format("parquet").saveAsTable(
        table
    )
    return df.sparkSession.table(table)


def _partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    prefix = f"{column}="
    return [r[0][len(prefix):] for r in spark.sql(f"SHOW PARTITIONS {table}").collect() if r[0].startswith(prefix)]


def archive_months(spark: SparkSession, live: str, archive: str, month_col: str, cutoff: dt.date, codec: str = "zstd") -> list[str]:
    """Move the partitions of months before ``cutoff`` from table ``live`` to table ``archive``.

    The old months are copied into the compressed archive first (replacing those months only),
    then dropped from the live table through the catalogue.  A crash in between leaves them in
    both places and a repeat completes the move; a repeat after success finds nothing to move.
    Returns the months moved.
    """
    label = cutoff.strftime("%Y-%m")
    old = sorted(m for m in _partition_values(spark, live, month_col) if m < label)
    if not old:
        return []
    rows = spark.table(live).where(F.col(month_col) < label)
    writer = _by_folder(rows, month_col).write.option("compression", codec)
    if spark.catalog.tableExists(archive):
        writer.option("partitionOverwriteMode", "dynamic").insertInto(archive, overwrite=True)
    else:
        writer.mode("overwrite").partitionBy(month_col).format("parquet").saveAsTable(archive)
    for month in old:
        spark.sql(f"ALTER TABLE {live} DROP IF EXISTS PARTITION ({month_col} = '{month}')")
    return old


def run_archive_old_payment_months(spark: SparkSession, base: str) -> DataFrame:
    live = new_table_name(spark, "payments_live")
    archive = new_table_name(spark, "payments_archive")
    save_month_table(current_payments(TableSource(spark, base).payment), live, "payment_date", "payment_month")
    archive_months(spark, live, archive, "payment_month", ARCHIVE_CUTOFF)
    located = spark.table(live).withColumn("location", F.lit("live"))
    if spark.catalog.tableExists(archive):
        located = spark.table(archive).withColumn("location", F.lit("archive")).unionByName(located)
    return located.drop("payment_month")


ARCHIVE_OLD_PAYMENT_MONTHS_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}
SELECT *, CASE WHEN payment_date < TIMESTAMP '2023-01-01 00:00:00' THEN 'archive' ELSE 'live' END AS location FROM cur_pay
"""

# ---------------------------------------------------------------- flattened fact


def flattened_payment_rows(src: TableSource) -> DataFrame:
    """The payment-to-category rows with film title, customer country and year_month.

    Title travels in the copy dimension, so the fact rows meet the catalogue in one join on
    inventory_id.  The country join is left outer (a missing customer gives null) and salted
    for frequent customers, so a customer holding a large share of the payments is spread over
    many tasks.
    """
    pays = current_payments(src.payment).select("payment_id", "customer_id", "amount", "payment_date", "rental_id")
    facts = paid_rentals(pays, current_rentals(src.rental))
    dim = copy_categories(src.inventory, src.film, src.film_category, src.category, film_columns=("title",))
    countries = src.renter.select("customer_id", "country")
    hot = frequent_keys(src.payment, "customer_id")
    return (
        salted_lookup_join(facts.join(dim, "inventory_id"), countries, "customer_id", ["payment_id"], how="left", hot=hot)
        .select(
            "payment_id",
            "customer_id",
            "amount",
            "payment_date",
            "rental_id",
            "inventory_id",
            "film_id",
            "title",
            "store_id",
            "category_id",
            "category_name",
            "country",
            month_key("payment_date").alias("year_month"),
        )
    )


def refresh_months(df: DataFrame, path: str) -> None:
    """Write rows into the month-partitioned table at ``path``, replacing exactly the months
    present in ``df`` and leaving every other month as it was."""
    _by_folder(df, "year_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(path)


def run_flattened_payment_fact(spark: SparkSession, base: str) -> DataFrame:
    path = work_path(spark, "payment-fact")
    refresh_months(flattened_payment_rows(TableSource(spark, base)), path)
    stored = spark.read.parquet(path)
    return stored.select(*[c for c in stored.columns if c != "year_month"], "year_month")


FLATTENED_PAYMENT_FACT_SQL = f"""
WITH {CURRENT_PAYMENTS_CTE}, {CURRENT_RENTALS_CTE}
SELECT p.payment_id, p.customer_id, p.amount, p.payment_date, p.rental_id, i.inventory_id, f.film_id, f.title, i.store_id,
       c.category_id, c.name AS category_name, rr.country, strftime(p.payment_date, '%Y-%m') AS year_month
FROM cur_pay p JOIN cur_rent r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
LEFT JOIN renter rr ON rr.customer_id = p.customer_id
"""
