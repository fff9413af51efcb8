"""Totals kept current from a stream of payment rows with repeats and corrections.

Each micro-batch's version changes (see :mod:`rentwise.streaming.versions`) are turned into
signed contributions at the report's grain - +count, +amount for a new image and the negated
values for the image it replaces - and stored per batch.  The report is the sum of the
contributions per key, keeping keys that still hold at least one current payment.  A late
payment lands in its own month however late it arrives; nothing is dropped by a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentwise.functions import MONEY, money_sum, month_key
from rentwise.operators.chain import copy_categories
from rentwise.operators.versions import current_rentals
from rentwise.session import ensure_checkpoint_dir
from rentwise.streaming.files import landing_stream
from rentwise.streaming.versions import (
    capture_changes,
    compact_folders,
    compact_versions,
    read_batch_folders,
    write_batch_folder,
)


def _run(spark, landing, schema, checkpoint, state, to_contributions, files_per_batch):
    versions_root = os.path.join(state, "versions")
    contributions_root = os.path.join(state, "contributions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = capture_changes(batch, batch_id, versions_root, "payment_id", "last_update")
        write_batch_folder(to_contributions(changes), contributions_root, batch_id)
        changes.unpersist()

    query = (
        landing_stream(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _signed(changes: DataFrame, keys: list) -> DataFrame:
    sign = F.col("_sign")
    return changes.groupBy(*keys).agg(
        F.sum(sign).alias("d_count"), F.sum(F.col("amount") * sign).alias("d_amount")
    )


# ---------------------------------------------------------------- per customer


def customer_contributions(changes: DataFrame) -> DataFrame:
    return _signed(changes, ["customer_id"])


def stream_customer_totals(
    spark: SparkSession, landing: str, schema: StructType, checkpoint: str, state: str, files_per_batch: int | None = None
) -> None:
    """Maintain per-customer payment count and total from the payment files in ``landing``."""
    _run(spark, landing, schema, checkpoint, state, customer_contributions, files_per_batch)


def customer_totals(spark: SparkSession, state: str) -> DataFrame:
    """Current payment count and exact total per customer with current payments."""
    parts = read_batch_folders(spark, os.path.join(state, "contributions"))
    return (
        parts.groupBy("customer_id")
        .agg(F.sum("d_count").alias("payment_count"), money_sum("d_amount").alias("total_amount"))
        .where(F.col("payment_count") > 0)
    )


# ---------------------------------------------------------------- per month and category


def category_contributions_for(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame):
    """Contribution builder for revenue per payment month and film category.

    The chain's static side - current rentals through their copy to the film's categories - is
    reduced once per stream run to a ``rental_id -> category_name`` mapping and checkpointed to
    the shared folder; each micro-batch then joins only its own changes to that mapping.  The
    result is summed per (year_month, category_name).
    """
    ensure_checkpoint_dir(rental.sparkSession)
    dim = copy_categories(inventory, film, film_category, category).select("inventory_id", "category_name")
    mapping = (
        current_rentals(rental)
        .select("rental_id", "inventory_id")
        .join(dim, "inventory_id")
        .select("rental_id", "category_name")
        .checkpoint(eager=True)
    )

    def build(changes: DataFrame) -> DataFrame:
        mapped = (
            changes.where(F.col("rental_id").isNotNull())
            .join(mapping, "rental_id")
            .withColumn("year_month", month_key("payment_date"))
        )
        return _signed(mapped, ["year_month", "category_name"])

    return build


def stream_monthly_category_revenue(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    checkpoint: str,
    state: str,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    files_per_batch: int | None = None,
) -> None:
    """Maintain revenue per payment month and category from the payment files in ``landing``."""
    build = category_contributions_for(rental, inventory, film, film_category, category)
    _run(spark, landing, schema, checkpoint, state, build, files_per_batch)


def monthly_category_revenue(spark: SparkSession, state: str) -> DataFrame:
    """Current revenue per (year_month, category_name) with at least one current payment."""
    parts = read_batch_folders(spark, os.path.join(state, "contributions"))
    return (
        parts.groupBy("year_month", "category_name")
        .agg(F.sum("d_count").alias("_n"), F.sum("d_amount").cast(MONEY).alias("total_revenue"))
        .where(F.col("_n") > 0)
        .select("year_month", "category_name", "total_revenue")
        .orderBy(F.col("year_month"), F.col("total_revenue").desc(), F.col("category_name"))
    )


def compact_state(spark: SparkSession, state: str, keys: list[str]) -> None:
    """Fold the stored versions and the contributions of a totals stream into snapshots, so
    later batches and reports read one snapshot plus the batches after it."""
    compact_versions(spark, os.path.join(state, "versions"), "payment_id", "last_update")
    compact_folders(
        spark,
        os.path.join(state, "contributions"),
        lambda rows: rows.groupBy(*keys).agg(F.sum("d_count").alias("d_count"), F.sum("d_amount").alias("d_amount")),
    )
