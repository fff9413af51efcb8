"""Sales reports over sale-line text (date, product, category, quantity, price).

Revenue is quantity x price.  Both reports aggregate with partial combining before the shuffle
and end in one row per product or category, which is small enough to save as a single text
file with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.sources.text import write_single_csv


def _revenue() -> F.Column:
    return F.col("quantity") * F.col("price")


def product_sales(lines: DataFrame) -> DataFrame:
    """``product, total_quantity, total_revenue`` (2 places), highest revenue first."""
    return (
        lines.groupBy("product")
        .agg(F.sum("quantity").alias("total_quantity"), F.round(F.sum(_revenue()), 2).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), F.col("product"))
    )


def category_sales(lines: DataFrame) -> DataFrame:
    """``category, transactions, total_items, total_revenue, avg_transaction_value`` (2 places)."""
    return (
        lines.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").alias("total_items"),
            F.round(F.sum(_revenue()), 2).alias("total_revenue"),
            F.round(F.avg(_revenue()), 2).alias("avg_transaction_value"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("category"))
    )


def save_report(report: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` with the report as one text file with a header; returns the report."""
    write_single_csv(report, target)
    return report
