"""Lazy access to the rental business and cohort tables stored as Parquet."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The eleven rental-business tables and the clinical export, in catalogue order.
RENTAL_TABLES = (
    "payment",
    "rental",
    "renter",
    "inventory",
    "film",
    "film_category",
    "category",
    "film_actor",
    "actor",
    "staff",
    "store",
)
ALL_TABLES = RENTAL_TABLES + ("heart_exam",)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table as a DataFrame; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


class TableSource:
    """Named, lazily opened tables under one folder (``<base>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def payment(self) -> DataFrame:
        return self.table("payment")

    @cached_property
    def rental(self) -> DataFrame:
        return self.table("rental")

    @cached_property
    def renter(self) -> DataFrame:
        return self.table("renter")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @cached_property
    def film(self) -> DataFrame:
        return self.table("film")

    @cached_property
    def film_category(self) -> DataFrame:
        return self.table("film_category")

    @cached_property
    def category(self) -> DataFrame:
        return self.table("category")

    @cached_property
    def film_actor(self) -> DataFrame:
        return self.table("film_actor")

    @cached_property
    def actor(self) -> DataFrame:
        return self.table("actor")

    @cached_property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @cached_property
    def store(self) -> DataFrame:
        return self.table("store")

    @cached_property
    def heart_exam(self) -> DataFrame:
        return self.table("heart_exam")
