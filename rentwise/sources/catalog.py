"""Catalogue listings: tables and their columns with SQL type names."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

CATALOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("ordinal", IntegerType(), False),
        StructField("data_type", StringType(), False),
    ]
)


def column_listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: name, 1-based position and lower-case SQL type.

    Only schemas are read (from file footers or the source's metadata); no rows are scanned.
    """
    rows = [
        (name, field.name, i, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


WORK_DATABASE = "rentwise_work"


def work_database(spark: SparkSession) -> str:
    """A catalogue database for this library's tables, located under the shared checkpoint folder."""
    from rentwise.session import checkpoint_root

    # one folder per application: a session-scoped catalogue never meets another's files
    app = spark.sparkContext.applicationId
    location = os.path.join(checkpoint_root(spark), "rentwise-warehouse", app)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{location}'")
    return WORK_DATABASE


def catalog_tables(spark: SparkSession, base: str, names: list[str]) -> dict[str, DataFrame]:
    """The Parquet tables of ``base`` registered in the catalogue (as external tables over the
    files, created once) and read through it."""
    db = work_database(spark)
    tag = hashlib.sha1(base.encode()).hexdigest()[:10]
    out = {}
    for name in names:
        table = f"{db}.src_{name}_{tag}"
        path = os.path.join(base, f"{name}.parquet")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        out[name] = spark.table(table)
    return out


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the catalogue table ``name`` of the work database with ``df``; returns the table."""
    table = f"{work_database(df.sparkSession)}.{name}"
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)
