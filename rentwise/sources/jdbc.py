"""JDBC sources and sinks for relational databases (MySQL, PostgreSQL, ...).

The driver jar of the database must be on Spark's classpath.  Reads without split options come
through one connection; :func:`read_jdbc_ranges` splits a read over key ranges whose bounds
only divide the work - rows outside the bounds or with a null key are still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.operators.ranges import range_predicates


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """A whole table; filters and column selections on the result are pushed into the query."""
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """The result of a query run inside the database."""
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    n: int,
    properties: dict[str, str],
) -> DataFrame:
    """A table read over ``n`` parallel connections, one per key range."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, n), properties=properties)


def list_jdbc_columns(spark: SparkSession, url: str, schema: str, properties: dict[str, str]) -> DataFrame:
    """Tables and columns of a schema from the standard ``information_schema`` views."""
    query = (
        "SELECT table_name, column_name, ordinal_position AS ordinal, data_type "
        f"FROM information_schema.columns WHERE table_schema = '{schema}'"
    )
    return read_jdbc_query(spark, url, query, properties)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table with ``df`` (batched inserts from every partition)."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)
