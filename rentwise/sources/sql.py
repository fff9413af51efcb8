"""SQL text over DataFrames.

Frames are passed to ``spark.sql`` as named arguments and referenced as ``{name}`` in the text,
so no session-wide temporary view is created and concurrent jobs cannot see each other's names.
Catalyst plans the statement exactly as it plans the equivalent DataFrame calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.sources.tables import ALL_TABLES, read_table


def sql_over(spark: SparkSession, statement: str, **frames: DataFrame) -> DataFrame:
    """Run ``statement`` with each ``{name}`` bound to the DataFrame passed as ``name``."""
    return spark.sql(statement, **frames)


def open_tables(spark: SparkSession, base: str, names: tuple[str, ...] = ALL_TABLES) -> None:
    """Make the tables under ``base`` known to the session by name, for any SQL text that follows.

    These are temporary views: opening another folder replaces them, and frames made before keep theirs.
    """
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
