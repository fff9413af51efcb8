"""Delimited text sources and sinks.

Text keeps values exactly: no trimming of outer spaces, quotes doubled inside quoted fields,
line breaks allowed inside fields, timestamps with microseconds (instants with their offset).
Null is written as a token distinct from the empty string, so the two survive a round trip.
Spark writes part files in parallel; a single file with a header is offered for small, bounded
reports only, since it funnels the rows through one writer task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Options shared by the text writers and readers so a round trip is exact.
TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# Token written for null when the caller names none.
DEFAULT_NULL_TOKEN = "\\N"


def write_text(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    header: bool = False,
    null_token: str = DEFAULT_NULL_TOKEN,
) -> None:
    """Write comma-separated part files in parallel; ``mode`` is a Spark save mode
    (``errorifexists`` refuses an existing target and leaves it untouched)."""
    df.write.mode(mode).options(**TEXT_OPTIONS).option("header", header).option("nullValue", null_token).csv(path)


def _may_hold_line_breaks(schema: StructType, line_breaks: bool | None) -> bool:
    """What the caller says, or else whether there are text fields.

    A file whose fields may hold line breaks is read by one task; others are split among tasks.
    """
    return line_breaks if line_breaks is not None else any(isinstance(field.dataType, StringType) for field in schema.fields)


def read_text(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = False,
    null_token: str = DEFAULT_NULL_TOKEN,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read comma-separated text by position with a declared schema; malformed lines fail.

    Set ``line_breaks`` to False for large files whose text fields hold none, so that many tasks read them.
    """
    return (
        spark.read.schema(schema)
        .options(**TEXT_OPTIONS)
        .option("header", header)
        .option("nullValue", null_token)
        .option("multiLine", _may_hold_line_breaks(schema, line_breaks))
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_single_csv(df: DataFrame, path: str, header: bool = True, null_token: str = "") -> None:
    """Replace ``path`` with one comma-separated file (plus a header line) - for small reports."""
    df.coalesce(1).write.mode("overwrite").options(**TEXT_OPTIONS).option("header", header).option(
        "nullValue", null_token
    ).csv(path)


def read_csv_header(spark: SparkSession, path: str, null_token: str = DEFAULT_NULL_TOKEN, line_breaks: bool | None = None) -> DataFrame:
    """Read comma-separated text with a header line, every column as a string.

    The header is read first (one line) to name the columns, so no schema inference pass runs.
    """
    first = spark.read.options(**TEXT_OPTIONS).option("header", "false").option("multiLine", "true").csv(path).first()
    names = [str(v) for v in first] if first is not None else []
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return read_text(spark, path, schema, header=True, null_token=null_token, line_breaks=line_breaks)


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, date_format: str = "yyyy-MM-dd", header: bool = True, line_breaks: bool | None = None
) -> DataFrame:
    """Read comma-separated text by position with a declared schema and date format; ``line_breaks`` as in :func:`read_text`."""
    return (
        spark.read.schema(schema)
        .options(**TEXT_OPTIONS)
        .option("header", header)
        .option("dateFormat", date_format)
        .option("multiLine", _may_hold_line_breaks(schema, line_breaks))
        .option("mode", "FAILFAST")
        .csv(path)
    )
