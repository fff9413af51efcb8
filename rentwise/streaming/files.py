"""Loading files as they land, each row once, across stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landing_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``landing``; each file is read once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stream_append(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Append every row of every new file in ``landing`` to the Parquet table ``target``.

    Progress lives in ``checkpoint``: a restart loads only files not yet loaded, and the file
    sink's commit log means a batch interrupted mid-write is neither lost nor doubled.  Runs
    until the files present now are processed.
    """
    query = (
        landing_stream(spark, landing, schema, files_per_batch)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def appended_rows(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a streamed Parquet table (uncommitted files are ignored)."""
    return spark.read.parquet(target)
