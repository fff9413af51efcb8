"""Keeping a table current from a stream of changed rows: the newest version per key wins.

The stream stores, per micro-batch, only the versions that beat what earlier batches stored;
the current table is the newest version per key over those folders (merge on read), and
:func:`compact` folds them into one snapshot when the folder count grows; later batches and
reads start from that snapshot.  A late, older
version never becomes current, a replayed batch rewrites its own folder, and nothing is
deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentwise.streaming.files import landing_stream
from rentwise.streaming.versions import capture_changes, compact_versions, stored_versions


def stream_upsert(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    key: str,
    stamp: str = "last_update",
    files_per_batch: int | None = None,
) -> None:
    """Upsert every new file of ``landing`` into ``target`` by ``key`` and ``stamp``."""
    versions_root = os.path.join(target, "versions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        capture_changes(batch, batch_id, versions_root, key, stamp).unpersist()

    query = (
        landing_stream(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_table(spark: SparkSession, target: str, key: str, stamp: str = "last_update") -> DataFrame | None:
    """The upserted table: newest version per key over every stored batch."""
    return stored_versions(spark, os.path.join(target, "versions"), key, stamp)


def compact(spark: SparkSession, target: str, key: str, stamp: str = "last_update") -> int | None:
    """Fold the stored batches into one snapshot of the current table; later batches and
    reads start from it.  Returns the last batch folded in."""
    return compact_versions(spark, os.path.join(target, "versions"), key, stamp)
