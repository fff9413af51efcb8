"""Version-aware change capture for streams of corrected rows.

Each micro-batch is reduced to the newest version per key and compared with the versions
stored by *earlier* batches.  A row that is new, or newer than the stored one, becomes a change:
its new image counts with sign +1 and the image it replaces with sign -1.  The batch's winning
versions are then stored in a folder named by the batch id.

Everything a batch writes is a pure function of the batch and of earlier batches' folders, so
a batch replayed after a failure rewrites the same folders with the same rows.  The work per
batch is proportional to the batch: stored versions lie in folders by key, of which a batch opens
only those that its own keys belong to, so one late correction costs one folder.

Batch folders accumulate; :func:`compact_folders` folds those up to a batch into one snapshot
(in a folder whose name starts with ``_``, which partition discovery skips) and records a
pointer, after which readers combine the snapshot with the later batch folders only.  Nothing
is deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from rentwise.operators.versions import latest_versions

BATCH_COLUMN = "batch_id"
KEY_FOLDER = "key_folder"
#: Version folders of a batch or snapshot, at most.
KEY_FOLDERS = 512
#: Neighbouring whole-number keys share a folder, two to this power of them, as new rows mostly have new keys.
KEYS_TOGETHER_BITS = 16
_POINTER_SCHEMA = StructType([StructField("upto", LongType(), False), StructField("path", StringType(), False)])


def _pointer(spark: SparkSession, root: str):
    try:
        return spark.read.parquet(os.path.join(root, "_pointer")).first()
    except AnalysisException:
        return None


def _key_folder(rows: DataFrame, key: str) -> Column:
    """The folder that a key's versions are stored in."""
    whole = isinstance(rows.schema[key].dataType, IntegralType)
    group = F.shiftright(F.col(key).cast("long"), KEYS_TOGETHER_BITS) if whole else F.xxhash64(key)
    return F.pmod(group, F.lit(KEY_FOLDERS)).cast("int")


def _write_by_key(rows: DataFrame, key: str, path: str) -> None:
    """Replace ``path`` with the rows in their keys' folders; large folders are written by several tasks."""
    placed = rows.withColumn(KEY_FOLDER, _key_folder(rows, key)).hint("rebalance", F.col(KEY_FOLDER))
    placed.write.mode("overwrite").partitionBy(KEY_FOLDER).parquet(path)


def read_folders(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame | None:
    """Rows of the batch folders under ``root`` (those before ``before_batch`` if given),
    starting from the newest compacted snapshot when there is one."""
    pointer = _pointer(spark, root)
    if pointer is not None and before_batch is not None and before_batch <= pointer["upto"]:
        pointer = None  # a replay of a compacted batch must see what came before it; all folders are kept
    try:
        batches = spark.read.parquet(root)
    except AnalysisException:
        batches = None
    if batches is not None:
        if pointer is not None:
            batches = batches.where(F.col(BATCH_COLUMN) > pointer["upto"])
        if before_batch is not None:
            batches = batches.where(F.col(BATCH_COLUMN) < before_batch)
        batches = batches.drop(BATCH_COLUMN)
    if pointer is None:
        return batches
    snapshot = spark.read.parquet(pointer["path"])
    return snapshot if batches is None else snapshot.unionByName(batches)


def compact_folders(spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame], key: str | None = None) -> int | None:
    """Write ``fold`` of every stored row as one snapshot, in folders by ``key`` if given, and point readers at it.

    Returns the last batch id folded in, or None when there is nothing to fold.
    """
    try:
        upto = spark.read.parquet(root).agg(F.max(BATCH_COLUMN).alias("m")).first()["m"]
    except AnalysisException:
        return None
    if upto is None:
        return None
    pointer = _pointer(spark, root)
    if pointer is not None and pointer["upto"] >= upto:
        return pointer["upto"]
    rows = read_folders(spark, root, before_batch=upto + 1)
    path = os.path.join(root, "_compacted", f"upto_{upto}")
    if key is None:
        fold(rows).write.mode("overwrite").parquet(path)
    else:
        _write_by_key(fold(rows.drop(KEY_FOLDER)), key, path)
    spark.createDataFrame([(int(upto), path)], _POINTER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, "_pointer")
    )
    return upto


def stored_versions(spark: SparkSession, versions_root: str, key: str, stamp: str, before_batch: int | None = None) -> DataFrame | None:
    """Newest stored version per key, optionally only from batches before ``before_batch``."""
    stored = read_folders(spark, versions_root, before_batch)
    return None if stored is None else latest_versions(stored.drop(KEY_FOLDER), key, stamp)


def versions_like(spark: SparkSession, versions_root: str, rows: DataFrame, key: str, before_batch: int) -> DataFrame | None:
    """The versions stored before a batch in the folders that the keys of ``rows`` belong to."""
    touched = rows.where(F.col(key).isNotNull()).agg(F.collect_set(_key_folder(rows, key))).first()[0]
    stored = read_folders(spark, versions_root, before_batch)
    return None if stored is None or not touched else stored.where(F.col(KEY_FOLDER).isin(touched)).drop(KEY_FOLDER)


def compact_versions(spark: SparkSession, versions_root: str, key: str, stamp: str) -> int | None:
    """Fold the stored versions into one snapshot of the newest version per key."""
    return compact_folders(spark, versions_root, lambda rows: latest_versions(rows, key, stamp), key)


def capture_changes(batch: DataFrame, batch_id: int, versions_root: str, key: str, stamp: str) -> DataFrame:
    """Signed changes of one micro-batch: ``_sign`` = +1 for a new image, -1 for a replaced one.

    Also stores the batch's winning versions under ``versions_root/batch_id=<id>``.  The
    returned DataFrame is persisted for the caller's writes; unpersist it when done.
    """
    spark = batch.sparkSession
    newest = latest_versions(batch, key, stamp).persist()
    prior = versions_like(spark, versions_root, newest, key, batch_id)
    if prior is not None:
        prior = latest_versions(prior.join(newest.select(key), key, "left_semi"), key, stamp)
        old = prior.select(*[F.col(c).alias(f"_old_{c}") for c in prior.columns])
        paired = newest.join(old, newest[key] == old[f"_old_{key}"], "left")
        winners = paired.where(F.col(f"_old_{key}").isNull() | (F.col(stamp) > F.col(f"_old_{stamp}")))
        plus = winners.select(*newest.columns, F.lit(1).alias("_sign"))
        minus = winners.where(F.col(f"_old_{key}").isNotNull()).select(
            *[F.col(f"_old_{c}").alias(c) for c in newest.columns], F.lit(-1).alias("_sign")
        )
        changes = plus.unionByName(minus)
    else:
        changes = newest.withColumn("_sign", F.lit(1))
    changes = changes.persist()
    _write_by_key(changes.where(F.col("_sign") == 1).drop("_sign"), key, os.path.join(versions_root, f"{BATCH_COLUMN}={batch_id}"))
    newest.unpersist()
    return changes


def write_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the folder of one batch under ``root``."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH_COLUMN}={batch_id}"))


def read_batch_folders(spark: SparkSession, root: str) -> DataFrame | None:
    return read_folders(spark, root)
