"""Stored tables that change together.

Each commit names the stored version of every table and is itself one added row, written after all
data it covers.  A change that stops half-way therefore leaves all tables as they were, and trying
again writes the same folders anew.  Tables that a commit does not change keep their folder.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

COMMIT = "version long, mark timestamp, paths map<string, string>"


def rows_at(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows stored under ``path``, or None if there never were any; other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def newest_commit(spark: SparkSession, root: str) -> Row | None:
    """``version``, ``mark`` and ``paths`` (by table) of the newest commit under ``root``."""
    commits = rows_at(spark, os.path.join(root, "_commits"))
    return None if commits is None else commits.orderBy("version", ascending=False).first()


def committed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table as of the newest commit."""
    commit = newest_commit(spark, root)
    return {name: spark.read.parquet(path) for name, path in sorted(commit["paths"].items())} if commit else {}


def commit_tables(spark: SparkSession, root: str, changed: dict[str, DataFrame], mark: dt.datetime | None = None, concurrency: int = 4) -> dict[str, DataFrame]:
    """Store ``changed`` as the next version of these tables and then commit all of them at once.

    ``mark`` says up to when the tables are complete; without one, the last commit's is kept.
    """
    last = newest_commit(spark, root)
    version = last["version"] + 1 if last else 0
    paths = {name: os.path.join(root, "tables", name, f"v{version}") for name in changed}
    with ThreadPoolExecutor(max(1, concurrency)) as pool:
        list(pool.map(lambda name: changed[name].write.mode("overwrite").parquet(paths[name]), changed))
    row = (version, mark or (last["mark"] if last else None), {**(last["paths"] if last else {}), **paths})
    spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").parquet(os.path.join(root, "_commits"))
    return committed_tables(spark, root)
