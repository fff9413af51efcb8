"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "rentwise") -> SparkSession:
    """A local session configured the way the tests and tools expect.

    The web UI stays off, timestamps are interpreted in UTC and adaptive execution is on so that
    joins whose build side turns out small at run time become broadcast joins.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a path every executor can reach (HDFS, S3, ...) and a session
    without one is refused.  A local session that names none gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach (HDFS, S3, ...)")
        # a single-machine session: a private folder on this machine is shared by all tasks
        configured = tempfile.mkdtemp(prefix="rentwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def _looks_generated(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the configured root
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
    except ValueError:
        return False
    return True


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere shared to write."""
    checkpoint_root(spark)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "rentwise-work", f"{name}-{uuid.uuid4().hex[:12]}")


def partitions_for_rows(rows: int, rows_per_partition: int = 500_000) -> int:
    """Partitions for ``rows`` rows of model input: enough for the data, no more.

    Iterative fitting runs one Spark job per iteration over every partition, so idle
    partitions of a small input cost time while large inputs still spread over many tasks.
    """
    return max(1, -(-rows // rows_per_partition))
