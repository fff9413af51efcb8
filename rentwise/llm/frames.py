"""Small helpers shared by the corpus jobs: Arrow text buffers and tables saved between steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rentwise.session import work_path


def texts_of(column: pa.Array) -> list[str]:
    """The strings of an Arrow column; a null counts as the empty text."""
    return pc.fill_null(column, "").to_pylist()


def text_groups(column: pa.Array, size: int = 500) -> Iterator[tuple[int, list[str]]]:
    """The texts of an Arrow column a few at a time, so that no batch is unpacked whole, and their places."""
    for start in range(0, len(column), size):
        yield start, texts_of(column.slice(start, size))


def utf8_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one UTF-8 byte array, and where each text starts and ends.

    Text ``i`` lies in ``data[bounds[i]:bounds[i + 1]]``; nulls are empty.
    """
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if not len(filled) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    data = np.frombuffer(filled.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def saved(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``frame`` once to the shared work folder, with these Parquet options, and return the stored rows.

    Later steps read the files, so neither a lost executor nor a second use computes it again.
    """
    path = work_path(frame.sparkSession, name)
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries run inside have this session setting; afterwards it is what it was."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def shuffles_dropped(spark: SparkSession):
    """Queries run inside leave no shuffle files behind; for those whose result is stored and read from there."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession, rows: int = 500):
    """Queries run inside hand few texts at a time to Python, so that long ones don't pile up."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def bytes_by_place(values: np.ndarray) -> bytes:
    """An array's rows as all their first bytes, then all second bytes and so on: alike ones meet and compress well."""
    return values.view(np.uint8).reshape(len(values) or 1, -1).T.tobytes()


def from_bytes_by_place(value: pa.BinaryScalar | bytes, kind: np.dtype | type) -> np.ndarray:
    buffer = value if isinstance(value, bytes) else value.as_buffer()
    rows = np.frombuffer(buffer, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(rows.T.tobytes(), kind)
