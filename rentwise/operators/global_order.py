"""Global position and running totals without a single-partition window.

A window ``ORDER BY`` with no ``PARTITION BY`` moves the whole table into one task.  Here the
table is range-partitioned on the full sort order (ties broken by the caller's unique key, so no
value can pile up in one range), sorted within each range, and checkpointed so that the
assignment of rows to ranges is fixed for every later use.  Each range then knows its rows'
local positions; the counts and sums of earlier ranges - one small row per range - are
broadcast back as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_position(
    df: DataFrame,
    order: list[Column],
    value: str | None = None,
    position: str = "row_num",
    running: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``position`` (1-based over the whole table in ``order``) and, when ``value`` is
    given, ``running`` = sum of ``value`` over positions 1..position, plus ``_total_rows`` and
    ``_total_value`` for the whole table.

    ``order`` must be a total order (end it with a unique key) for positions to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn("_bucket", F.shiftright(F.col("_rid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    stat_aggs = [F.count(F.lit(1)).alias("_n")]
    if value:
        stat_aggs.append(F.sum(value).alias("_v"))
    stats = ranged.groupBy("_bucket").agg(*stat_aggs)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    offsets = stats.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_n").over(whole).alias("_total_rows"),
        *(
            [
                F.coalesce(F.sum("_v").over(before), F.lit(0).cast(stats.schema["_v"].dataType)).alias("_value_before"),
                F.sum("_v").over(whole).alias("_total_value"),
            ]
            if value
            else []
        ),
    )
    # one row per range partition: the broadcast is bounded by the partition count
    out = ranged.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(position, F.col("_rows_before") + F.col("_local") + F.lit(1))
    if value:
        within = Window.partitionBy("_bucket").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(running, F.col("_value_before") + F.sum(value).over(within))
    return out.drop("_rid", "_bucket", "_local", "_rows_before", "_value_before")
