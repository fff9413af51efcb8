"""Joins that stay balanced when a few keys hold a large share of the rows.

A lookup join of facts to a dimension with one row per key sends every fact row of a key to
the same task; a key holding a third of the facts makes that task a third of the job.  Here the
frequent keys are found first with ``stat.freqItems`` (one pass, memory bounded by
1/share counters per task, so at most about 1/share keys come back); the fact rows of those
keys are spread over ``salts`` tasks and only their dimension rows are copied ``salts`` times.
Every other key joins as usual.  The salt only decides which task handles a row, never the
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys that may hold at least ``min_share`` of the rows (a superset; never misses one)."""
    row = df.select(key).stat.freqItems([key], support=min_share).first()
    return [k for k in (row[0] if row else []) if k is not None]


def salted_lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    spread_by: list[str],
    how: str = "inner",
    salts: int = 32,
    min_share: float = 0.01,
    hot: list | None = None,
) -> DataFrame:
    """``facts.join(dim, key, how)`` with the rows of frequent keys spread over ``salts`` tasks.

    ``dim`` must hold at most one row per key; ``spread_by`` names fact columns whose hash
    spreads a hot key's rows (a row id is ideal).  ``how`` is ``inner`` or ``left``.  Frequent keys
    are looked for in ``facts`` unless given as ``hot``, which saves computing ``facts`` twice.
    """
    hot = frequent_keys(facts, key, min_share) if hot is None else hot
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts))
    salted_facts = facts.withColumn("_salt", F.when(is_hot, spread).otherwise(F.lit(0)).cast("long"))
    zero = F.lit(0).cast("long")
    copies = F.when(is_hot, F.sequence(zero, F.lit(salts - 1).cast("long"))).otherwise(F.array(zero))
    salted_dim = dim.withColumn("_salt", F.explode(copies))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")
