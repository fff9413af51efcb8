"""Key-range splits that divide work without dropping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quote(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def range_bounds(lower: int, upper: int, n: int) -> list[tuple[int | None, int | None]]:
    """``n`` half-open ranges covering every value: the first is open below, the last above."""
    if n < 1:
        raise ValueError("need at least one range")
    if n == 1 or upper <= lower:
        return [(None, None)]
    n = min(n, upper - lower)
    stride = (upper - lower) // n
    cuts = [lower + stride * i for i in range(1, n)]
    lows: list[int | None] = [None] + cuts
    highs: list[int | None] = cuts + [None]
    return list(zip(lows, highs))


def range_predicates(column: str, lower: int, upper: int, n: int, quote=_quote) -> list[str]:
    """SQL predicates of :func:`range_bounds`; the first range also takes null keys."""
    c = quote(column)
    out = []
    for i, (lo, hi) in enumerate(range_bounds(lower, upper, n)):
        parts = []
        if lo is not None:
            parts.append(f"{c} >= {lo}")
        if hi is not None:
            parts.append(f"{c} < {hi}")
        cond = " AND ".join(parts) if parts else "1 = 1"
        if i == 0:
            cond = f"({cond}) OR {c} IS NULL"
        out.append(cond)
    return out


def read_in_ranges(df: DataFrame, column: str, lower: int, upper: int, n: int) -> DataFrame:
    """The rows of ``df`` read as ``n`` filtered scans, one per key range, concatenated.

    Each scan gets its range as a pushed filter, so a source sorted or clustered by the key
    skips whole blocks; together the ranges return every row exactly once.
    """
    parts = [df.where(F.expr(p)) for p in range_predicates(column, lower, upper, n)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
