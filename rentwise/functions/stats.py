"""Distribution tails for hypothesis tests, as a vectorised pandas UDF.

Spark has no chi-square tail function.  The tail is evaluated on already aggregated rows (one
per test), so the Python cost does not grow with the data.  The functions are built inside a
factory so that Spark ships them to the Python workers by value, with no import of this
library needed there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _make_upper_tail():
    import math

    eps, tiny = 1e-15, 1e-300

    def lower_series(a: float, x: float) -> float:
        # regularised lower incomplete gamma P(a, x) by its power series (x < a + 1)
        term = 1.0 / a
        total = term
        n = a
        for _ in range(10000):
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * eps:
                break
        return total * math.exp(-x + a * math.log(x) - math.lgamma(a))

    def upper_fraction(a: float, x: float) -> float:
        # regularised upper incomplete gamma Q(a, x) by its continued fraction (x >= a + 1)
        b = x + 1.0 - a
        c = 1.0 / tiny
        d = 1.0 / b
        h = d
        for i in range(1, 10000):
            an = -i * (i - a)
            b += 2.0
            d = an * d + b
            d = tiny if abs(d) < tiny else d
            c = b + an / c
            c = tiny if abs(c) < tiny else c
            d = 1.0 / d
            step = d * c
            h *= step
            if abs(step - 1.0) < eps:
                break
        return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h

    def upper_tail(statistic, dof):
        """P(X >= statistic) for X chi-square distributed with ``dof`` degrees of freedom."""
        if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
            return None
        if statistic <= 0:
            return 1.0
        if dof == 1:
            return math.erfc(math.sqrt(statistic / 2.0))
        if dof == 2:
            return math.exp(-statistic / 2.0)
        a, x = dof / 2.0, statistic / 2.0
        if x < a + 1.0:
            return max(0.0, 1.0 - lower_series(a, x))
        return upper_fraction(a, x)

    return upper_tail


chi2_upper_tail = _make_upper_tail()


def _make_tail_udf():
    tail = _make_upper_tail()

    def tail_of(stat: pd.Series, dof: pd.Series) -> pd.Series:
        values = [
            tail(None if pd.isna(s) else float(s), None if pd.isna(d) else int(d)) for s, d in zip(stat, dof)
        ]
        return pd.Series(values, dtype="float64")

    return F.pandas_udf(tail_of, DoubleType())


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """Upper-tail p-value of a chi-square statistic, as a column."""
    return _make_tail_udf()(statistic.cast(DoubleType()), dof.cast("int"))
