"""Damaged payment lines and their reasons."""

import datetime as dt
from decimal import Decimal

from rentwise.plans import intake
from rentwise.session import work_path

# made-up lines, most of them damaged on purpose
LINES = {
    "1,2,3,4.50,2024-3-07": (1, 2, 3, Decimal("4.50"), dt.date(2024, 3, 7), None),
    "1,2,,-0.99,2024-12-31": (1, 2, None, Decimal("-0.99"), dt.date(2024, 12, 31), None),
    "1,2,x,4.50,2024-3-07": "fields",
    "1,2": "fields",
    "1,2,3,4.50,2024-3-07,": "fields",
    "": "fields",
    "1,2,3,n/a,2024-13-07": "amount",
    "1,2,3,4.5,2024-3-07": "amount",
    "1,2,3,12345.00,2024-3-07": "amount",
    "1,2,3,4.50,2024-13-07": "date",
    "1,2,3,4.50,2023-2-29": "date",
    "1,2,3,4.50,": "date",
}


def test_each_line_is_loaded_or_rejected_with_a_reason(spark):
    path, target = work_path(spark, "lines"), work_path(spark, "intake")
    spark.createDataFrame([(line,) for line in [*LINES, *LINES]], "value string").write.text(path)
    found = intake.load_payment_lines(spark, path, target).collect()
    expected = [(*([None] * 5), good, line) if isinstance(good, str) else (*good, None) for line, good in LINES.items()] * 2
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, expected), key=str)
    assert spark.read.parquet(f"{target}/rejected=false").count() == 4
