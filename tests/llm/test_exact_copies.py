"""Exact copies against plain grouping, with hashes that collide and odd rows."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from rentwise.llm import exact_copies

# made-up texts, several equal but for their white space
TEXTS = [None, "", " ", "\t\n", "a b", "a  b", "a\tb", "a\x0b\x0c\r b", "a b", " a b", "a b ", "A b", "é ß", "é  ß", "word " * 60_000, "word  " * 60_000, "a\x1fb", "a\u0085b"]
SCHEMA = "doc_id long, text string, hash string, group_size int"


def rows():
    found = [(100 - i, text, "x", i) for i, text in enumerate(TEXTS)]
    return found + [(500 + i, "hot text", "x", i) for i in range(300)] + [(96, "a b", "x", 0), (None, "a b", "x", 0), (None, "alone", "x", 0), (None, "alone", "y", 0)]


def even(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def expected(found):
    groups = defaultdict(list)
    for doc_id, text, *_ in found:
        groups[even(text)].append(doc_id)
    result = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        result += [(i, keep, len(ids), keep is None or i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(result, key=str)


def test_groups_equal_plain_grouping(spark):
    found = exact_copies.exact_copies(spark.createDataFrame(rows(), SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows())


def test_colliding_hashes_do_not_join_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "content_hash", lambda text: F.unhex(F.md5(F.substring(text, 1, 1))))
    frame = spark.createDataFrame(rows(), SCHEMA)
    assert sorted(map(tuple, exact_copies.exact_copies(frame).collect()), key=str) == expected(rows())
    assert exact_copies.without_exact_copies(frame).count() == len({even(text) for _, text, *_ in rows()})


def test_rows_that_stay_are_whole(spark):
    left = exact_copies.without_exact_copies(spark.createDataFrame(rows(), SCHEMA))
    assert left.columns == ["doc_id", "text", "hash", "group_size"]
    stay = {even(text): doc_id for doc_id, text, *_ in sorted(rows(), key=lambda row: (row[0] is None, row[0] or 0), reverse=True)}
    assert {even(row.text): row.doc_id for row in left.collect()} == stay


def test_plan_runs_no_python(spark):
    plan = exact_copies.exact_copies(spark.createDataFrame(rows(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Window" not in plan


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies.exact_copies(empty).collect() == []
    assert exact_copies.without_exact_copies(empty).collect() == []
