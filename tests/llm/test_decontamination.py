"""Benchmark passages: against a plain edit-distance search, with edits, and in odd rows."""

import random

import pytest

from rentwise.llm import decontamination as d


def plain_distance(item, text):
    """Fewest edits between the item and any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(dice, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = dice.randrange(len(letters))
        letters[at : at + dice.choice((0, 1, 1))] = dice.choice(["", "q", "z"])
    return "".join(letters)


def words(dice, n):
    return " ".join(dice.choices(["the", "tion", "erth", "inand", "of", "heing", "was", "onre", "éa"], k=n))


@pytest.mark.parametrize("seed", range(3))
def test_every_passage_within_the_budget_is_found(seed):
    dice = random.Random(seed)
    items = [words(dice, dice.randrange(8, 50)) for _ in range(12)]
    index = d.BenchmarkIndex(list(range(12)), [item.encode().translate(d.PLAIN).strip() for item in items])
    texts = []
    for _ in range(50):
        middle = edited(dice, dice.choice(items), dice.randrange(0, 25)) if dice.random() < 0.8 else ""
        texts.append(" ".join([words(dice, dice.randrange(0, 60)), middle, words(dice, dice.randrange(0, 9))]))
    for text, hits in zip(texts, d.find_items(texts, index)):
        raw = text.encode().translate(d.PLAIN)
        found = {hit[0]: hit[3] for hit in hits[::-1]}
        for i, item in enumerate(index.items):
            least = plain_distance(item, raw)
            assert (i in found) == (least <= index.budgets[i])
            if i in found:
                assert min(hit[3] for hit in hits if hit[0] == i) == least


def test_documents_and_odd_rows(spark):
    # made up: a benchmark item inside, changed, repeated, and cut short
    item = "Which of the seven harbours lies furthest north of the old river crossing, and why was it built there?"
    noisy = item.upper().replace("SEVEN", "SEVERAL").replace(",", " ")
    texts = ["Intro. " + item + " End.", "é\n" + noisy, item + " x " + item, item[: len(item) // 2], None, "", "short " * 40_000 + item]
    documents = spark.createDataFrame([(i, text, 7, "y") for i, text in enumerate(texts)] + [(0, texts[0], 7, "y")], "doc_id long, text string, item_id long, start string")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "a b"), (5, "something else entirely, of no interest")], "item_id long, text string")
    rows = sorted(d.contaminated_passages(documents, benchmark).collect())
    assert [(r.doc_id, r.item_id) for r in rows] == [(0, 1), (0, 1), (1, 1), (2, 1), (2, 1), (6, 1)]
    assert texts[0][rows[0].start : rows[0].end] == item.strip("?") and rows[0].edits == 0
    assert texts[1][rows[2].start : rows[2].end].startswith("WHICH OF") and 0 < rows[2].edits <= 10
    kept = d.without_benchmark(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def test_short_items_match_whole_texts_only(spark):
    texts = ["Yes!", "é\n yes", " 42 ", "", None, "yes, of course", "42"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "yes"), (2, "Yes."), (3, "42?"), (4, "?"), (5, "a longer item of the benchmark")], "item_id long, text string")
    rows = sorted(d.contaminated_passages(documents, benchmark).collect())
    assert [tuple(r) for r in rows] == [(0, 1, 0, 3, 0), (0, 2, 0, 3, 0), (2, 3, 1, 3, 0), (6, 3, 0, 2, 0)]
    assert [r.doc_id for r in d.without_benchmark(documents, benchmark).orderBy("doc_id").collect()] == [1, 3, 4, 5]


def test_several_blocks_find_the_same(spark, monkeypatch):
    dice = random.Random(9)
    items = [words(dice, 30) for _ in range(9)]
    documents = spark.createDataFrame([(i, item) for i, item in enumerate(items)], "doc_id long, text string")
    benchmark = documents.withColumnRenamed("doc_id", "item_id")
    monkeypatch.setattr(d.benchmark_blocks, "__defaults__", (400,))
    found = {(r.doc_id, r.item_id) for r in d.contaminated_passages(documents, benchmark).collect()}
    assert {(i, i) for i in range(9)} <= found


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = empty.withColumnRenamed("doc_id", "item_id")
    some = spark.createDataFrame([(1, "some text that stands alone")], "doc_id long, text string")
    assert d.contaminated_passages(empty, items).collect() == []
    assert d.contaminated_passages(some, items).collect() == []
    assert d.without_benchmark(some, items).count() == 1
