"""Toxicity scores: held-out accuracy, odd rows, and the label model on simulated voters."""

import numpy as np
import pytest

from rentwise.llm import toxicity
from rentwise.sources.tables import read_table


@pytest.fixture(scope="module")
def made_up(spark):
    """Documents made up for the test: every fifth one holds one of three invented insults."""
    dice = np.random.default_rng(4)
    words = ["river", "stone", "garden", "over", "under", "paper", "window", "green", "the", "and"]
    insults = ["zorgface", "blimwit", "krundle"]
    rows = []
    for i in range(900):
        text = list(dice.choice(words, dice.integers(5, 120)))
        if i % 5 == 0:
            text.insert(dice.integers(len(text)), insults[dice.integers(3)] + dice.choice(["", "s", "!"]))
        rows.append((i, " ".join(text), int(i % 5 == 0), "x"))
    documents = spark.createDataFrame([(i, text, x) for i, text, _, x in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, 1, toxic) for i, _, toxic, _ in rows], "doc_id long, quality int, toxic int")
    return documents, labels


def test_held_out_documents_are_told_apart(made_up):
    documents, labels = made_up
    model = toxicity.fit_toxicity(documents, labels, learn=toxicity.remainder(3) != 1)
    held = documents.where(toxicity.remainder(3) == 1).select("doc_id", toxicity.toxicity_score(model).alias("score")).collect()
    assert len(held) > 200
    assert all((row.score >= toxicity.THRESHOLD) == (row.doc_id % 5 == 0) for row in held)


def test_the_number_of_voters_is_the_callers(made_up):
    sizes = [len(toxicity.fit_toxicity(*made_up, voters=most).keys) for most in (2, 5, None)]
    assert sizes[:2] == [2, 5] and sizes[2] > 5


def test_odd_texts_get_a_low_score(spark, made_up):
    model = toxicity.fit_toxicity(*made_up)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, " \n"), (3, "green stone " * 60_000), (4, "ab\x00é")], "doc_id long, text string")
    scores = odd.select(toxicity.toxicity_score(model).alias("score")).collect()
    assert len(scores) == 6 and all(0 <= row.score < 0.5 for row in scores)
    late = spark.createDataFrame([("green stone " * 60_000 + "blimwit",)], "text string").select(toxicity.toxicity_score(model).alias("score"))
    assert late.first().score >= toxicity.THRESHOLD


@pytest.mark.parametrize("toxic", [[], [(1, 1, 0)], [(1, 1, 1), (2, 0, None), (None, 1, 1)]])
def test_labels_of_one_class_or_none_give_their_share(spark, made_up, toxic):
    model = toxicity.fit_toxicity(made_up[0], spark.createDataFrame(toxic, "doc_id long, quality int, toxic int"))
    share = float(bool(toxic) and toxic[0][2] == 1)
    assert made_up[0].limit(1).select(toxicity.toxicity_score(model).alias("score")).first().score == pytest.approx(share, abs=1e-3)


def test_label_model_corrects_wrong_labels_and_discounts_copies():
    dice = np.random.default_rng(1)
    truth = (dice.random(4000) < 0.3).astype(float)
    good = [np.where(truth == 1, dice.random(4000) < 0.7, dice.random(4000) < 0.03) for _ in range(8)]
    noise = dice.random(4000) < 0.3
    ballots = np.column_stack([*good, *[noise] * 30]).astype(float)
    given = np.where(dice.random(4000) < 0.05, 1 - truth, truth)
    found = toxicity.label_posteriors(ballots, given, np.ones(4000)) > 0.5
    assert (found != truth).mean() < 0.01 < (given != truth).mean()


def test_registered_run_on_tables(spark, mid_dir):
    rows = toxicity.run_toxicity_scores(spark, mid_dir)
    labels = read_table(spark, mid_dir, "labels").select("doc_id", "toxic")
    held = rows.join(labels, "doc_id").where("held_out").collect()
    assert rows.count() == read_table(spark, mid_dir, "documents").count()
    assert np.mean([row.predicted == row.toxic for row in held]) > 0.95
