"""The language model against sums over all state paths, plain counts, and held-out texts."""

import itertools
import os
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rentwise.llm import language_model as lm
from rentwise.session import checkpoint_root
from rentwise.sources.tables import read_table


def small_model(states=3, classes=5, seed=0):
    dice = np.random.default_rng(seed)
    shares = lambda *shape: dice.dirichlet(np.ones(shape[-1]), shape[:-1])
    return lm.HiddenMarkovModel(shares(1, states)[0], shares(states, states), shares(states, classes).T)


def test_likelihood_and_expected_counts_equal_sums_over_all_paths():
    model = small_model()
    classes, lengths = np.array([0, 3, 1, 4, 2, 2, 0]), np.array([4, 1, 2])
    starts = np.array([0, 4, 5])
    first, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for start, length, found in zip(starts, lengths, lm.forward(model, classes, starts, lengths)):
        seen = classes[start : start + length]
        weights = {}
        for path in itertools.product(range(3), repeat=int(length)):
            p = model.start[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
            weights[path] = p * np.prod([model.emit[c, s] for c, s in zip(seen, path)])
        total = sum(weights.values())
        assert found == pytest.approx(log10(total))
        for path, p in weights.items():
            first[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
            for c, s in zip(seen, path):
                emitted[c, s] += p / total
    for found, expected in zip(lm.expected_counts(model, classes, starts, lengths), (first, moves, emitted)):
        np.testing.assert_allclose(found, expected, atol=1e-12)


def test_runs_cover_every_training_token_once(monkeypatch):
    monkeypatch.setattr(lm, "RUN_TOKENS", 256)
    lengths, held = np.array([1, 700, 256, 3, 257]), np.array([False, False, True, False, False])
    starts, sizes, (begin, end) = lm.training_runs(lengths, held)
    covered = sorted(i for s, a, b in zip(starts, begin, end) for i in range(s + a, s + b))
    assert covered == [*range(701), *range(957, 1217)] and (end - begin).max() == 256
    assert (starts >= 0).all() and sizes.max() == 256 + 2 * lm.OVERLAP and (end <= sizes).all()


def test_states_are_carried_across_cuts(monkeypatch):
    dice = np.random.default_rng(5)
    model = small_model(states=3, classes=8)
    model.move = 0.15 * model.move + 0.85 * np.eye(3)
    words, lengths = dice.integers(0, 8, 3000), np.array([2000, 1000])
    whole = lm.expected_counts(model, words, np.array([0, 2000]), lengths)
    monkeypatch.setattr(lm, "RUN_TOKENS", 100)
    for found, expected in zip(lm.expected_counts(model, words, *lm.training_runs(lengths, np.zeros(2, bool))), whole):
        np.testing.assert_allclose(found, expected, rtol=0.002)


def test_stored_data_does_not_grow_with_the_rounds(spark):
    size = lambda folder: sum(os.path.getsize(os.path.join(place, name)) for place, _, names in os.walk(folder) for name in names)
    dice = np.random.default_rng(6)  # made-up words
    frame = spark.createDataFrame([(i, " ".join(f"w{x}" for x in dice.integers(0, 5000, 400))) for i in range(200)], "doc_id long, text string")
    root, taken = os.path.join(checkpoint_root(spark).removeprefix("file:"), "rentwise-work"), []
    for rounds in (2, 6):
        before = size(root)
        lm.text_scores(frame, F.lit(False), states=2, rounds=rounds).count()
        taken.append(size(root) - before)
    assert 0 < taken[1] < 1.1 * taken[0]


def test_base_scores_equal_plain_counts(spark, monkeypatch):
    texts = ["The cat sat", "the CAT ran\taway", None, "", "dog", "the the the", "Ä ä a", "x " * 30_000]  # made up
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(0, texts[0], "again"), (None, "cat", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    held = lambda i: i is not None and i % 3 == 1
    tokens = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    counts = Counter(w for i, text, _ in rows if not held(i) for w in tokens(text))
    n, v = sum(counts.values()), len(counts)
    found = lm.text_scores(frame, F.col("doc_id") % 3 == 1, states=2, rounds=2).collect()
    assert len(found) == len(rows)
    for row in found:
        words = tokens("cat" if row.doc_id is None else texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held(row.doc_id), len(words), n)
        assert row.n_known == sum(w in counts for w in words)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert np.isfinite(row.score) and row.score < 0


def test_held_out_texts_are_likelier_than_by_frequency_alone(spark, mid_dir):
    rows = lm.run_text_scores(spark, mid_dir).toPandas()
    assert len(rows) == read_table(spark, mid_dir, "documents").count()
    assert (rows.held_out == [zlib.crc32(str(i).encode()) % 5 == 1 for i in rows.doc_id]).all()
    out = rows[rows.held_out]
    assert out.score.sum() > 0.97 * out.base_score.sum()


def test_words_have_emissions_of_their_own(spark, monkeypatch):
    # made-up texts of two kinds, whose words agree in pairs in the last bits of their hashes
    monkeypatch.setattr(lm, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(lm, "BUCKET_WORDS", 50)
    bits = lambda word: xxhash.xxh64_intdigest(word.encode()) % 8192
    firsts = {bits(f"a{i}"): f"a{i}" for i in range(3000)}
    pairs = [(firsts[bits(f"b{i}")], f"b{i}") for i in range(3000) if bits(f"b{i}") in firsts][:20]
    dice = np.random.default_rng(1)
    texts = [" ".join(dice.choice([pair[i % 2] for pair in pairs], 60)) for i in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = lm.text_scores(frame, F.col("doc_id") >= 180, states=2, rounds=8).where("held_out").toPandas()
    assert ((rows.score - rows.base_score) / rows.n_tokens).min() > 0.2


def test_empty_table_and_no_training_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm.text_scores(empty, F.lit(False), rounds=1).collect() == []
    single = lm.text_scores(spark.createDataFrame([(1, "a b b")], "doc_id long, text string"), F.lit(False), states=1, rounds=2).first()
    assert np.isfinite(single.score)
    row = lm.text_scores(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True), rounds=1).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0) and np.isfinite(row.score)
