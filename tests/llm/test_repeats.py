"""Repeated strings against counting every string of the length."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from rentwise.llm import repeats


def brute(texts, length=400):
    """Per text: bytes, removed bytes, runs, digest of the rest."""
    raw = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + length] for text in raw for i in range(len(text) - length + 1))
    rows = []
    for text in raw:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, out in zip(text, gone) if not out)
        rows.append((len(text), sum(gone), sum(out for out, _ in itertools.groupby(gone)), hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("length", [5, 12])
def test_index_marks_the_repeated_starts(length):
    dice = np.random.default_rng(length)
    for turn in range(200):
        data = dice.integers(97, 99 + turn % 3, int(dice.integers(length, 200))).astype(np.uint8)
        data = np.concatenate([data, data[: len(data) // 2], data]) if turn % 4 == 0 else np.full_like(data, 97) if turn % 7 == 0 else data
        text = data.tobytes()
        seen = Counter(text[i : i + length] for i in range(len(text) - length + 1))
        expected = [i + length <= len(text) and seen[text[i : i + length]] > 1 for i in range(len(text))]
        assert repeats.repeated_starts(data, length).tolist() == expected


def test_slices_are_indexed_only_where_others_may_repeat_them(monkeypatch):
    dice = np.random.default_rng(4)
    draw = lambda size: dice.integers(97, 123, size).astype(np.uint8)
    anchor, passage = draw(repeats.GRAM), draw(500)
    passage[200 : 200 + repeats.GRAM] = anchor
    alone = [np.concatenate([draw(300), anchor, draw(300)]) for _ in range(50)]
    alike = [np.concatenate([draw(120), passage, draw(20)]), np.concatenate([draw(60), passage, draw(90)])]
    value = repeats.gram_hashes(anchor).view(np.int64)
    indexed = []
    whole = repeats.repeated_starts
    monkeypatch.setattr(repeats, "repeated_starts", lambda data, length: indexed.append(len(data)) or whole(data, length))
    found = dict(repeats.partial_repeats(np.repeat(value, 52), alone[:25] + alike + alone[25:]))
    assert found == {25: [(120, 220)], 26: [(60, 160)]}
    assert sum(indexed) < 2 * (len(passage) + 2 * repeats.NEIGHBOURS + 9)


def test_removed_bytes_equal_counting(spark, monkeypatch):
    dice = random.Random(6)
    words = lambda n: " ".join(dice.choice(["thé", "tion", "erth", "in", "of", "hea", "ß"]) + str(dice.randrange(99)) for _ in range(n))
    passages = [words(dice.randrange(60, 200)) for _ in range(5)]
    texts = [None, "", "x" * 399, "y" * 400, "z" * 401, "Thor " * 500, "Thor " * 300, "short"]  # made up
    for _ in range(40):
        parts = [words(dice.randrange(0, 120)), dice.choice(passages), words(dice.randrange(0, 50))]
        text = " ".join(parts)
        if dice.random() < 0.4:
            at = dice.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    texts += [texts[9], texts[9], texts[12][100:900] + texts[14][:700], words(900)]
    frame = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, key string, n_bytes long")
    found = {r.doc_id: tuple(r)[1:5] for r in repeats.without_repeats(frame).collect()}
    assert [found[i] for i in range(len(texts))] == brute(texts)


def test_long_texts_are_cut_into_segments(monkeypatch):
    data = np.random.default_rng(1).integers(97, 123, 5000).astype(np.uint8)
    whole = repeats.anchored_slices(data)
    assert whole[2][0] == 0 and whole[3][-1] == 4600 and (whole[2][1:] == whole[3][:-1] + 1).all()
    assert (whole[3] - whole[2] < repeats.WINDOW).all()
    shifted = repeats.anchored_slices(data[37:])
    assert len(set(whole[1]) & set(shifted[1])) >= len(whole[1]) - 1


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
