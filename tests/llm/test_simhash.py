"""SimHash components against a brute-force comparison of all pairs."""

import itertools
import random
import re

import pytest
import xxhash

from rentwise.llm import simhash
from rentwise.llm.components import connected_components


def plain_fingerprint(text, n=3):
    """The definition, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(items, radius):
    """items: (id, fingerprint); the smallest id that each can reach."""
    root = dict(items).keys()
    parent = {i: i for i in root}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, x), (j, y) in itertools.combinations(items, 2):
        if (x ^ y).bit_count() <= radius:
            low, high = sorted((find(i), find(j)))
            parent[high] = low
    return {i: find(i) for i in parent}


@pytest.mark.parametrize("radius", [1, 2])
def test_any_differing_bits_are_masked_out_by_some_table(radius):
    masks = simhash.covering_masks(radius)
    for bits in itertools.combinations(range(64), radius):
        assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


@pytest.mark.parametrize("radius", [1, 2])
def test_links_connect_exactly_the_near_fingerprints(spark, radius):
    dice = random.Random(radius)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        value = dice.getrandbits(64)
        for _ in range(dice.randrange(1, 12)):
            values.add(value)
            for _ in range(dice.randrange(1, 5)):
                value ^= 1 << dice.randrange(64)
    signed = sorted(simhash._signed(v) for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    found = {r.node: r.root for r in connected_components(simhash.near_links(frame, radius)).collect()}
    expected = brute_components([(v, v & (1 << 64) - 1) for v in signed], radius)
    assert {v: found.get(v, v) for v in signed} == expected


def test_documents_get_the_smallest_reachable_id(spark):
    dice = random.Random(3)
    words = [f"Wort{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "One", "two words", "Ärger ÄRGER x"]  # made up
    for _ in range(6):
        base = dice.choices(words, k=300)
        for _ in range(5):
            copy = list(base)
            copy[dice.randrange(300)] = "other"
            texts.append(" ".join(copy))
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[9:11] + [(None, texts[-1], "x", "y")], "doc_id long, text string, bits string, component_id string")
    result = simhash.near_duplicate_components(frame).collect()
    assert len(result) == len(rows) + 3
    prints = [(i, plain_fingerprint(text)) for i, text, _, _ in rows]
    expected = brute_components(prints, 2)
    for row in result:
        if row.doc_id is not None:
            assert row.fingerprint == f"{dict(prints)[row.doc_id]:016x}"
            assert row.component_id == expected[row.doc_id]
    assert len(set(expected.values())) < len(rows) - 5
    lone = [row for row in result if row.doc_id is None]
    assert lone[0].component_id == expected[len(rows) - 1]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 900), (None, 1)], "a long, b long"))
    found = {r.node: r.root for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900}


def test_empty_table(spark):
    assert simhash.near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
