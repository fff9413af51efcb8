"""Vantage-point trees against brute force, with ties, hot vectors and odd rows."""

import numpy as np

from rentwise.llm import neighbours


def brute(rows, query_ids, k):
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    found = []
    for q in sorted({i for i, _ in good} & set(query_ids)):
        own = np.array(min(v.tolist() for i, v in good if i == q))
        near = sorted((float(np.sqrt(((v - own) ** 2).sum())), i) for i, v in good if i != q and len(v) == len(own))
        found += [(q, rank, i, score) for rank, (score, i) in enumerate(near[:k], 1)]
    return found


def made_up(n=700, seed=1):
    dice = np.random.default_rng(seed)
    rows = [(int(i), dice.normal(size=6).round(2).tolist()) for i in range(n)]
    rows += [(n + i, [0.5] * 6) for i in range(250)] + [(5000 + i, [float(i), 1.0]) for i in range(3)]
    odd = [(9001, None), (9002, [0.0] * 6), (9003, [1.0, None] * 3), (9004, [float("nan")] + [1.0] * 5), (9005, [float("inf")] + [1.0] * 5), (None, [1.0] * 6), (9006, [])]
    return rows + odd + [rows[3], rows[20], (20, [9.0] * 6)]


def test_factor_one_equals_brute_force(spark):
    rows = made_up()
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    query_ids = [i for i, _ in rows if i is not None and i % 10 == 0]
    found = neighbours.nearest_vectors(frame, frame.where("vec_id % 10 = 0"), shard_rows=200).collect()
    expected = brute(rows, query_ids, 10)
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found)
    assert [x[:3] for x in found] == [x[:3] for x in expected]
    np.testing.assert_allclose([x[3] for x in found], [x[3] for x in expected], rtol=1e-12)


def test_larger_factors_compare_less_and_keep_most(monkeypatch):
    dice = np.random.default_rng(2)
    vectors = dice.normal(size=(4000, 4))
    ids = np.arange(4000)
    order, nodes = neighbours.build_tree(vectors)
    compared, count = neighbours.distances, []
    monkeypatch.setattr(neighbours, "distances", lambda a, b: count.append(len(a) * len(b)) or compared(a, b))
    results = []
    for factor in (1.0, 2.0):
        count.clear()
        tree = neighbours.TreeSearch(ids[order], vectors[order], nodes, factor)
        results.append((tree.nearest(ids[:200], vectors[:200], 10)[1], sum(count)))
    (exact, exact_cost), (fast, fast_cost) = results
    assert fast_cost < exact_cost < 200 * 4000 / 2
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, fast)]) >= 0.9


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(empty, empty).collect() == []
