"""Exact polynomials against their definition, and whitening against plain eigenvectors."""

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from rentwise.llm import polynomials, whitening


def polynomial_of(matrix):
    """The characteristic polynomial from traces of powers."""
    size = len(matrix)
    found, power = [1], np.eye(size, dtype=int).astype(object)
    for k in range(1, size + 1):
        power = matrix @ power
        found.append(-power.trace() // k)
        power = power + found[-1] * np.eye(size, dtype=int).astype(object)
    return found


def exact_polynomial(matrix):
    primes = polynomials.primes_for(polynomials.coefficient_bits(matrix))
    return polynomials.from_remainders({p: polynomials.polynomial_modulo(matrix, p).tolist() for p in primes})


@pytest.mark.parametrize("size,rank", [(1, 1), (2, 2), (7, 7), (7, 3), (12, 12)])
def test_polynomials_equal_their_definition(size, rank):
    dice = np.random.default_rng(size + rank)
    rows = (dice.integers(-99, 99, (20, rank)) @ dice.integers(-3, 3, (rank, size))).astype(object)
    matrix = rows.T @ rows
    found = exact_polynomial(matrix)
    assert found == polynomial_of(matrix)
    assert polynomials.roots_above(found, 0, 0) == np.linalg.matrix_rank(matrix.astype(float))


def test_repeated_roots_get_orthogonal_vectors():
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn @ np.diag(np.array([9, 4, 9, 0], object)) @ turn.T  # eigenvalues 36, 36, 16, 0
    found = exact_polynomial(matrix)
    roots = [polynomials.isolated_root(found, k) for k in (1, 2, 3)]
    assert [(above, count) for *_, above, count in roots] == [(0, 2), (0, 2), (2, 1)]
    assert [round(float(Fraction(low, 1 << scale)), 9) for low, scale, *_ in roots] == [36, 36, 16]
    vectors = polynomials.eigenvectors(matrix, Decimal(36), 2).astype(float)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(2), atol=1e-15)
    np.testing.assert_allclose(matrix.astype(float) @ vectors, 36 * vectors, atol=1e-13)


def made_up(dice, rows=400, width=20):
    return (dice.normal(size=(rows, 6)) @ dice.normal(size=(6, width)) + dice.normal(size=(rows, width)) * 0.3).astype(np.float32)


SCHEMA = "vec_id long, embedding array<float>, component string"


def test_whitening_equals_plain_eigenvectors(spark):
    vectors = made_up(np.random.default_rng(3))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9001, None, "x"), (9002, [], "x"), (9003, [1.0, None] * 10, "x"), (9004, [float("nan")] * 20, "x"), (9005, [float("inf")] + [0.0] * 19, "x")]
    odd += [(9006 + i, vectors[0].tolist(), "x") for i in range(50)] + [(None, vectors[1].tolist(), "x"), (9900, [1.0, 2.0], "x")]
    found = whitening.whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA), components=8).toPandas()

    grid = np.floor(vectors.astype(float) * 64) + 1_000_000  # a shift of the grid changes nothing
    n, total = len(grid), grid.sum(axis=0)
    apart = grid - total / n
    values, directions = np.linalg.eigh(apart.T @ apart / n)
    expected = apart @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(found) == 8 * (n + 51) and (found.n == n).all()
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-12
    plain = found[found.vec_id < 9000].sort_values(["vec_id", "component"])
    got = plain.whitened.to_numpy().reshape(n, 8)
    np.testing.assert_allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    np.testing.assert_allclose(plain.explained[:8], (values / values.sum())[::-1][:8])
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, total)) for row in grid]
    assert plain.deviation[::8].tolist() == exact


def test_sums_are_exact_for_any_size_of_entry(spark):
    dice = np.random.default_rng(4)
    vectors = [(dice.integers(-9, 9, 3) * 10.0 ** dice.integers(0, 15, 3)).tolist() for _ in range(60)]
    grid = whitening.on_grid(spark.createDataFrame([(1, v, "x") for v in vectors], "vec_id long, embedding array<double>, component string"))
    points = np.array([[int(x) * 64 for x in v] + [1] for v in vectors], object)
    assert (whitening.product_sums(grid)[3] == points.T @ points).all()
    found = whitening.whitened_vectors(spark.createDataFrame([(1, v, "x") for v in vectors], "vec_id long, embedding array<double>, component string"))
    assert found.where("identity_error < 1e-9").count() == 180


def test_each_width_is_fitted_alone_and_flat_directions_are_left_out(spark):
    rows = [(i, [float(i), 7.0], "x") for i in range(5)] + [(10 + i, [float(i % 2), 0.0, i / 4], "x") for i in range(8)] + [(99, [1.0], "x")]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert found.groupby("n").component.max().to_dict() == {5: 1, 8: 2}
    assert sorted(found[found.n == 5].vec_id) == [0, 1, 2, 3, 4]


def test_empty_table(spark):
    assert whitening.whitened_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
