"""Embeddings turned into uncorrelated components of variance one, from an exact covariance.

Vector entries are put on an integer grid, so their sums and products over all distinct vectors are
exact integers, whatever the order in which tasks add them.  The scatter matrix's characteristic
polynomial and its roots are exact as well (see ``polynomials``); only finished components are rounded.
Primes and components are each their own task.  The driver holds a few matrices of the vectors'
width squared, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import polynomials
from rentwise.llm.frames import saved
from rentwise.sources.tables import read_table

COMPONENTS = 16
#: Grid steps for each unit of a vector's entries.
STEPS = 64

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double"


@dataclass
class Whitening:
    """What turns grid vectors of one width into whitened components."""

    rows: int
    totals: np.ndarray  # exact sums of each entry over the distinct vectors
    basis: np.ndarray  # a column for each component, scaled for ``deviations``
    explained: np.ndarray

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """``rows`` times each vector's distance from the mean, exact: in Python's integers if 64 bits may not do."""
        largest = self.rows * max(int(points.max(initial=0)), -int(points.min(initial=0))) + max(map(abs, self.totals))
        kind = np.int64 if len(self.totals) * largest**2 < 1 << 63 else object
        return self.rows * points.astype(kind) - self.totals.astype(kind)

    def components(self, deviations: np.ndarray) -> np.ndarray:
        return deviations.astype(float) @ self.basis


def on_grid(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vec_id``, ``width`` and ``points``, the grid steps below each entry; only whole, finite vectors."""
    entries = F.col("embedding").cast("array<double>")
    fine = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(entries) > 0)
    points = F.transform(entries, lambda x: F.floor(x * steps))
    return vectors.where(F.coalesce(fine, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("width"), points.alias("points"))


def by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each width in a batch, and their points as a matrix."""
    widths = batch["width"].to_numpy()
    for width in np.unique(widths).tolist():
        rows = batch.take(pa.array(np.flatnonzero(widths == width)))
        yield width, rows, rows["points"].flatten().to_numpy().reshape(-1, width)


def limb_products(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Matrices whose sum, each times ``2**(16 * power)``, is ``points.T @ points``, exact for up to a million rows."""
    limbs = []
    while points.max(initial=0) >= 1 << 15 or points.min(initial=0) < -(1 << 15):
        limbs.append((points & 0xFFFF).astype(float))
        points = points >> 16
    limbs.append(points.astype(float))
    for i, left in enumerate(limbs):
        for j, right in enumerate(limbs):
            yield i + j, (left.T @ right).astype(np.int64)


def product_sums(grid: DataFrame) -> dict[int, np.ndarray]:
    """For each width, the sums of all products of two entries, the last of which is always one."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for width, _, points in by_width(batch):
                for power, product in limb_products(np.column_stack([points, np.ones(len(points), np.int64)])):
                    sums[width, power] = sums.get((width, power), 0) + product
        for (width, power), total in sums.items():
            size = total.size
            yield pa.RecordBatch.from_pydict({"width": np.full(size, width, np.int32), "power": np.full(size, power, np.int32), "place": np.arange(size, dtype=np.int32), "total": total.ravel()})

    parts = grid.select("width", "points").mapInArrow(part, "width int, power int, place int, total long")
    found: dict[int, np.ndarray] = {}
    for row in parts.groupBy("width", "power", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect():
        sums = found.setdefault(row.width, np.zeros((row.width + 1) ** 2, object))
        sums[row.place] += int(row.total) << 16 * row.power
    return {width: sums.reshape(width + 1, width + 1) for width, sums in found.items()}


def characteristic_polynomials(spark: SparkSession, matrices: dict[int, np.ndarray]) -> dict[int, list[int]]:
    """The polynomial of each matrix, by width; each prime's remainders are one row of work."""
    asked = [(width, prime) for width, matrix in matrices.items() for prime in polynomials.primes_for(polynomials.coefficient_bits(matrix))]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomials.polynomial_modulo(matrices[row["width"]], row["prime"]) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["width"], batch["prime"], pa.array(found, pa.list_(pa.int64()))], names=["width", "prime", "remainders"])

    remainders: dict[int, dict[int, list[int]]] = {width: {} for width in matrices}
    for row in spark.createDataFrame(asked, "width int, prime long").mapInArrow(reduce, "width int, prime long, remainders array<long>").collect():
        remainders[row.width][row.prime] = row.remainders
    return {width: polynomials.from_remainders(found) for width, found in remainders.items()}


def fit_whitening(fit_list: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each width of ``fit_list``, whose rows count once each."""
    spark, sums = fit_list.sparkSession, product_sums(fit_list)
    # rows times rows times the covariance
    matrices = {width: total[-1, -1] * total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) for width, total in sums.items()}
    matrices = {width: matrix for width, matrix in matrices.items() if matrix.any()}
    if not matrices:
        return {}
    found = characteristic_polynomials(spark, matrices)
    asked = [(width, i + 1) for width in matrices for i in range(min(components, polynomials.roots_above(found[width], 0, 0)))]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = matrices[row["width"]]
                low, scale, above, count = polynomials.isolated_root(found[row["width"]], row["component"])
                with localcontext() as context:
                    context.prec = polynomials.DIGITS
                    value = Decimal(2 * low + 1) / (1 << scale + 1)
                    vector = polynomials.eigenvectors(matrix, value, count)[:, row["component"] - above - 1]
                    vector *= 1 if max(vector, key=abs) > 0 else -1
                    vector, share = (vector / value.sqrt()).astype(float), float(value / int(matrix.trace()))
                yield pa.RecordBatch.from_pylist([row | {"vector": vector, "explained": share}])

    solved = spark.createDataFrame(asked, "width long, component long").mapInArrow(solve, "width long, component long, vector array<double>, explained double")
    parts: dict[int, list] = {width: [] for width in matrices}
    for row in sorted(solved.collect()):
        parts[row.width].append(row)
    return {
        width: Whitening(int(sums[width][-1, -1]), sums[width][-1, :-1], np.column_stack([r.vector for r in rows]), np.array([r.explained for r in rows]))
        for width, rows in parts.items()
    }


def identity_errors(fit_list: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """For each width, how far the covariance of the whitened ``fit_list`` is from the identity, at most."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, _, points in by_width(batch):
                if width in models:
                    white = models[width].components(models[width].deviations(points))
                    white = np.column_stack([white, np.ones(len(white))])
                    products = (white.T @ white).ravel()
                    yield pa.RecordBatch.from_pydict({"width": np.full(len(products), width, np.int32), "place": np.arange(len(products), dtype=np.int32), "total": products})

    totals: dict[int, np.ndarray] = {width: np.zeros((model.basis.shape[1] + 1) ** 2) for width, model in models.items()}
    parts = fit_list.select("width", "points").mapInArrow(part, "width int, place int, total double")
    for row in parts.groupBy("width", "place").agg(F.sum("total").alias("total")).collect():
        totals[row.width][row.place] = row.total
    errors = {}
    for width, model in models.items():
        means = totals[width].reshape(model.basis.shape[1] + 1, -1) / model.rows
        covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])  # the means are zero but for rounding
        errors[width] = float(np.abs(covariance - np.eye(len(covariance))).max())
    return errors


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """A row for each vector and each of the ``components`` directions of largest variance.

    Columns: ``vec_id``, ``component`` from 1, ``n`` (distinct grid vectors, on which all is fitted),
    ``deviation`` (squared distance from the mean, times ``n`` squared; null if beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``.

    Vectors that are null or empty, or hold null or non-finite entries, take no part.  Repeated vectors
    count once in the fit but are all returned, under a null id, too.  Each width is fitted on its own.
    Directions without variance can't be whitened and are left out, so a single vector gives no rows.
    """
    grid = on_grid(vectors, steps)
    fit_list = saved(grid.select("width", "points").distinct(), "distinct-vectors")
    models = fit_whitening(fit_list, components)
    errors = identity_errors(fit_list, models) if models else {}

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows, points in by_width(batch):
                if width not in models:
                    continue
                model = models[width]
                apart = model.deviations(points)
                size = model.basis.shape[1]
                squares = [x if x < 1 << 63 else None for x in (apart**2).sum(axis=1).tolist()]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": rows["vec_id"].take(pa.array(np.repeat(np.arange(len(rows)), size))),
                    "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows)),
                    "n": np.full(len(rows) * size, model.rows),
                    "deviation": pa.array(squares, pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), size))),
                    "whitened": model.components(apart).ravel(),
                    "explained": np.tile(model.explained, len(rows)),
                    "identity_error": np.full(len(rows) * size, errors[width]),
                })

    return grid.mapInArrow(whiten, f"{RESULT}, identity_error double")


def run_whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The sixteen largest components of every embedding."""
    return whitened_vectors(read_table(spark, base, "embeddings"))
