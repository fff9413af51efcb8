"""Nearest vectors by Euclidean distance, searched in vantage-point trees, one for each shard.

A tree halves its vectors by their distance from a vantage point, again and again.  By the
triangle inequality, a half whose distances from the vantage point lie far from the query's can't
hold a nearer vector and is skipped.  ``factor`` stretches that gap: 1 skips only what can't
matter, so the search is exact; larger factors skip more and may miss neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentwise.llm.frames import saved
from rentwise.sources.tables import read_table

SHARD_ROWS = 16_384
BLOCK_QUERIES = 512
LEAF_ROWS = 64
NEIGHBOURS = 10


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances of all queries to all vectors, from their differences."""
    apart = queries[:, None, :] - vectors[None, :, :]
    return np.sqrt(np.einsum("qvd,qvd->qv", apart, apart))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors in which each node is a range led by its vantage point, and the nodes.

    A node is ``start, stop, middle`` and the least and greatest distance from the vantage point in
    each half.  Halves are cut by position, so equal vectors don't unbalance the tree.
    """
    order, nodes, open_ranges = np.arange(len(vectors)), [], [(0, len(vectors))]
    while open_ranges:
        start, stop = open_ranges.pop()
        if stop - start <= LEAF_ROWS:
            continue
        rest = order[start + 1 : stop]
        away = distances(vectors[order[start]][None], vectors[rest])[0]
        by_distance = np.argsort(away, kind="stable")
        order[start + 1 : stop], away = rest[by_distance], away[by_distance]
        half = len(rest) // 2
        middle = start + 1 + half
        nodes.append((start, stop, middle, away[0], away[half - 1], away[half], away[-1]))
        open_ranges += [(start + 1, middle), (middle, stop)]
    return order, np.array(nodes, float).reshape(-1, 7)


class TreeSearch:
    """Searches one shard's tree for a block of queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, factor: float = 1.0):
        self.ids, self.vectors, self.factor = ids, vectors, factor
        self.nodes = {(int(n[0]), int(n[1])): n for n in nodes}

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` smallest distances and their ids for each query, ties to the smaller id; rest infinite."""
        self.query_ids, self.queries = query_ids, queries
        self.best = np.full((len(queries), k), np.inf)
        self.best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(self.ids):
            self._visit(0, len(self.ids), np.arange(len(queries)))
        return self.best, self.best_ids

    def _take(self, start: int, stop: int, active: np.ndarray) -> np.ndarray:
        """Compare the active queries with a range of vectors; returns their distances."""
        away = distances(self.queries[active], self.vectors[start:stop])
        ids = np.broadcast_to(self.ids[start:stop], away.shape)
        other = np.where(ids == self.query_ids[active][:, None], np.inf, away)
        better = np.flatnonzero(other.min(axis=1) <= self.best[active, -1])
        rows = active[better]
        every = np.hstack([self.best[rows], other[better]])
        every_ids = np.hstack([self.best_ids[rows], np.where(np.isinf(other[better]), np.iinfo(np.int64).max, ids[better])])
        first = np.lexsort((every_ids, every), axis=1)[:, : self.best.shape[1]]
        self.best[rows] = np.take_along_axis(every, first, 1)
        self.best_ids[rows] = np.take_along_axis(every_ids, first, 1)
        return away

    def _visit(self, start: int, stop: int, active: np.ndarray) -> None:
        if not len(active):
            return
        node = self.nodes.get((start, stop))
        if node is None:
            self._take(start, stop, active)
            return
        away = self._take(start, start + 1, active)[:, 0]
        middle = int(node[2])
        halves = ((start + 1, middle, node[3], node[4]), (middle, stop, node[5], node[6]))
        inside = away < (node[4] + node[5]) / 2
        for first, second, chosen in ((*halves, inside), (*halves[::-1], ~inside)):
            rows, far = active[chosen], away[chosen]
            for low, high, least, most in (first, second):
                gap = np.maximum(np.maximum(far - most, least - far), 0) * self.factor
                # rounding must not hide a neighbour at the very edge
                self._visit(low, high, rows[gap <= self.best[rows, -1] * (1 + 1e-9) + 1e-12])


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has finite components, none null and not all zero."""
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(F.coalesce(F.col("vec_id").isNotNull() & fine, F.lit(False))).withColumn("width", F.size("vector"))


def _packed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1)


def tree_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """One stored tree for each vector width and shard of about ``shard_rows`` rows, and the number of shards."""
    rows = _usable(vectors)
    shards = 1 + rows.count() // shard_rows
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        ids, data = _packed(table)
        by_id = np.argsort(ids, kind="stable")
        order, nodes = build_tree(data[by_id])
        order = by_id[order]
        return pa.table({
            "width": table["width"][:1], "shard": table["shard"][:1],
            "ids": [ids[order].tobytes()], "data": [data[order].tobytes()], "nodes": [nodes.tobytes()],
        })

    built = rows.groupBy("width", "shard").applyInArrow(build, "width int, shard int, ids binary, data binary, nodes binary")
    return saved(built, "vantage-point-trees"), shards


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = 1.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    Both tables have ``vec_id`` and ``embedding``.  Vectors that are null, zero, or hold null or
    non-finite components take no part, and only vectors of one width are compared.  A query is not
    its own neighbour, nor is any row of the same id; a query id with several vectors asks with the
    smallest.  Repeated rows are neighbours each.  Ties go to the smaller id.

    Queries go in blocks to every shard, whose best are then merged.
    """
    index, shards = tree_index(vectors, shard_rows)
    asked = _usable(queries).groupBy("width", "vec_id").agg(F.min("vector").alias("vector"))
    blocks = 1 + asked.count() // BLOCK_QUERIES

    def pack(table: pa.Table) -> pa.Table:
        ids, data = _packed(table)
        return pa.table({"width": table["width"][:1], "asked": [ids.tobytes()], "points": [data.tobytes()]})

    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    packed = asked.groupBy("width", "block").applyInArrow(pack, "width int, asked binary, points binary")
    packed = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                read = lambda name, kind: np.frombuffer(row[name], kind)
                tree = TreeSearch(read("ids", np.int64), read("data", float).reshape(-1, width), read("nodes", float).reshape(-1, 7), factor)
                ids = read("asked", np.int64)
                best, found = tree.nearest(ids, read("points", float).reshape(-1, width), k)
                query, place = np.nonzero(np.isfinite(best))
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found[query, place]), pa.array(best[query, place])], names=["query_id", "vec_id", "score"])

    found = packed.join(index, ["width", "shard"]).mapInArrow(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
