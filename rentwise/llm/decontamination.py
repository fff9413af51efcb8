"""Benchmark passages in documents, also with small changes.

The q-gram lemma: an item of ``m`` bytes and a passage ``e`` edits away share at least
``m + 1 - q - q * e`` of their strings of ``q`` bytes.  The shared strings lie on neighbouring
diagonals (place in the document less place in the item), as each edit moves the diagonal by one
at most.  So shared strings are counted in overlapping bands of diagonals; only bands that reach
the bound are aligned, and only alignments within the edit budget count.

Letters A to Z are compared in lower case and all other ASCII characters but digits as spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.frames import saved, text_groups
from rentwise.llm.grams import PLAIN, GramSet, grams, in_parts, joined
from rentwise.sources.tables import read_table

Q = 8
#: Edits allowed for each byte of an item.
EDIT_SHARE = 0.1
#: Bytes of benchmark text that are sent to the executors at once.
BLOCK_BYTES = 32 << 20
MATCH_TYPE = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"


@dataclass
class BenchmarkIndex:
    """The q-grams of a block of items, and where in which item each occurs."""

    ids: list[int | None]
    items: list[bytes]

    def __post_init__(self) -> None:
        lengths = np.array([len(item) for item in self.items], np.int64)
        self.lengths = lengths
        # items without a q-gram, which only a text of nothing else matches
        self.short: dict[bytes, list[int]] = {}
        for i in np.flatnonzero(lengths < Q).tolist():
            self.short.setdefault(self.items[i], []).append(i)
        # at least one shared q-gram must remain to be found
        self.budgets = np.minimum((EDIT_SHARE * lengths).astype(np.int64), (lengths - Q) // Q)
        self.budgets = np.maximum(self.budgets, 0)
        self.bounds = lengths + 1 - Q - Q * self.budgets
        found = [grams(np.frombuffer(item + b" " * Q, np.uint8), 0, max(0, len(item) + 1 - Q), Q) for item in self.items]
        every = np.concatenate(found) if found else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(self.items)), [len(x) for x in found])
        place = np.concatenate([np.arange(len(x)) for x in found]) if found else owner
        order = np.argsort(every, kind="stable")
        self.set = GramSet(every)
        self.owner, self.place = owner[order], place[order]
        self.first = np.append(np.searchsorted(every[order], self.set.keys), len(every))

    def bands(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items, and the diagonals at which bands begin, that share enough q-grams with ``data``."""
        kinds, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, gram in self.set.find(data, Q):
            copies = self.first[gram + 1] - self.first[gram]
            entry = np.repeat(self.first[gram] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
            kinds.append(self.owner[entry])
            cells.append((np.repeat(at, copies) - self.place[entry]) // (self.budgets[kinds[-1]] + 1))
        span = len(data) + 2 + int(self.lengths.max(initial=0))
        shift = int(self.lengths.max(initial=0)) + 1
        keys, counts = np.unique(np.concatenate(kinds) * (2 * span) + np.concatenate(cells) + shift, return_counts=True)
        # a band is two neighbouring cells wide and begins at each cell, or just before it
        begins = np.unique(np.concatenate([keys, keys - 1]))
        total = np.zeros(len(begins), np.int64)
        for step in (0, 1):
            at = np.minimum(np.searchsorted(keys, begins + step), max(0, len(keys) - 1))
            total += np.where(keys[at] == begins + step, counts[at], 0) if len(keys) else 0
        kind, cell = np.divmod(begins, 2 * span)
        enough = total >= self.bounds[kind] if len(kind) else np.zeros(0, bool)
        return kind[enough], (cell[enough] - shift) * (self.budgets[kind[enough]] + 1)


def aligned_end(item: bytes, text: bytes, budget: int, slack: int) -> tuple[int, int] | None:
    """The fewest edits that turn ``item`` into a part of ``text`` that begins in its first ``slack`` bytes.

    Returns the edits and where that part ends, or None beyond the budget.  Only cells within
    ``budget`` of a possible start's diagonal are filled.
    """
    width = slack + 2 * budget + 1
    padded = np.frombuffer(b"\0" * budget + text + b"\0" * (len(item) + width), np.uint8)
    far = len(item) + width
    column = np.arange(width)
    row = np.where((column >= budget) & (column < budget + slack), 0, far)
    for i, letter in enumerate(item):
        changed = row + (padded[i : i + width] != letter)
        dropped = np.append(row[1:], far) + 1
        row = np.minimum(changed, dropped)
        row = np.minimum.accumulate(row - column) + column
        if row.min() > budget:
            return None
    ends = column + len(item) - budget
    row = np.where((ends >= 0) & (ends <= len(text)), row, far)
    best = int(row.argmin())
    return (int(row[best]), int(ends[best])) if row[best] <= budget else None


def find_items(texts: list[str], index: BenchmarkIndex) -> Iterator[list[tuple[int | None, int, int, int]]]:
    """For each text, the items in it: id, start and end in characters, and edits."""
    raw = [text.encode() for text in texts]
    for _, part in in_parts(raw):
        plain = [text.translate(PLAIN) for text in part]
        data, starts = joined(plain)
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        for kind, begin in zip(*(x.tolist() for x in index.bands(data))):
            item, budget = index.items[kind], int(index.budgets[kind])
            # the middle of the band's middle passage lies in the passage, hence in its text
            owner = int(np.searchsorted(starts, begin + budget + 1 + len(item) // 2, "right")) - 1
            if not 0 <= owner < len(plain):
                continue
            text, low = plain[owner], max(0, begin - int(starts[owner]))
            region = text[low : begin - int(starts[owner]) + 2 * budget + 2 + len(item) + budget]
            exact = region.find(item)
            if exact >= 0:
                found.setdefault(owner, []).append((kind, low + exact, low + exact + len(item), 0))
            elif hit := aligned_end(item, region, budget, 2 * budget + 2):
                back = aligned_end(item[::-1], region[: hit[1]][::-1], hit[0], 1)
                found.setdefault(owner, []).append((kind, low + hit[1] - back[1], low + hit[1], hit[0]))
        for i, text in enumerate(plain) if index.short else ():
            whole = text.strip()
            start = text.find(whole)
            found.setdefault(i, []).extend((kind, start, start + len(whole), 0) for kind in index.short.get(whole, ()))
        for i, text in enumerate(part):
            yield [(index.ids[kind], len(text[:start].decode(errors="ignore")), len(text[:end].decode(errors="ignore")), edits) for kind, start, end, edits in _without_overlaps(found.get(i, []))]


def _without_overlaps(hits: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of an item's overlapping hits, the one with the fewest edits."""
    kept: list[tuple[int, int, int, int]] = []
    for hit in sorted(set(hits), key=lambda x: (x[3], x[0], x[1])):
        if all(hit[0] != other[0] or hit[2] <= other[1] or other[2] <= hit[1] for other in kept):
            kept.append(hit)
    return sorted(kept, key=lambda x: (x[1], x[0]))


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[BenchmarkIndex]:
    """The items in blocks whose size is checked before they are sent out; most benchmarks are one.

    Items that hold nothing once normalised are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        plain = [(row.item_id, row.text.encode().translate(PLAIN).strip()) for row in rows]
        plain = [(i, text) for i, text in plain if text]
        yield BenchmarkIndex([i for i, _ in plain], [text for _, text in plain])


def benchmark_matches(index: BenchmarkIndex, text: Column | str = "text") -> Column:
    """The array of items of one block in a text; null counts as the empty text."""

    @F.arrow_udf(MATCH_TYPE)
    def match(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
        rows = [[dict(zip(("item_id", "start", "end", "edits"), hit)) for hit in hits] for _, texts in text_groups(column) for hits in find_items(texts, index)]
        return pa.array(rows, kind)

    return match(text)


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` for each benchmark item in each document.

    ``start`` and ``end`` count characters of the document; ``edits`` counts changed bytes, a tenth
    of the item's length at most.  An item of fewer than eight bytes, such as "yes", is found only where it
    is the whole text.  Repeated documents give repeated rows; null and empty texts and
    items match nothing.  A benchmark of several blocks is matched one block at a time.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = []
    for index in benchmark_blocks(benchmark):
        if parts:
            parts[-1] = saved(parts[-1], "benchmark-matches")
        parts.append(documents.select("doc_id", F.inline(benchmark_matches(index))))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item is found."""
    for index in benchmark_blocks(benchmark):
        documents = documents.where(F.size(benchmark_matches(index)) == 0)
    return documents


def run_contaminated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item in every document."""
    return contaminated_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
