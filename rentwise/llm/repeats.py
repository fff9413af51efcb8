"""Long byte strings that occur more than once in a corpus, found with a run-length index.

Every string of ``LENGTH`` bytes holds an anchor: the place of its smallest hash of ``GRAM`` bytes.
Equal strings have equal anchors at the same offset, so only strings around one anchor hash need to
be compared.  Neighbouring strings with one anchor form a slice.  Slices that are equal as a whole are
settled by counting, whether two or a third of the corpus hold them.  One copy of each remaining
slice that shares its anchor hash with others is cut to the strings whose middle also lies in another
one, and these go into an index: a Burrows-Wheeler transform kept as runs, with common prefix lengths
sampled at run ends only.  Streamed along the text, these give the matching statistics of every
position, and all matches of full length are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.frames import saved, utf8_of
from rentwise.sources.tables import read_table

LENGTH = 400
GRAM = 32
WINDOW = LENGTH - GRAM + 1
SEGMENT = 1 << 20
#: Bytes of slices that are indexed together; a group of slices with one anchor is never divided.
INDEX_BYTES = 2 << 20
#: Neighbouring strings that are judged together by the bytes they have in common.
NEIGHBOURS = 24

_dice = np.random.default_rng(11)
_ODD = _dice.integers(1, 1 << 63, 6, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _dice.integers(1, 1 << 63, 256, np.uint64)
_PLACE = np.uint64((1 << 24) - 1)


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, np.uint64(base))
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(int(_ODD[4]), SEGMENT + LENGTH + 1)
_DOWN = _powers(pow(int(_ODD[4]), -1, 1 << 64), SEGMENT + LENGTH + 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``GRAM`` bytes from each position on."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray((len(data),), "<u8", padded, 0, (1,))
    grams = len(data) - GRAM + 1
    hashes = sum((words[8 * i : 8 * i + grams] * _ODD[i] for i in range(1, 4)), words[:grams] * _ODD[0])
    return (hashes ^ (hashes >> np.uint64(29))) * _ODD[5]


def anchored_slices(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """All slices of up to ``SEGMENT`` strings: anchor hash, digest, first start and last start.

    The digest covers the slice's bytes and where its anchor lies in it.
    """
    count = len(data) - LENGTH + 1
    hashes = gram_hashes(data)
    keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.append(keys, np.full(-len(keys) % WINDOW, np.iinfo(np.uint64).max)).reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:count], ahead[WINDOW - 1 : WINDOW - 1 + count]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], count) - 1
    anchor = anchor[first]
    sums = np.append(np.uint64(0), np.cumsum(_BYTE[data] * _UP[: len(data)], dtype=np.uint64))
    digest = (sums[last + LENGTH] - sums[first]) * _DOWN[first]
    digest = (digest ^ (digest >> np.uint64(31))) * _ODD[0] + (anchor - first).astype(np.uint64) * _ODD[1] + (last - first).astype(np.uint64) * _ODD[2]
    return hashes[anchor].view(np.int64), digest.view(np.int64), first, last


def suffix_order(data: np.ndarray) -> np.ndarray:
    """All suffixes in order, by prefix doubling; a suffix that is the start of another comes first."""
    padded = np.append(data, np.zeros(8, np.uint8))
    keys = np.ndarray((len(data),), ">u8", padded, 0, (1,)).astype(np.uint64)
    # seven bytes, then how many of them the suffix has: the last ones are shorter
    keys = (keys & ~np.uint64(255)) | np.minimum(np.arange(len(data), 0, -1), 7).astype(np.uint64)
    size, rank, order, places = 7, np.empty(len(data), np.int64), np.arange(len(data)), np.arange(len(data))
    while len(places):
        sort = np.argsort(keys)
        order[places] = order[places][sort]
        changed = np.append(True, keys[sort][1:] != keys[sort][:-1])
        # a suffix ranks where those that equal it so far begin; only suffixes with equals are sorted again
        rank[order[places]] = np.maximum.accumulate(np.where(changed, places, 0))
        places = places[~(changed & np.append(changed[1:], True))]
        after = order[places] + size
        keys = rank[order[places]] * (len(data) + 1) + np.where(after < len(data), rank[np.minimum(after, len(data) - 1)] + 1, 0)
        size *= 2
    return order


def common_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many bytes two positions have in common, for many pairs."""
    padded = np.append(data, np.zeros(16, np.uint8))
    limit = len(data) - np.maximum(left, right)
    words = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    length, open_pairs = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(open_pairs):
        at = length[open_pairs]
        apart = words[left[open_pairs] + at] ^ words[right[open_pairs] + at]
        lowest = apart & (~apart + np.uint64(1))
        same = np.where(apart == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8)
        length[open_pairs] = np.minimum(limit[open_pairs], at + same)
        open_pairs = open_pairs[(same == 8) & (at + 8 < limit[open_pairs])]
    return length


def repeated_starts(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each position, whether its next ``length`` bytes also start elsewhere in ``data``.

    Within a run of the transform, a suffix and its neighbour both follow the same byte, so their
    common prefix is one shorter than that of the suffixes one byte earlier.  So common prefixes
    are compared at run starts only and counted down along the text from there.
    """
    order = suffix_order(data)
    transform = np.where(order > 0, data[order - 1].astype(np.int64), -1)
    run_starts = np.flatnonzero(np.diff(transform, prepend=-2) != 0)
    run_starts = np.union1d(run_starts, np.flatnonzero(order == 0) + 1)
    run_starts = run_starts[(run_starts > 0) & (run_starts < len(order))]
    reach = np.full(len(data), -1, np.int64)
    reach[order[run_starts]] = order[run_starts] + common_prefix(data, order[run_starts], order[run_starts - 1])
    shared = np.maximum.accumulate(reach) - np.arange(len(data))
    shared[order[0]] = 0
    enough = shared[order] >= length
    found = np.zeros(len(data), bool)
    found[order[enough]] = True
    found[order[np.flatnonzero(enough) - 1]] = True
    return found


def indexed_repeats(slices: list[np.ndarray], length: int = LENGTH) -> list[np.ndarray]:
    """For each slice, which of its strings of ``length`` bytes also start elsewhere in the slices.

    A number in bytes that no UTF-8 text holds stands between slices, so no match crosses them.
    """
    parts, starts, at = [], [], 0
    for number, part in enumerate(slices):
        mark = np.array([0xFF, *(0xF8 + number // 7**digit % 7 for digit in range(8))], np.uint8)
        starts.append(at)
        parts += [part, mark]
        at += len(part) + len(mark)
    found = repeated_starts(np.concatenate(parts), length) if parts else np.zeros(0, bool)
    return [found[start : start + len(part) - length + 1] for start, part in zip(starts, slices)]


def comparable_starts(anchors: np.ndarray, slices: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each slice, the first and last of its strings that may also lie in another slice.

    Equal strings lie alike around their anchor.  ``NEIGHBOURS`` strings in a row have most bytes in
    common; if no other slice holds these bytes, none of the strings is repeated.  A slice without
    any string to compare has its last before its first.
    """
    sizes = np.array([len(part) for part in slices])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.concatenate(slices)
    anchor = np.flatnonzero(gram_hashes(data).view(np.int64) == np.repeat(anchors, sizes)[: len(data) - GRAM + 1])
    anchor = anchor[np.searchsorted(anchor, starts)]
    sums = np.append(np.uint64(0), np.cumsum(_BYTE[data] * _UP[np.arange(len(data)) - np.repeat(starts, sizes)], dtype=np.uint64))
    first, last = sizes.copy(), np.full(len(slices), -1)
    for near in range(0, WINDOW, NEIGHBOURS):
        far = min(near + NEIGHBOURS, WINDOW) - 1
        start, end = anchor - near, anchor - far + LENGTH
        held = np.flatnonzero((start >= starts) & (end <= ends))
        digest = (sums[end[held]] - sums[start[held]]) * _DOWN[start[held] - starts[held]]
        _, number, copies = np.unique(digest, return_inverse=True, return_counts=True)
        again = held[copies[number] > 1]
        first[again] = np.minimum(first[again], np.maximum(anchor - far - starts, 0)[again])
        last[again] = np.maximum(last[again], np.minimum(start - starts, sizes - LENGTH)[again])
    return first, last


def partial_repeats(anchors: np.ndarray, slices: list[np.ndarray]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """The number of each slice with strings that other slices hold too, and the runs of their starts."""
    first, last = (places.tolist() for places in comparable_starts(anchors, slices))
    compared = [i for i in range(len(slices)) if first[i] <= last[i]]
    for i, marked in zip(compared, indexed_repeats([slices[i][first[i] : last[i] + LENGTH] for i in compared])):
        if marked.any():
            yield i, [(first[i] + a, first[i] + b) for a, b in _runs(marked)]


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of each run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _key_columns() -> list:
    """What stands for a text in joins: equal texts lose the same bytes."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("key"), F.hash(text, F.length(text)).alias("key2")]


def _slice_table(texts: DataFrame) -> DataFrame:
    """A row for each slice of each text: anchor, digest, key, and first and last start."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_of(batch["text"])
            keys, keys2 = batch["key"].to_numpy(), batch["key2"].to_numpy()
            rows = []
            for i in np.flatnonzero(np.diff(bounds) >= LENGTH):
                for start in range(bounds[i], bounds[i + 1] - LENGTH + 1, SEGMENT):
                    part = data[start : min(start + SEGMENT + LENGTH - 1, bounds[i + 1])]
                    anchor, digest, first, last = anchored_slices(part)
                    same = np.full(len(first), 0)
                    rows.append((anchor, digest, same + keys[i], same + keys2[i], first + start - bounds[i], last + start - bounds[i]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], names=["anchor", "digest", "key", "key2", "first", "last"])

    return texts.mapInArrow(cut, "anchor long, digest long, key long, key2 long, first long, last long")


def _index_groups(rows: Iterator[dict]) -> Iterator[tuple[list[int], np.ndarray, list[np.ndarray]]]:
    """Digests, anchors and bytes of distinct slices of whole anchors, in groups of about ``INDEX_BYTES``."""

    def columns(group: dict[int, tuple[int, np.ndarray]]) -> tuple[list[int], np.ndarray, list[np.ndarray]]:
        return list(group), np.array([anchor for anchor, _ in group.values()]), [part for _, part in group.values()]

    group: dict[int, tuple[int, np.ndarray]] = {}
    size, anchor = 0, None
    for row in rows:
        if size >= INDEX_BYTES and row["anchor"] != anchor:
            yield columns(group)
            group, size = {}, 0
        anchor = row["anchor"]
        if row["digest"] not in group:
            group[row["digest"]] = anchor, np.frombuffer(row["bytes"], np.uint8)
            size += len(row["bytes"])
    if group:
        yield columns(group)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``key``, ``key2`` and ``spans``, the repeated bytes of each text that has any, overlaps included."""
    texts = documents.select(*_key_columns(), "text")
    slices = saved(_slice_table(texts), "anchored-slices")
    one = F.min(F.struct("key", "key2", "first", "last"))
    kinds = slices.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), one.alias("at"))
    kinds = saved(kinds, "slice-kinds")
    shared = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    whole = kinds.where("copies > 1").select("anchor", "digest", F.array(F.struct(F.lit(0).cast("long").alias("from"), F.lit(None).cast("long").alias("to"))).alias("parts"))

    wanted = kinds.join(shared, "anchor").select("anchor", "digest", "at.*").groupBy("key", "key2").agg(F.collect_list(F.struct("anchor", "digest", "first", "last")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_of(batch["text"])
            for i, wanted in enumerate(batch["wanted"]):
                rows = wanted.as_py()
                pieces = [data[bounds[i] + row["first"] : bounds[i] + row["last"] + LENGTH].tobytes() for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array([row[x] for row in rows], pa.int64()) for x in ("anchor", "digest")] + [pa.array(pieces, pa.binary())], names=["anchor", "digest", "bytes"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests, anchors, pieces in _index_groups(row for batch in batches for row in batch.to_pylist()):
            rows = [(digests[i], [{"from": a, "to": b} for a, b in runs]) for i, runs in partial_repeats(anchors, pieces)]
            if rows:
                kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], kind)], names=["digest", "parts"])

    pieces = texts.join(wanted, ["key", "key2"]).select("text", "wanted").mapInArrow(fetch, "anchor long, digest long, bytes binary")
    partly = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(index, "digest long, parts array<struct<from: long, to: long>>")
    found = saved(whole.select("digest", "parts").unionByName(partly), "repeated-parts")
    spans = slices.join(found, "digest").select("key", "key2", "first", "last", F.inline("parts"))
    start, end = F.col("first") + F.col("from"), F.coalesce(F.col("first") + F.col("to"), "last") + LENGTH
    return spans.select("key", "key2", F.struct(start.alias("start"), end.alias("end")).alias("span")).groupBy("key", "key2").agg(F.collect_set("span").alias("spans"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of 400 bytes which also starts anywhere else.

    Matches stay within a text but count within one, too, and may overlap.  For each input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` (of the rest)
    and ``kept``, the rest itself, which may begin or end within a character.  Null texts are empty;
    repeated rows are copies of each other and lose all they have from 400 bytes on.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_of(batch["text"])
            rows = []
            for i, spans in enumerate(batch["spans"]):
                text = data[bounds[i] : bounds[i + 1]]
                edges = np.zeros(len(text) + 1, np.int64)
                for span in spans.as_py() or ():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                kept = text[~gone].tobytes()
                rows.append((len(text), int(gone.sum()), len(_runs(gone)), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *_key_columns())
    joined = texts.join(repeated_spans(documents), ["key", "key2"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def run_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document, with its size and digest.

    Characters of which only some bytes are left show as U+FFFD in ``text``; the digest is of the bytes.
    """
    left = without_repeats(read_table(spark, base, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
