"""Tokens of two vocabularies laid side by side, and how often their ids meet in a corpus.

Both tokenizers cut the same bytes.  For each token's first byte, an as-of merge keyed by document
finds the other side's token that covers it; both directions together give every overlap.  Where
tokens of both sides end, a group ends.

Texts are tokenized once.  Their links are stored in chunks, as places in the chunk's own list of id
pairs.  Pairs are counted over the corpus, and only each chunk's pairs are looked up for the result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.byte_bpe import SPLIT_PATTERN, text_slices
from rentwise.llm.frames import bytes_by_place, from_bytes_by_place, saved, setting, small_batches, text_groups
from rentwise.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text that are merged at once, and about how many links share a list of pairs.
MERGE_CHARS = 1 << 19
CHUNK_LINKS = 1_000_000
#: Chunks, of megabytes each, that go to Python or come from a file at once.
CHUNKS_AT_ONCE = 2
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file, whose ids must follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    if any(model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] != 256 + i for i, pair in enumerate(model["merges"])):
        raise ValueError(f"ids in {path} do not follow its merges")
    # bytes that print as one visible Latin-1 character stand for themselves, the others follow from code 256 on
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(map(byte_of.__getitem__, token)): number for token, number in model["vocab"].items()}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor, number: int) -> bytes:
    """What a piece stands for; control pieces stand for nothing."""
    if pieces.is_control(number) or pieces.is_unknown(number):
        return b""
    piece = pieces.id_to_piece(number)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()


@dataclass
class AlignedPart:
    """Part of a text: its numbers of tokens and groups, its groups as text, and its links' ids."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    same: bool = True  # whether both sides' tokens give the text's bytes


class Aligner:
    """Tokenizes texts with both vocabularies and aligns the tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.bytes_a = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces_b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens_a = dict(zip(ranks.values(), ranks))
        self.tokens_b = [piece_bytes(self.pieces_b, i) for i in range(len(self.pieces_b))]
        self.width_a = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, number in ranks.items():
            self.width_a[number] = len(token)
        self.width_b = np.array([len(token) for token in self.tokens_b])
        # each id with what stands behind it: within a group, and at the end of its side
        a, b = range(len(self.width_a)), range(len(self.width_b))
        self.names = [f"{i}," for i in a] + [f"{i}|" for i in a] + [f"{i}," for i in b] + [f"{i};" for i in b]

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both sides and their numbers for texts that begin with a space; none where the bytes differ.

        Neither side has a token across a lone space between words, so each distinct word is tokenized once.
        """
        words = [LONE_SPACE.split(text[1:]) for text in texts]
        sizes = np.array([len(x) for x in words])
        codes, distinct = pd.factorize(np.array([word for x in words for word in x], object))
        found_a = [self.bytes_a.encode_ordinary(" " + word) for word in distinct]
        found_b = self.pieces_b.encode(distinct.tolist(), num_threads=1)
        same = np.array([
            b"".join(map(self.tokens_a.__getitem__, a)) == (" " + word).encode() == b"".join(map(self.tokens_b.__getitem__, b))
            for word, a, b in zip(distinct, found_a, found_b)
        ])
        same = np.logical_and.reduceat(same[codes], np.cumsum(sizes) - sizes)
        codes, number = codes[np.repeat(same, sizes)], np.repeat(np.arange(len(texts)), sizes)[np.repeat(same, sizes)]
        sides = []
        for found in (found_a, found_b):
            length = np.array([len(ids) for ids in found])
            first, times = np.cumsum(length) - length, length[codes]
            place = np.arange(times.sum()) + np.repeat(first[codes] - (np.cumsum(times) - times), times)
            sides += [np.fromiter(chain.from_iterable(found), np.int64)[place], np.bincount(number, times, len(texts)).astype(np.int64)]
        return *sides, same

    def align(self, texts: list[str]) -> list[AlignedPart]:
        """Align parts of texts, each of which begins with a space."""
        a, sizes_a, b, sizes_b, same = self._tokens(texts)
        end_a, end_b = np.cumsum(self.width_a[a]), np.cumsum(self.width_b[b])
        numbers = np.arange(len(texts))
        left = pd.DataFrame({"text": np.repeat(numbers, sizes_a), "start": end_a - self.width_a[a], "a": a})
        right = pd.DataFrame({"text": np.repeat(numbers, sizes_b), "start": end_b - self.width_b[b], "b": b})
        covered_a = pd.merge_asof(left, right, on="start", by="text")
        left["start_a"] = left["start"]
        covered_b = pd.merge_asof(right, left, on="start", by="text")
        covered_b = covered_b[covered_b["start_a"] < covered_b["start"]]  # equal starts are linked already
        links = pd.concat([covered_a[["text", "a", "b"]], covered_b[["text", "a", "b"]]]).sort_values("text", kind="stable")
        pairs = links["a"].to_numpy() << 32 | links["b"].to_numpy()

        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        # a group's own tokens stand behind those of all earlier groups, side A before side B
        place_a = np.arange(len(a)) + np.append(0, np.searchsorted(end_b, ends, "right"))[group_a]
        place_b = np.arange(len(b)) + np.searchsorted(end_a, ends, "right")[group_b]
        names = np.empty(len(a) + len(b), np.int64)
        names[place_a] = a + len(self.width_a) * (ends[group_a] == end_a)
        names[place_b] = 2 * len(self.width_a) + b + len(self.width_b) * (ends[group_b] == end_b)

        borders = np.append(0, np.cumsum(sizes_a + sizes_b))
        last_group = np.searchsorted(ends, np.append(0, end_a)[np.cumsum(sizes_a)], "right")
        last_link = np.searchsorted(links["text"].to_numpy(), numbers, "right")
        return [
            AlignedPart(
                int(sizes_a[i]), int(sizes_b[i]), int(last_group[i] - (last_group[i - 1] if i else 0)),
                "".join(map(self.names.__getitem__, names[borders[i] : borders[i + 1]].tolist()))[:-1],
                pairs[last_link[i - 1] if i else 0 : last_link[i]], bool(same[i]),
            )
            for i in numbers
        ]


_aligners: dict[str, Aligner] = {}


def _aligner(ranks: dict[bytes, int], model: bytes, key: str) -> Aligner:
    """One aligner for each pair of vocabularies and Python worker."""
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(ranks, model)
    return _aligners[key]


class _Chunk:
    """Aligned documents with a common list of id pairs."""

    def __init__(self, number: int):
        self.number, self.size, self.links = number, 0, []
        self.columns: dict[str, list] = {name: [] for name in ("ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}

    def add(self, doc_id: int | None, parts: list[AlignedPart]) -> None:
        """Add a document; it has no tokens if any part's bytes differ."""
        parts = parts if all(part.same for part in parts) else []
        digest = hashlib.sha256()
        for i, part in enumerate(parts):
            digest.update((";" if i else "").encode() + part.groups.encode())
        links = [part.pairs for part in parts]
        total = lambda name: sum(getattr(part, name) for part in parts)
        row = (doc_id, total("n_a"), total("n_b"), total("n_groups"), sum(map(len, links)), digest.hexdigest() if parts else "")
        for column, value in zip(self.columns.values(), row):
            column.append(value)
        self.links += links
        self.size += 1 + row[4]

    def batch(self) -> pa.RecordBatch:
        places, pairs = pd.factorize(np.concatenate(self.links) if self.links else np.zeros(0, np.int64))
        row = {"chunk": self.number} | self.columns
        row |= {"links": bytes_by_place(places.astype(np.int32)), "pairs": pairs, "counts": np.bincount(places, minlength=len(pairs))}
        return pa.RecordBatch.from_pylist([row], schema=_CHUNK_ARROW)


_LONGS = pa.list_(pa.int64())
_CHUNK_ARROW = pa.schema([
    ("chunk", pa.int64()), ("ids", _LONGS), ("n_a", _LONGS), ("n_b", _LONGS), ("n_groups", _LONGS), ("n_links", _LONGS),
    ("groups_sha256", pa.list_(pa.string())), ("links", pa.binary()), ("pairs", _LONGS), ("counts", _LONGS),
])
CHUNK = (
    "chunk long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, links binary, pairs array<long>, counts array<long>"
)


def aligned_chunks(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """All documents aligned, many to a row; the vocabularies are sent to each executor once."""
    with open(piece_file, "rb") as file:
        model = file.read()
    ranks = byte_level_ranks(byte_file)
    vocabularies = documents.sparkSession.sparkContext.broadcast((ranks, model, hashlib.sha256(repr(ranks).encode() + model).hexdigest()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(*vocabularies.value), _Chunk(TaskContext.get().partitionId() << 32)
        waiting: list[tuple[int | None, list[AlignedPart]]] = []  # documents, some of whose parts are not aligned yet
        parts: list[tuple[list[AlignedPart], str]] = []

        def align_parts() -> None:
            for (document, _), part in zip(parts, aligner.align([text for _, text in parts])):
                document.append(part)
            parts.clear()

        def close_documents() -> None:
            for doc_id, found in waiting:
                chunk.add(doc_id, found)
            waiting.clear()

        size = 0
        for batch in batches:
            texts = (text for _, group in text_groups(batch["text"]) for text in group)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
                waiting.append((doc_id, []))
                for part in text_slices(" " + text) if text else ():
                    parts.append((waiting[-1][1], part))
                    size += len(part)
                    if size >= MERGE_CHARS:
                        align_parts()
                        size = 0
                if not parts:
                    close_documents()
                if chunk.size >= CHUNK_LINKS:
                    yield chunk.batch()
                    pa.default_memory_pool().release_unused()
                    chunk = _Chunk(chunk.number + 1)
        if parts:
            align_parts()
        close_documents()
        yield chunk.batch()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with small_batches(documents.sparkSession):
        return saved(rows.mapInArrow(align, CHUNK), "aligned-tokens")


def pair_counts(chunks: DataFrame) -> DataFrame:
    """``pair`` (side A's id in the upper half), ``count`` of its links, and ``best``: no other A id meets its B id more often."""
    pairs = chunks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("entry")).groupBy(F.col("entry.pairs").alias("pair")).agg(F.sum("entry.counts").alias("count"))
    pairs = saved(pairs, "pair-counts").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    return pairs.join(pairs.groupBy("b").agg(F.max("count").alias("most")), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def aligned_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For each row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    Side A encodes a space and the whole text by ``byte_file``, side B the text by ``piece_file``, which
    adds that space.  Names of special tokens are plain text.  A link is a pair of tokens that share a
    byte.  ``count_sum`` adds up how often each link's id pair occurs in the corpus; ``n_best`` are the
    links whose pair is the most frequent one of its B id, ties included.  Null and empty texts, and
    those whose tokens do not give back their bytes, have zeros and no digest.  Repeated rows count each.
    """
    chunks = aligned_chunks(documents, byte_file, piece_file)
    entries = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair"))
    # a pair's count, and in the lowest bit whether it is the best
    value = (F.col("count") * 2 + F.col("best").cast("long")).alias("value")
    found = entries.join(pair_counts(chunks), "pair").groupBy("chunk").agg(F.collect_list(F.struct("place", value)).alias("found"))
    found = found.select("chunk", F.col("found.place").alias("place"), F.col("found.value").alias("value"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                column = lambda name: batch[name][i].values
                links = from_bytes_by_place(batch["links"][i], np.int32)
                values = np.zeros(0, np.int64)
                if batch["place"][i].is_valid:
                    values = np.empty(len(batch["place"][i]), np.int64)
                    values[column("place").to_numpy()] = column("value").to_numpy()
                ends = np.cumsum(column("n_links").to_numpy())
                by_document = [np.diff(np.append(0, np.cumsum(part[links]))[ends], prepend=0) for part in (values & 1, values >> 1)]
                names = ("n_a", "n_b", "n_groups", "n_links")
                yield pa.RecordBatch.from_arrays(
                    [column("ids"), *map(column, names), *map(pa.array, by_document), column("groups_sha256")],
                    names=["doc_id", *names, "n_best", "count_sum", "groups_sha256"],
                )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    summed = chunks.drop("pairs", "counts").join(found, "chunk", "left").mapInArrow(add_up, schema)
    # stored here, since these settings only hold inside: by default all chunks of a task would be one batch
    with small_batches(documents.sparkSession, CHUNKS_AT_ONCE), setting(documents.sparkSession, "spark.sql.parquet.columnarReaderBatchSize", str(CHUNKS_AT_ONCE)):
        return saved(summed, "aligned-documents")


def run_aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens in two public vocabularies, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(read_table(spark, base, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
