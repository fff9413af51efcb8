"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

Every prefix of a piece has exactly one BPE encoding, hence exactly one last token.  A token may
end a prefix if the shorter prefix before it ends in a token that it may follow, and two tokens
may stand side by side if merging their joined bytes gives just these two.  Storing the last
token of each prefix therefore encodes a piece in one pass, lets bytes be appended without
encoding the rest again, and limits the work after an edit to the edit's surroundings.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.frames import text_groups
from rentwise.sources.tables import read_table

# How a text is cut into pieces before each is encoded; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

SLICE_CHARS = 1_000_000
#: Pieces in each of the two memos, and half as many as the neighbouring tokens kept.
MEMO_ENTRIES = 200_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks (which are the ids) from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes pieces of bytes; remembers which tokens may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Finds the tokens that end at each byte, longest first; it takes strings, so bytes go in as Latin-1.
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, rank << 32, len(token) - 1))
        self._endings.make_automaton()
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}
        self._neighbours: dict[int, bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they stand side by side."""
        pair = right << 32 | left
        known = self._neighbours.get(pair)
        if known is None:
            if len(self._neighbours) >= 2 * MEMO_ENTRIES:
                self._neighbours.clear()
            known = self._neighbours[pair] = self._border_stays(left, right)
        return known

    def _border_stays(self, left: int, right: int) -> bool:
        """Take back the merges beside the border, latest first, and look for one across it that came earlier.

        Lower ranks merge first and, among equal ranks, the leftmost; a token ranks above its parts.
        """
        a, b = self.tokens[left], self.tokens[right]
        before = len(self.ranks)
        while self.ranks.get(a + b, before) >= before:
            if len(a) == len(b) == 1:
                return True
            if len(b) == 1 or len(a) > 1 and self.ranks[a] > self.ranks[b]:
                before = self.ranks[a]
                a = self.halves(a)[1]
            else:
                before = self.ranks[b] + 1
                b = self.halves(b)[0]
        return False

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes ``token``."""
        if token not in self._halves:
            first, second = self._merge(token, self.ranks[token])
            self._halves[token] = first, second
        return self._halves[token]

    def _merge(self, data: bytes, before: int | None = None) -> list[bytes]:
        """BPE by its definition: join the neighbours of lowest rank (below ``before``) until none can be joined."""
        none = len(self.ranks) if before is None else before
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            lowest, at = min((self.ranks.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if lowest >= none:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def extend(self, data: bytes, last: list[int], to: int) -> None:
        """Add to ``last`` the last tokens of the further prefixes of ``data``, up to ``data[:to]``."""
        known, add = self._neighbours.get, last.append
        seen = max(0, len(last) - self.longest)
        done = len(last) - 1 - seen
        for at, (token, high, before) in self._endings.iter(data[seen:to].decode("latin-1")):
            if at < done:  # ends a prefix whose last token is known
                continue
            start = seen + at - before
            fits = not start or known(high | last[start])
            if fits or fits is None and self.may_follow(last[start], token):
                add(token)
                done = at + 1

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else EncodedPiece(self, data).ids()


class EncodedPiece:
    """A piece of bytes with the last token of each of its prefixes; ``last[0]`` is unused."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data, self.last = encoder, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays as it is."""
        self.data += more
        self.encoder.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:end]``; returns how many prefixes were encoded again.

        A last token depends on no more than the longest token's length of bytes and last tokens
        before it.  Once that many prefixes behind the edit agree with the old ones, so do the rest.
        """
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last, agreed, at = old[: start + 1], 0, start
        while at < len(self.data) and agreed < self.encoder.longest:
            at += 1
            self.encoder.extend(self.data, self.last, at)
            behind = at > start + len(new)
            agreed = agreed + 1 if behind and self.last[at] == old[at - shift] else 0
        self.last += old[at - shift + 1 :]
        return at - start

    def ids(self) -> list[int]:
        """The token ids, read from the end: each last token leads to the prefix before it."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.encoder.tokens[self.last[end]])
        return found[::-1]


def text_slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Cut a very long text where the split pattern always starts a new piece: at a lone space."""
    start = 0
    while len(text) - start > size:
        cut = _LONE_SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """Encodes and decodes whole texts; ids are kept as decimal strings, as they are hashed so."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.prefixes = PrefixEncoder(ranks)
        self.split = regex.compile(pattern).findall
        self.bytes_of = {str(rank): token for token, rank in ranks.items()}
        self._memo: dict[str, str] = {}
        self._older: dict[str, str] = {}

    def encode(self, text: str) -> Iterator[str]:
        """The ids of a text, joined by spaces, a slice of the text at a time."""
        for part in text_slices(text):
            pieces = self.split(part)
            if len(self._memo) > MEMO_ENTRIES:  # pieces that come again are taken over from the older memo
                self._memo, self._older = {}, self._memo
            memo, older = self._memo, self._older
            for piece in set(pieces).difference(memo):
                memo[piece] = older.get(piece) or " ".join(map(str, self.prefixes.encode(piece.encode())))
            if pieces:
                yield " ".join(map(memo.__getitem__, pieces))

    def decode(self, ids: str) -> bytes:
        """The bytes of ids joined by spaces."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split()))


_encoders: dict[str, TextEncoder] = {}


def _encoder(ranks: dict[bytes, int], key: str) -> TextEncoder:
    """One encoder for each vocabulary and Python worker."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(ranks)
    return _encoders[key]


def _vocabulary(spark: SparkSession, ranks_path: str):
    """The vocabulary, read by the driver and sent to each executor once; its size is fixed."""
    ranks = load_ranks(ranks_path)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    return spark.sparkContext.broadcast(ranks), key


def encode_texts(documents: DataFrame, ranks_path: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``token_ids`` (array of int) of each row's whole ``text``.

    A null text counts as empty and gives an empty array.  Rows are neither merged nor dropped.
    """
    ranks, key = _vocabulary(documents.sparkSession, ranks_path)
    frame = documents.select(*keep, F.col("text").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, key)
        for batch in batches:
            texts = (text for _, group in text_groups(batch["__text"]) for text in group)
            ids = [np.fromstring(" ".join(encoder.encode(text)), np.int32, sep=" ") for text in texts]
            columns = [batch[name] for name in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32()))], names=[*keep, "token_ids"])

    schema = frame.drop("__text").withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return frame.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``text``, put together again from ``token_ids``."""
    ranks, key = _vocabulary(encoded.sparkSession, ranks_path)
    frame = encoded.select(*keep, F.col("token_ids").alias("__ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(ranks.value, key).prefixes.tokens
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids or ())).decode() for ids in batch["__ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), pa.array(texts, pa.string())], names=[*keep, "text"])

    schema = frame.drop("__ids").withColumn("text", F.lit(None).cast("string")).schema
    return frame.mapInArrow(run, schema)


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each whole text, decode the ids again and return the digests of both.

    One row for each input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by one space), ``decoded_sha256`` (of the decoded bytes) and ``exact`` (the decoded bytes are the
    text).  A null text counts as empty: no tokens, and digests of nothing.
    """
    ranks, key = _vocabulary(documents.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, key)
        for batch in batches:
            rows = []
            for text in (text for _, texts in text_groups(batch["text"]) for text in texts):
                count, ids_hash, bytes_hash = 0, hashlib.sha256(), hashlib.sha256()
                for ids in encoder.encode(text):
                    ids_hash.update((" " if count else "").encode() + ids.encode())
                    bytes_hash.update(encoder.decode(ids))
                    count += ids.count(" ") + 1
                exact = bytes_hash.digest() == hashlib.sha256(text.encode()).digest()
                rows.append((count, ids_hash.hexdigest(), bytes_hash.hexdigest(), exact))
            counts, ids, decoded, exact = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string()), pa.array(exact, pa.bool_())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "exact"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def run_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
