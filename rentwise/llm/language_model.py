"""A hidden Markov language model: latent states trained by Baum-Welch, exact text likelihoods.

Each state has an emission probability of its own for every word, smoothed by the states' shares.

Texts are split into words once and stored in chunks with a vocabulary of their own.  Each round of
Baum-Welch is one pass over the chunks.  How a chunk's words divide among the states is dealt by word
into buckets, averaged there over all chunks, and joined to the chunks again; so no task holds the
vocabulary of the corpus.  64-bit hashes stand for the words.  Rounds store their results in two
folders in turn, so the disk they need does not grow with their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.frames import bytes_by_place, from_bytes_by_place, saved, shuffles_dropped, small_batches, text_groups
from rentwise.session import work_path
from rentwise.sources.tables import read_table

END = b"\n"  # no word holds white space
#: About how many words of chunks are averaged in one bucket.
BUCKET_WORDS = 500_000
STATES = 6
ROUNDS = 8
CHUNK_BYTES = 12 << 20
#: In training, longer texts are cut into runs of this many tokens, all of which count.
RUN_TOKENS = 448
#: Tokens on either side of a run that are read with it, so that its states follow on those before the cut.
OVERLAP = 32
#: How many tokens in the states' overall shares smooth each word's own; keeps rare words from a single state.
SMOOTHING = 5.0
#: Runs that are trained on together: many share the cost of a step, and it bounds the memory of a task.
RUNS_AT_ONCE = 2000

CHUNK = "chunk long, ids array<long>, held_out array<boolean>, lengths array<int>, tokens binary, words binary, counts binary"


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # a row for each word, a column for each state


def _chunk(number: int, ids: list[int | None], held: list[bool], texts: list[str]) -> pa.RecordBatch:
    """One row with the places of all tokens in the chunk's own vocabulary, whose last entry is the end."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    words = pc.ascii_split_whitespace(plain)
    sizes = np.where(pc.equal(plain, "").to_numpy(zero_copy_only=False), 0, words.value_lengths().to_numpy())
    words = words.flatten()
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()  # splitting an empty text leaves an empty word
    vocabulary = [*words.dictionary.cast(pa.large_binary()).to_pylist(), END]
    every = np.insert(words.indices.to_numpy(), np.cumsum(sizes), len(vocabulary) - 1)
    lengths = (sizes + 1).astype(np.int32)
    counts = np.bincount(every[np.repeat(~np.array(held), lengths)], minlength=len(vocabulary))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)).view(np.int64)
    row = {"chunk": number, "ids": ids, "held_out": held, "lengths": lengths, "tokens": bytes_by_place(every.astype(np.int32))}
    row |= {"words": hashes.tobytes(), "counts": bytes_by_place(counts.astype(np.int64))}
    return pa.RecordBatch.from_pylist([row], schema=_CHUNK_ARROW)


def chunked(documents: DataFrame, held_out: Column) -> DataFrame:
    """The documents' tokens in chunks of about ``CHUNK_BYTES`` of text, one row each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, held, texts, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            whole = (text for _, group in text_groups(batch["text"]) for text in group)
            for doc_id, out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), whole):
                ids.append(doc_id)
                held.append(out)
                texts.append(text)
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield _chunk(number, ids, held, texts)
                    number, ids, held, texts, size = number + 1, [], [], [], 0
        if ids:
            yield _chunk(number, ids, held, texts)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    with small_batches(documents.sparkSession):
        return saved(rows.mapInArrow(pack, CHUNK), "token-chunks", compression="zstd")


_CHUNK_ARROW = pa.schema([
    ("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
    ("tokens", pa.binary()), ("words", pa.binary()), ("counts", pa.binary()),
])


def lockstep(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from longest to shortest, and how many of them are still running at each step."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")


def forward(model: HiddenMarkovModel, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The log10 likelihood of each sequence of words, by the scaled forward recursion."""
    order, running = lockstep(lengths)
    starts, total = starts[order], np.zeros(len(lengths))
    emit, move = np.ascontiguousarray(model.emit.T), model.move.T
    state = np.repeat(model.start[:, None], len(lengths), axis=1)  # a row for each state
    for step, size in enumerate(running):
        state = move @ state[:, :size] if step else state[:, :size]
        state *= emit.take(words[starts[:size] + step], axis=1)
        scale = state.sum(axis=0)
        total[:size] += np.log10(scale)
        state /= scale
    result = np.empty_like(total)
    result[order] = total
    return result


def expected_counts(
    model: HiddenMarkovModel, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, own: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch's expected counts of first states, of moves and of emissions over all sequences.

    ``own`` says from which to which place of each sequence tokens count, with the moves that lead to them.
    """
    order, running = lockstep(lengths)
    starts = starts[order]
    first, moves, emitted = np.zeros(len(model.start)), np.zeros(model.move.shape), np.zeros(model.emit.shape)
    if not len(running):
        return first, moves, emitted
    begin, end = (np.zeros(len(lengths), int), lengths) if own is None else own
    begin, end = begin[order], end[order]
    counts = [(begin[:size] <= step) & (step < end[:size]) for step, size in enumerate(running)]
    emit = np.ascontiguousarray(model.emit.T)
    # a row for each state, and all sequences of a step side by side
    bounds = np.append(0, np.cumsum(running))
    shares = np.empty((len(emit), bounds[-1]), emit.dtype)
    seen = np.empty(bounds[-1], words.dtype)
    ahead = [shares[:, low:high] for low, high in zip(bounds, bounds[1:])]
    likely = []
    state = np.repeat(model.start[:, None], len(lengths), axis=1)
    for step, size in enumerate(running):
        state = model.move.T @ state[:, :size] if step else state[:, :size].copy()
        now = seen[bounds[step] : bounds[step + 1]] = words[starts[:size] + step]
        likely.append(emit.take(now, axis=1, mode="clip"))
        state *= likely[-1]
        scale = state.sum(axis=0)
        state /= scale
        likely[-1] /= scale
        ahead[step][:] = state
    back = np.ones(ahead[-1].shape, emit.dtype)
    for step in range(len(running) - 2, -1, -1):
        weighted = likely.pop() * back
        moves += ahead[step][:, : running[step + 1]] @ (weighted * counts[step + 1]).T
        back = np.ones(ahead[step].shape, emit.dtype)
        back[:, : running[step + 1]] = model.move @ weighted
        ahead[step] *= back  # now the states' shares, given the whole sequence
    first = (ahead[0] * counts[0]).sum(axis=1)
    shares *= np.concatenate(counts)
    emitted = np.column_stack([np.bincount(seen, share, minlength=len(model.emit)) for share in shares])
    return first, moves * model.move, emitted


def training_runs(lengths: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Starts and lengths of the runs that cover a chunk's training texts, and which of their tokens count.

    Each token counts in one run.  Runs begin and end ``OVERLAP`` tokens beyond those, within their text.
    """
    begin = np.cumsum(lengths) - lengths
    begin, lengths = begin[~held].astype(np.int64), lengths[~held].astype(np.int64)
    runs = -(-lengths // RUN_TOKENS)
    number = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    first, end = np.repeat(begin, runs), np.repeat(begin + lengths, runs)
    own = first + number * RUN_TOKENS
    own_end = np.minimum(own + RUN_TOKENS, end)
    starts = np.maximum(own - OVERLAP, first)
    return starts, np.minimum(own_end + OVERLAP, end) - starts, (own - starts, own_end - starts)


def _bytes(column: pa.BinaryArray, row: int, kind: type) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), kind)


def _array(column: pa.ListArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


_PART = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("words", pa.binary()), ("values", pa.binary()), ("sums", pa.list_(pa.float64()))])
PART = "chunk long, bucket long, words binary, values binary, sums array<double>"


@dataclass
class Buckets:
    """Deals the words of chunks into buckets, and puts what comes back in the words' own order again."""

    count: int

    def deal(self, chunk: int, words: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """A row for each bucket of a chunk's words, with the words and their rows of ``values``."""
        bucket = words % self.count
        order = np.argsort(bucket, kind="stable")
        found, begin = np.unique(bucket[order], return_index=True)
        places = np.split(order, begin[1:])
        rows = [{"chunk": chunk, "bucket": b, "words": words[x].tobytes(), "values": values[x].tobytes()} for b, x in zip(found.tolist(), places)]
        return pa.RecordBatch.from_pylist(rows, schema=_PART)

    def collect(self, parts: pa.Scalar, words: np.ndarray, kind: np.dtype) -> np.ndarray:
        values = np.empty(len(words), kind)  # every chunk has at least the word for the end of texts
        values[np.argsort(words % self.count, kind="stable")] = np.concatenate([np.frombuffer(part["values"], kind) for part in parts.as_py()])
        return values


def combined_by_word(parts: DataFrame, kind: np.dtype, combine: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]], path: str) -> tuple[DataFrame, np.ndarray]:
    """Combine each word's values over all chunks and store them for each chunk, in ``parts`` by bucket.

    ``combine`` gets a bucket's values, the place of each one's word among the distinct words, and their
    number; it returns a value for each distinct word, and numbers to be summed over all buckets.  Rows of
    ``parts`` without a chunk only have such numbers.  Also returns the sums of these numbers.
    """

    def total(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        if rows["bucket"][0].as_py() < 0:
            sums = np.sum(rows["sums"].to_pylist(), axis=0)
            return pa.Table.from_pylist([{"chunk": -1, "bucket": -1, "sums": sums}], schema=_PART).drop_columns(["words"])
        words = [np.frombuffer(x, np.int64) for x in rows["words"].to_pylist()]
        values = np.concatenate([np.frombuffer(x, kind) for x in rows["values"].to_pylist()])
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        result, sums = combine(values, place, len(distinct))
        ends = np.cumsum([len(x) for x in words])
        found = [{"chunk": chunk, "bucket": bucket, "values": result[place[end - len(x) : end]].tobytes()} for chunk, bucket, x, end in zip(rows["chunk"].to_pylist(), rows["bucket"].to_pylist(), words, ends)]
        return pa.Table.from_pylist([*found, {"chunk": -1, "bucket": -1, "sums": sums}], schema=_PART).drop_columns(["words"])

    schema = PART.replace(" words binary,", "")
    with shuffles_dropped(parts.sparkSession):
        parts.groupBy("bucket").applyInArrow(total, schema).write.mode("overwrite").parquet(path, compression="zstd")
    stored = parts.sparkSession.read.schema(schema).parquet(path)
    sums = stored.where("chunk < 0").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    by_chunk = stored.where("chunk >= 0").groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("bucket", "values"))).alias("parts"))
    return by_chunk, np.array([row[1] for row in sums])


@dataclass
class WordEmissions:
    """What turns a chunk's word counts and shares by state into its rows of the emission matrix."""

    mass: float  # of all smoothed word counts
    buckets: Buckets
    prior: np.ndarray  # the states' shares of all tokens
    smoothing: np.ndarray  # those of the round before, with which the words' shares were smoothed
    totals: np.ndarray | None = None  # smoothed tokens of each state; None before the first round

    @property
    def kind(self) -> np.dtype:
        """A word's share in each state but the last; 16 bits are as precise as training is."""
        return np.dtype((np.float16, (max(1, len(self.prior) - 1),)))

    def of_chunk(self, batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The corpus counts of the chunk's words, and their probabilities in each state."""
        words = _bytes(batch["words"], i, np.int64)
        counts = self.buckets.collect(batch["totals"][i], words, np.dtype(np.int64)).astype(float)
        if self.totals is None:  # a first guess for each word and state, from the word's hash
            odd = np.random.default_rng(7).integers(1 << 62, size=len(self.prior), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            dice = (words.astype(np.uint64)[:, None] * odd >> np.uint64(40)) / 2**24
            return counts, ((counts + 0.5) / self.mass)[:, None] * np.exp(2.4 * (dice - 0.5))
        shares = self.buckets.collect(batch["parts"][i], words, self.kind)
        expected = smoothed(counts, with_last(shares, len(self.prior)), self.smoothing)
        expected[counts == 0] = 0.5 * self.prior
        return counts, expected / (self.totals + 0.5 * self.prior)


def with_last(shares: np.ndarray, states: int) -> np.ndarray:
    """Shares of all states, of which the last has what the others leave."""
    shares = shares.astype(np.float32)
    return np.column_stack([shares, np.maximum(1 - shares.sum(axis=1), 0)])[:, :states]


def smoothed(counts: np.ndarray, shares: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Tokens of each word by state: together a half more than its count, and the closer to ``prior`` the rarer it is."""
    return (counts[:, None] * shares + SMOOTHING * prior) * ((counts + 0.5) / (counts + SMOOTHING))[:, None]


def train(chunks: DataFrame, emissions: WordEmissions, rounds: int = ROUNDS) -> tuple[HiddenMarkovModel, WordEmissions, DataFrame]:
    """Fit the model to all texts that are not held out.

    Returns the model without its emissions, and these with the chunks that hold their words' shares.
    The driver receives only the summed first states, moves and tokens of each state.
    """
    states = len(emissions.prior)
    model = HiddenMarkovModel(np.full(states, 1 / states), np.full((states, states), 0.04 / max(1, states - 1)), np.empty((0, states)))
    np.fill_diagonal(model.move, 0.96 if states > 1 else 1.0)
    folders = [work_path(chunks.sparkSession, "word-states") for _ in range(2)]
    sent = np.dtype([("count", np.float32), ("shares", emissions.kind)])
    joined = chunks
    for number in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel = model, emissions: WordEmissions = emissions) -> Iterator[pa.RecordBatch]:
            small = np.zeros((1 + states, states))
            for batch in batches:
                for i in range(len(batch)):
                    tokens, words = from_bytes_by_place(batch["tokens"][i], np.int32), _bytes(batch["words"], i, np.int64)
                    # scaled at each step, so 32 bits do for training
                    here = HiddenMarkovModel(*(x.astype(np.float32) for x in (model.start, model.move, emissions.of_chunk(batch, i)[1])))
                    starts, lengths, own = training_runs(_array(batch["lengths"], i), _array(batch["held_out"], i).astype(bool))
                    emitted = np.zeros((len(words), states))
                    for some in range(0, len(starts), RUNS_AT_ONCE):
                        part = slice(some, some + RUNS_AT_ONCE)
                        first, moves, new = expected_counts(here, tokens, starts[part], lengths[part], (own[0][part], own[1][part]))
                        small += np.vstack([first, moves])
                        emitted += new
                    values = np.zeros(len(words), sent)
                    values["count"] = emitted.sum(axis=1)
                    values["shares"] = (emitted / np.maximum(values["count"], 1e-9)[:, None])[:, : values["shares"].shape[1]]
                    yield emissions.buckets.deal(batch["chunk"][i].as_py(), words, values)
            yield pa.RecordBatch.from_pylist([{"chunk": -1, "bucket": -1, "sums": [*small.ravel(), *np.zeros(states)]}], schema=_PART)

        def average(values: np.ndarray, place: np.ndarray, size: int, prior: np.ndarray = emissions.prior) -> tuple[np.ndarray, np.ndarray]:
            counts = np.bincount(place, values["count"], size)
            tokens = np.column_stack([np.bincount(place, values["count"] * column, size) for column in values["shares"].T.astype(np.float32)])
            shares = (tokens / np.maximum(counts, 1e-9)[:, None]).astype(np.float16)
            known = counts > 0.5
            totals = smoothed(np.round(counts[known]), with_last(shares[known], len(prior)), prior).sum(axis=0)
            return shares, np.append(np.zeros((1 + states) * states), totals)

        shares, sums = combined_by_word(joined.drop("ids").mapInArrow(count, PART), sent, average, folders[number % 2])
        sums = sums if len(sums) else np.zeros((2 + states) * states)
        first, moves, totals = np.split(sums.reshape(-1, states), (1, 1 + states))
        emissions = replace(emissions, prior=(totals[0] + 1) / (totals.sum() + states), smoothing=emissions.prior, totals=totals[0])
        moves = moves + 1 / states
        model = HiddenMarkovModel((first[0] + 1) / (first.sum() + states), moves / moves.sum(axis=1, keepdims=True), model.emit)
        joined = chunks.join(shares, "chunk")
    return model, emissions, joined


def _counted(chunks: DataFrame, buckets: Buckets) -> tuple[DataFrame, int, int]:
    """The chunks with their words' counts over all training texts, and how many tokens and known words these have."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield buckets.deal(batch["chunk"][i].as_py(), _bytes(batch["words"], i, np.int64), from_bytes_by_place(batch["counts"][i], np.int64))

    def add(values: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(size, np.int64)
        np.add.at(counts, place, values)
        return counts, np.array([counts.sum(), (counts > 0).sum()], float)

    parts = chunks.select("chunk", "words", "counts").mapInArrow(deal, PART)
    counts, sums = combined_by_word(parts, np.dtype(np.int64), add, work_path(chunks.sparkSession, "word-counts"))
    tokens, distinct = map(int, sums if len(sums) else (0, 0))
    return chunks.drop("counts").join(counts.withColumnRenamed("parts", "totals"), "chunk"), tokens, distinct


def text_scores(documents: DataFrame, held_out: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of each row's whole text under the model and under word frequencies alone.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies), ``score`` (the model).
    Words are lower-cased (A to Z) and end at ASCII white space.  A null text counts as empty: its end
    is scored alone.  Where ``held_out`` is null, the text is used in training.  Without any training
    text, no token is known and every word has the base score zero.
    """
    chunks = chunked(documents, held_out)
    size = chunks.agg(F.sum(F.length("words"))).first()[0] or 0
    buckets = Buckets(1 + size // 8 // BUCKET_WORDS)
    chunks, tokens, distinct = _counted(chunks, buckets)
    mass = tokens + 0.5 * (distinct + 1)  # all unknown words count as one
    even = np.full(states, 1 / states)
    model, emissions, joined = train(chunks, WordEmissions(mass, buckets, even, even), rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                place, lengths = from_bytes_by_place(batch["tokens"][i], np.int32), _array(batch["lengths"], i).astype(np.int64)
                starts = np.cumsum(lengths) - lengths
                total, emit = emissions.of_chunk(batch, i)
                plain = np.add.reduceat(np.log10((total + 0.5) / mass)[place], starts)
                hidden = forward(HiddenMarkovModel(model.start, model.move, emit), place, starts, lengths)
                columns = [lengths, np.add.reduceat((total > 0)[place].astype(np.int64), starts), np.full(len(lengths), tokens), plain, hidden]
                yield pa.RecordBatch.from_arrays([batch["ids"][i].values, batch["held_out"][i].values, *map(pa.array, columns)], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return joined.mapInArrow(score, schema)


def run_text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every document; a fifth of them, by a checksum of the id, is held out of training."""
    remainder = F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % 5
    return text_scores(read_table(spark, base, "documents"), remainder == 1)
