"""Toxicity scores from weak supervision.

Many voters look at each text: lexicon voters, each of which is a short string that is far more
common in toxic than in clean labelled texts, and pattern voters on shouting, exclamation marks
and runs of one character.  A generative label model estimates how often each voter speaks up in
each class and how strongly voters depend on each other, so that ten voters on one word don't
count as ten witnesses.  Its posterior labels, not the given ones, train a linear classifier,
which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.frames import text_groups, texts_of
from rentwise.llm.grams import PLAIN, GramSet, grams, in_parts, joined
from rentwise.sources.tables import read_table

GRAM_BYTES = 5
PATTERNS = 3
THRESHOLD = 0.7
#: Labelled rows of each class that the model is fitted on, at most.
SAMPLE_ROWS = 10_000
#: Lexicon voters, at most, unless the caller says otherwise.
VOTERS = 600
#: How many times as common a lexicon voter's string is in toxic as in clean texts, at least.
LEAST_RATIO = 8.0
#: How far a given label is trusted against the voters.
LABEL_ACCURACY = 0.95


@dataclass
class ToxicityModel:
    """The linear classifier: weights of lexicon strings, then of patterns."""

    bias: float
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(PATTERNS))


def pattern_votes(text: bytes) -> tuple[bool, bool, bool]:
    """Mostly capital letters; more than one exclamation mark per hundred bytes; one byte eight times in a row."""
    data = np.frombuffer(text, np.uint8)
    capitals, letters = ((data >= 65) & (data <= 90)).sum(), (((data | 32) >= 97) & ((data | 32) <= 122)).sum()
    long_run = False
    if len(data) >= 8:
        changes = np.flatnonzero(np.diff(data, prepend=data[0] ^ 1, append=data[-1] ^ 1))
        long_run = bool(np.diff(changes).max() >= 8)
    return bool(2 * capitals > max(letters, 20)), 100 * text.count(b"!") > max(len(data), 100), long_run


def votes(texts: list[str], lexicon: GramSet) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of texts: the first one's place, their number, and the pairs (text in the group, voter)."""
    raw = [text.encode() for text in texts]
    width = len(lexicon.keys) + PATTERNS
    for first, part in in_parts(raw):
        data, starts = joined([text.translate(PLAIN) for text in part])
        pairs = [np.zeros(0, np.int64)]
        for at, voter in lexicon.find(data, GRAM_BYTES):
            # a string may begin at the space before its text
            owner = np.minimum(np.searchsorted(starts, at + 1, "right") - 1, len(part) - 1)
            pairs.append(np.unique(owner * width + voter))
        shape = np.array([pattern_votes(text) for text in part], bool).reshape(len(part), PATTERNS)
        row, kind = np.nonzero(shape)
        pairs.append(row * width + len(lexicon.keys) + kind)
        yield first, len(part), *np.divmod(np.unique(np.concatenate(pairs)), width)


def within_words(found: np.ndarray) -> np.ndarray:
    """The strings that lie in one word, with or without the space at either of its ends."""
    inner = found.view(np.uint8).reshape(-1, 8)[:, 1 : GRAM_BYTES - 1]
    return found[(inner != 32).all(axis=1)]


def _labelled_sample(documents: DataFrame, labels: DataFrame, learn: Column, rows: int) -> tuple[DataFrame, dict[int, int]]:
    """Texts of up to ``rows`` labelled documents of each class, in the order of a hash, and class sizes."""
    known = labels.where(learn & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), sizes


def _lexicon(sample: DataFrame, most: int | None) -> np.ndarray:
    """Strings of a few bytes that are much more common in toxic than in clean texts of the sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch["toxic"].to_pylist(), bool)
            raw = [text.encode().translate(PLAIN) for text in texts_of(batch["text"])]
            for first, part in in_parts(raw):
                own = [np.unique(within_words(grams(joined([text])[0], 0, len(text) + 3 - GRAM_BYTES, GRAM_BYTES))) for text in part]
                lengths = [len(x) for x in own]
                keys, place = np.unique(np.concatenate(own), return_inverse=True)
                bad = np.repeat(toxic[first : first + len(part)], lengths)
                total = np.bincount(place, minlength=len(keys))
                bad = np.bincount(place, bad, minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(bad), pa.array(total - bad)], names=["gram", "bad", "good"])

    counts = sample.mapInArrow(count, "gram long, bad long, good long").groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    classes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    share = lambda name, value: (F.col(name) + 0.5) / (classes.get(value, 0) + 1.0)
    chosen = counts.where((F.col("bad") >= 3) & (share("bad", 1) >= LEAST_RATIO * share("good", 0)))
    ranked = chosen.orderBy(F.desc("bad"), "good", "gram")
    rows = (ranked if most is None else ranked.limit(most)).select("gram").collect()
    return np.array([row.gram for row in rows], np.int64).view(np.uint64)


def label_posteriors(ballots: np.ndarray, given: np.ndarray, weight: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The generative label model: the probability that each row's true label is 1.

    ``ballots`` holds 1 where a voter (column) speaks up.  Expectation maximisation starts from the
    given labels, which then stay as one more voter of fixed accuracy.  A voter's say is divided by
    the sum of its squared correlations with all voters within the classes.
    """
    trust = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * given - 1)
    posterior = np.where(given == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(rounds):
        rates = []
        for of_class in (posterior * weight, (1 - posterior) * weight):
            rates.append((of_class @ ballots + 0.5) / (of_class.sum() + 1))
        prior = (posterior @ weight + 0.5) / (weight.sum() + 1)
        rest = (ballots - posterior[:, None] * rates[0] - (1 - posterior[:, None]) * rates[1]) * np.sqrt(weight)[:, None]
        moments = rest.T @ rest
        scale = np.sqrt(np.maximum(np.diag(moments), 1e-9))
        say = 1 / np.maximum(1, ((moments / scale / scale[:, None]) ** 2).sum(axis=0))
        spoken, silent = np.log(rates[0] / rates[1]) * say, np.log((1 - rates[0]) / (1 - rates[1])) * say
        logit = np.log(prior / (1 - prior)) + trust + ballots @ (spoken - silent) + silent.sum()
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def linear_fit(features: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 0.01) -> tuple[float, np.ndarray]:
    """Logistic regression on soft targets by Newton's method with a ridge penalty; bias and weights."""
    x = np.hstack([np.ones((len(features), 1)), features])
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weight * p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (weight * (target - p)) - ridge * beta)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), beta[1:]


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn: Column | None = None, sample_rows: int = SAMPLE_ROWS, voters: int | None = VOTERS) -> ToxicityModel:
    """Fit the model on labelled documents for whose ``doc_id`` the condition ``learn`` holds.

    At most ``sample_rows`` of each class are used, the same whatever the partitions; classes keep
    their true weight.  Labels other than 0 and 1 are ignored, and a document labelled both ways is
    toxic.  The lexicon has the ``voters`` strings that most toxic texts hold, or all that are common enough
    in them if that is None; the fit's memory grows with the square of their number.  Without labels of both classes, the model gives every text the share of toxic labels.
    """
    sample, sizes = _labelled_sample(documents, labels, F.lit(True) if learn is None else learn, sample_rows)
    sample = sample.persist()
    try:
        keys = _lexicon(sample, voters) if len(sizes) == 2 else np.zeros(0, np.uint64)
        lexicon = GramSet(keys)

        def ballots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, toxic = texts_of(batch["text"]), batch["toxic"].to_pylist()
                for first, size, row, voter in votes(texts, lexicon):
                    table = np.zeros((size, len(lexicon.keys) + PATTERNS), bool)
                    table[row, voter] = True
                    packed = [line.tobytes() for line in np.packbits(table, axis=1)]
                    yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), pa.array(toxic[first : first + size], pa.int32())], names=["ballot", "toxic"])

        # bounded: at most sample_rows of each class, a bit for each voter
        rows = sample.mapInArrow(ballots, "ballot binary, toxic int").collect() if len(sizes) == 2 else []
    finally:
        sample.unpersist()
    given = np.array([row.toxic for row in rows], float)
    if len(set(given)) < 2:
        share = sizes.get(1, 0) / max(1, sum(sizes.values()))
        return ToxicityModel(bias=float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    width = len(lexicon.keys) + PATTERNS
    order = np.argsort([bytes([row.toxic]) + bytes(row.ballot) for row in rows], kind="stable")
    table = np.unpackbits(np.frombuffer(b"".join(bytes(rows[i].ballot) for i in order), np.uint8).reshape(len(rows), -1), axis=1, count=width).astype(np.float32)
    given = given[order]
    weight = np.where(given == 1, sizes[1] / given.sum(), sizes[0] / (1 - given).sum())
    weight *= len(given) / weight.sum()
    bias, weights = linear_fit(table, label_posteriors(table, given, weight), weight)
    return ToxicityModel(bias, lexicon.keys, weights)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """The model's probability that a text is toxic; null counts as the empty text."""
    lexicon = GramSet(model.keys)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        logit = np.full(len(column), model.bias)
        for start, texts in text_groups(column):
            for first, size, row, voter in votes(texts, lexicon):
                logit[start + first : start + first + size] += np.bincount(row, model.weights[voter], minlength=size)
        return pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))

    return score(text)


def remainder(folds: int) -> Column:
    """The fold of ``doc_id``: the CRC-32 of its decimal digits, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % folds


def run_toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    The model learns from labels of two of three folds; ``held_out`` marks the third.  A document
    without an id counts as not held out, though it has no label either.
    """
    documents = read_table(spark, base, "documents")
    model = fit_toxicity(documents, read_table(spark, base, "labels"), learn=remainder(3) != 1)
    scored = documents.select("doc_id", F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
