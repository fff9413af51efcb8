"""Near-duplicate texts by SimHash fingerprints, found with covering locality-sensitive hashing.

Each of the 64 fingerprint bits gets a non-zero vector of ``radius + 1`` bits, and each non-zero
vector of that length defines a table whose mask keeps the bits with an odd inner product.  The
vectors of any ``radius`` differing bits leave room for a vector orthogonal to all of them, and
the table of that vector masks all these bits out.  So every pair within the radius shares a
masked fingerprint in some table: there are no misses, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.components import connected_components
from rentwise.llm.frames import saved, text_groups
from rentwise.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Letters A to Z are lower-cased and words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles, total = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)))), len(words) - shingle_words + 1
    digest, counts = partial(xxhash.xxh64_intdigest, seed=HASH_SEED), np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter(map(digest, islice(shingles, size)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for each row; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for _, texts in text_groups(batch["text"]) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """The masks of all tables, as unsigned integers; any ``radius`` bits are all absent from one."""
    vectors = (1 << (radius + 1)) - 1
    of_bit = [1 + bit % vectors for bit in range(bits)]
    return [sum(1 << bit for bit in range(bits) if (of_bit[bit] & table).bit_count() % 2) for table in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _mask_of(table: Column, masks: list[int]) -> Column:
    return F.element_at(F.array(*(F.lit(_signed(mask)).cast("long") for mask in masks)), table)


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` within ``radius``, directly or by a chain.

    ``radius`` is 1 or 2.  Fingerprints that share a table's masked value are candidates.  They are
    not compared pair by pair: each is listed under itself and under every value with one other
    unmasked bit, and two that meet under a value are at most two bits apart.  Each is then linked to the
    smallest that it meets, so the rows grow with the number of fingerprints, not with its square,
    and a crowded masked value is spread over many keys.  With ``radius`` 1, a fingerprint and its
    neighbour meet under the value in which the differing bit is cleared.
    """
    if radius not in (1, 2):
        raise ValueError("the radius must be 1 or 2")
    masks = covering_masks(radius)
    tables = fingerprints.select("bits", F.explode(F.sequence(F.lit(1), F.lit(len(masks)))).alias("table"))
    tables = tables.withColumn("shared", F.col("bits").bitwiseAND(_mask_of(F.col("table"), masks)))
    crowded = tables.groupBy("table", "shared").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low <> high")
    candidates = tables.join(crowded.select("table", "shared"), ["table", "shared"])
    unmasked = [[_signed(1 << bit) for bit in range(BITS) if not mask >> bit & 1] for mask in masks]
    flips = F.element_at(F.array(*(F.array(*(F.lit(flip).cast("long") for flip in row)) for row in unmasked)), F.col("table"))
    if radius == 2:
        values = F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))
        values = F.concat(F.array("bits"), values)
        met = candidates.select("bits", F.explode(values).alias("value")).distinct()
        hubs = met.groupBy("value")
    else:
        cleared = F.transform(flips, lambda flip: F.struct(F.col("bits").bitwiseAND(F.bitwise_not(flip)).alias("value"), flip.alias("bit")))
        met = candidates.select("bits", F.explode(cleared).alias("at")).select("bits", "at.*").distinct()
        hubs = met.groupBy("value", "bit")
    keys = [name for name in met.columns if name != "bits"]
    least = hubs.agg(F.min("bits").alias("b"), F.max("bits").alias("most")).where("b <> most").drop("most")
    return met.join(least, keys).where("bits <> b").select(F.col("bits").alias("a"), "b").distinct()


def near_duplicate_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``documents``.

    Rows are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest ``doc_id`` that can be reached, the row's own included.  Null and empty texts have
    fingerprint zero and are linked like any other.  Rows without ``doc_id`` are kept; a component
    of nothing else has a null ``component_id``.
    """
    prints = saved(with_fingerprints(documents, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = saved(connected_components(near_links(distinct.select("bits"), radius)), "fingerprint-components")
    in_components = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = in_components.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = in_components.join(least, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, base, "documents"))
