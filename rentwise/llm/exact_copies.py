"""Texts that are equal but for their white space, found by a 128-bit hash and checked byte by byte.

Texts are grouped by hash and text together, so a group holds only equal texts even where hashes
collide.  Copies are counted before they are shuffled: a text that a third of the corpus repeats
leaves each task once.  Documents then look up their group by digests alone, and groups too large
for one task are looked up without a shuffle.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.frames import saved
from rentwise.sources.tables import read_table

# White space that is not a single space already; runs of it become one space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: Groups with more than this share of all documents are large; there can't be more than 1 / share of them.
LARGE_SHARE = 0.001


def even_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def content_hash(text: Column) -> Column:
    """128 bits of a text."""
    return F.unhex(F.md5(text))


def exact_copies(documents: DataFrame) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the evened text).

    Of equal texts, the row with the smallest id stays.  Null texts are empty texts, and copies of each
    other.  Rows that repeat both id and text are one document: all of them count in ``group_size`` and
    share ``kept``.  A row without an id gives way to one with an id; if no row of a group has one,
    ``keep_id`` is null and all are kept.
    """
    text = even_text(F.col("text"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("hash", content_hash(F.col("text")))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    keys = saved(rows.select("doc_id", "hash", digest), "content-hashes")
    groups = rows.groupBy("hash", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = saved(groups.select("hash", digest, "keep_id", "group_size"), "equal-texts")

    is_large = F.col("group_size") > LARGE_SHARE * keys.count()
    large = F.broadcast(groups.where(is_large))
    by = ["hash", "digest"]
    found = keys.join(large, by).unionByName(keys.join(large, by, "left_anti").join(groups.where(~is_large), by))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_copies(documents: DataFrame) -> DataFrame:
    """One whole row for each distinct text, that with the smallest id; rows without an id come last."""
    text = even_text(F.col("text"))
    row = F.min_by(F.struct(*(F.col(f"`{name}`") for name in documents.columns)), F.struct(F.col("doc_id").isNull(), "doc_id"))
    return documents.groupBy(content_hash(text).alias("__hash"), text.alias("__text")).agg(row.alias("__row")).select("__row.*")


def run_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat the text of another."""
    return exact_copies(read_table(spark, base, "documents"))
