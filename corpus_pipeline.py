"""The corpus pipeline: from raw documents to token ids, one stored table after each stage.

Toxic documents go first, then near copies, documents with benchmark passages, and the secrets in
what is left; the last stage encodes the texts.  Each stage reads only what its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.llm.byte_bpe import RANKS_FILE, encode_texts
from rentwise.llm.decontamination import without_benchmark
from rentwise.llm.frames import saved
from rentwise.llm.secrets import redact_secrets
from rentwise.llm.simhash import near_duplicate_components
from rentwise.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from rentwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier, fitted on the labelled ones, does not find toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model) < THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    return keep_one_of_each(docs, near_duplicate_components(docs))


def keep_one_of_each(docs: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their component.

    Rows that repeat both id and text leave one row.  An id given to several texts stays with all of
    them if one is the first of its component.  Documents without an id can't be named and all stay.
    """
    ids = components.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("rows")
    )
    kept = docs.join(ids.where("NOT first"), "doc_id", "left_anti")
    repeated = ids.where("first AND rows > 1")
    one = Window.partitionBy("doc_id", "text").orderBy("doc_id")
    ranked = kept.join(repeated, "doc_id", "left_semi").withColumn("__copy", F.row_number().over(one))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(ranked.where("__copy = 1").drop("__copy"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with secrets masked and ``n_chars`` brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the ``token_ids`` of each text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), ["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result but the last is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
