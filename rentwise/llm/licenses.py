"""Licences named or quoted in texts, recognised sentence by sentence.

Every known licence sentence has an identifier.  A text's sentences are normalised and mapped to
these identifiers, and the resulting sequence is matched against rules: a licence is found where
all identifiers of one of its rules follow each other.  Short forms that name licences give an
identifier for each name.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.licence_table import NAMES, RULES, SENTENCES
from rentwise.sources.tables import read_table

# Sentences end at a stop, colon or semicolon before white space, wherever lines break; at a line without
# letters and digits, which may hold a comment mark; and before a line that begins like a licence.
# The stops of "v. 2.0" and "the name of Somebody Inc. nor the names" and the colon of "License: MIT" end none.
SENTENCE_END = (
    r"(?<=[.!?:;])(?<! v\.)(?<!(?i:identifier|licen[sc]e):)\s++(?!nor\s+the\s+names?\s)|\n[^\p{L}\p{N}\n]*\n"
    r"|\n(?=[^\p{L}\p{N}\n]*(?:Licensed under|SPDX-License|Permission is (?:hereby )?granted|Permission to use|Redistribution and use|This (?:program|library|software|file) is|This Source Code|This is free)\b)"
)
HINT = r"(?i)licen[sc]|permission|redistribut|free\s+(?:and\s+unencumbered\s+)?software|distributed\s+in|copyright|(?:released|distributed|available|published|provided|offered)\s+under|CC0"
# Words after which a licence is named to say that it does not apply.
DENIAL = r"\b(?i:not|never|nor|cannot|no longer|isn[^a-z]t|wasn[^a-z]t|aren[^a-z]t)(?i: be| been| yet| currently)?"
# Line ends at which a sentence that is not known is tried in parts.
LINE_END = rf"(?<!{DENIAL}\s{{0,3}})\n"
# The owner in a sentence that names it stands for any owner.
OWNER = r"^neither the names? of .+ nor the names? of (?:its|their|any|the) contributors?(?= may )"
ANY_OWNER = "neither the name of the copyright holder nor the names of its contributors"
# What follows a short form's first words, in a normalised sentence.
NAMED = (
    rf"^(?:(?:.* )?(?<!{DENIAL} )(?:licensed|released|distributed|available|published|provided|offered) under (?:the )?(?:terms (?:and conditions )?of )?(?:either (?:of )?|both )?"
    r"|spdx license identifier |licen[sc]e )(.+)$"
)
ASIDE = r" see .*$| with [a-z0-9 ]*?(?:exception(?: [0-9]+)*|note)(?= |$)|(?<!or) at your option$"
FILLER = r"(?:^| )(?:the|licen[sc]e|version|gnu|international|unported)(?= |$)|(?<=[0-9]) 0(?= |$)"
BETWEEN_NAMES = r" (?:or|and) (?!later|any later|at your option any)"


def _normal(text: Column) -> Column:
    later = F.regexp_replace(F.lower(text), r"(?<=[0-9])\+(?![0-9])", " or later ")
    return F.trim(F.regexp_replace(later, r"[^\p{L}\p{N}]+", " "))


def _plain(sentence: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _lookup(table: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for item in table.items() for x in item))


def licence_sentences(text: Column) -> Column:
    """The identifiers of a text's licence sentences, in order.

    Texts are cut both into sentences and into lines, as a licence line may follow text that lacks
    a stop; a sentence that runs over several lines is found by the first cut only.
    """
    known = _lookup({_plain(sentence): name for name, sentence in SENTENCES.items()})
    names = _lookup({form: f"named {name}" for name, forms in NAMES.items() for form in forms})

    def name(form: Column) -> Column:
        return names[F.trim(F.regexp_replace(F.regexp_replace(form, r"(?: |(?<=gpl))v ?(?=[0-9])", " "), FILLER, ""))]

    def named(sentence: Column) -> Column:
        forms = lambda rest: F.when(rest != "", F.transform(F.split(F.regexp_replace(rest, ASIDE, ""), BETWEEN_NAMES), name)).otherwise(F.array().cast("array<string>"))
        return _with(F.regexp_extract(sentence, NAMED, 1), forms)

    def identifiers(part: Column) -> Column:
        return _with(_normal(part), lambda sentence: _with(known[F.regexp_replace(sentence, OWNER, ANY_OWNER)], lambda found: F.when(found.isNotNull(), F.array(found)).otherwise(named(sentence))))

    def sentence_or_lines(part: Column) -> Column:
        """A sentence that is not known as a whole is tried line by line."""
        lines = F.flatten(F.transform(F.split(part, LINE_END), identifiers))
        whole = lambda found: (F.size(found) > 0) & F.forall(found, lambda x: x.isNotNull())
        return _with(identifiers(part), lambda found: F.when(whole(found) | ~part.contains("\n"), found).otherwise(lines))

    return F.filter(F.flatten(F.transform(F.split(text, SENTENCE_END), sentence_or_lines)), lambda x: x.isNotNull())


def licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (identifiers in order), ``licences`` (distinct, in order) for each row.

    A null or empty text, like one without a known sentence, has empty arrays.
    """
    text = F.col("text")
    nothing = F.array().cast("array<string>")
    found = documents.select("doc_id", F.when(text.rlike(HINT), licence_sentences(text)).otherwise(nothing).alias("sentences"))
    starts = F.sequence(F.lit(1), F.size("sentences"))

    def licence_at(start: Column) -> Column:
        """The first rule whose identifiers all follow from this sentence on."""
        fits = [F.when(F.slice("sentences", start, len(rule)) == F.array(*map(F.lit, rule)), F.lit(name)) for name, rule in RULES]
        return F.coalesce(*fits)

    matched = F.array_distinct(F.filter(F.transform(starts, licence_at), lambda name: name.isNotNull()))
    return found.withColumn("licences", F.when(F.size("sentences") > 0, matched).otherwise(nothing))


def run_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licences of every document."""
    return licences(read_table(spark, base, "documents"))
