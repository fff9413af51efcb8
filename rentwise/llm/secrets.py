"""Secrets in texts, told apart from copied examples by how many owners share them.

Three patterns find assignments, access keys and long hexadecimal strings.  Any other long string
of letters and digits is only a candidate: the same key in the texts of many owners is an example
that people copy, and so is one that a single owner has in a great many repositories, but one that
stays in a few places looks live.  So candidates are counted over the whole corpus, by distinct
owners and repositories, and the owner-specific ones are added.

All steps are DataFrame functions; positions count characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.frames import saved
from rentwise.sources.tables import read_table

KINDS = ("assign", "access", "hex", "live")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# pattern, the group that holds the secret, and its least length, in the order of KINDS
PATTERNS = (
    (ASSIGNMENT, 2, 8),
    (r"AKIA[A-Z0-9]+", 0, 16),
    (r"[0-9a-f]+", 0, 32),
    (r"[A-Za-z0-9+/_-]+", 0, 20),
)
# What each kind needs at least.  Most runs of word characters are ordinary words, so the patterns
# run only on texts that hold one of these; the last is a whole run with a digit and a letter.
HINTS = (
    ASSIGNMENT.replace("]+)", "]{8})"),
    r"AKIA[A-Z0-9]{12}",
    r"[0-9a-f]{32}",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20}",
)
#: A candidate that more owners than this share is a copied example.
MOST_OWNERS = 2
#: And so is one that lies in more repositories than this, whoever owns them.
MOST_REPOSITORIES = 50

SPAN = "array<struct<start: int, kind: int, end: int, value: bigint>>"


def _spans(text: Column, kind: int) -> Column:
    """All matches of a kind, in order, with the hash of the secret in each.

    Java's patterns give no positions: each match begins where the texts between the matches and
    the matches before it end.
    """
    pattern, group, least = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1), matches, values)
    # candidates need letters and digits
    mixed = (lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]")) if kind == 3 else (lambda value: F.lit(True))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["0"])
        end = start + F.coalesce(F.length(item["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(item["2"]).alias("value"))
        fits = (F.length(item["2"]) >= least) & mixed(item["2"])
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(HINTS[kind]), F.aggregate(steps, start, step)["spans"]).otherwise(F.array().cast(SPAN))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _may_hold_secrets() -> Column:
    hints = [F.col("text").rlike(hint) for hint in HINTS]
    return F.coalesce(hints[0] | hints[1] | hints[2] | hints[3], F.lit(False))


def _suspects(documents: DataFrame, owner: str, repository: str, keep: list[str]) -> DataFrame:
    """The rows whose text may hold a secret: columns ``keep`` under ``row``, and ``base`` and ``live`` spans.

    Candidates that overlap a span of the three base kinds add nothing to it and are left out.
    """
    text = F.col("text")
    hinted = documents.where(_may_hold_secrets()).select(
        F.struct(*keep).alias("row"), F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), "text"
    )
    hinted = hinted.withColumn("base", F.concat(*(_spans(text, kind) for kind in range(3)))).withColumn("loose", _spans(text, 3)).drop("text")
    apart = F.filter("loose", lambda x: ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    rows = hinted.select(F.monotonically_increasing_id().alias("id"), "row", "owner", "repository", "base", apart.alias("loose"))
    rows = saved(rows, "secret-candidates")
    candidates = rows.select("id", "owner", "repository", F.explode("loose").alias("span"))
    owners = candidates.groupBy("span.value", "owner", "repository").count().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    owners = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    specific = owners.where((F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES)).select("value")
    live = candidates.withColumn("value", F.col("span.value")).join(specific, "value")
    live = live.groupBy("id").agg(F.collect_list("span").alias("live"))
    return rows.join(live, "id", "left").select("row", "base", F.coalesce("live", F.array().cast(SPAN)).alias("live"), F.size("loose").alias("candidates"))


def secret_spans(documents: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """For each row: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``, ``spans``, ``n_live``, ``n_copied``.

    ``spans`` lists all spans as ``kind:start:end`` by start; ``base_sha256`` is the digest of the
    same list without the live-looking candidates.  ``n_copied`` counts candidates that too
    many owners or repositories share to be live.  A null text counts as empty and a null owner as no owner; a candidate of
    unknown owners only is live-looking.
    """
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    found = _suspects(documents, owner, repository, ["doc_id"])
    found = found.select(
        F.col("row.doc_id").alias("doc_id"),
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", "live")).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
        (F.col("candidates") - F.size("live")).cast("long").alias("n_copied"),
    )
    none = F.lit(0).cast("long")
    rest = documents.where(~_may_hold_secrets()).select(
        "doc_id", none.alias("n_assign"), none.alias("n_access"), none.alias("n_hex"), F.sha2(F.lit(""), 256).alias("base_sha256"), F.lit("").alias("spans"), none.alias("n_live"), none.alias("n_copied")
    )
    return rest.unionByName(found)


def redact_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with ``mask`` in place of every span in ``text``."""

    def step(state: Column, span: Column) -> Column:
        piece = F.concat(F.substr(F.col("row.text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        new = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(new, F.concat(state["parts"], F.array(piece))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(F.col("row.text"), state["at"] + 1))
    clean = F.aggregate(F.array_sort(F.concat("base", "live")), start, step, end)
    found = _suspects(documents, owner, repository, documents.columns).select(
        *(clean.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns)
    )
    return documents.where(~_may_hold_secrets()).unionByName(found)


def run_secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """The secrets of every document; a source owns its documents."""
    return secret_spans(read_table(spark, base, "documents"))
