"""Table maintenance: batch inserts with new ids, derived-table synchronisation, key and
reference audits, domain checks and reference actions for parent deletions.

The database enforced these row by row with triggers and constraints; here each is one job
over a whole batch.  Audits reduce the child or keyed table by its key before any join, so a
hot key costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rentwise.functions.literals import instant
from rentwise.operators.global_order import with_global_position
from rentwise.operators.skew import salted_lookup_join
from rentwise.sources.tables import TableSource

# ---------------------------------------------------------------- batch inserts


def insert_batch(
    table: DataFrame,
    batch: DataFrame,
    id_col: str,
    order: list[Column],
    as_of: dt.datetime,
    stamp: str = "last_update",
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """The rows to insert for ``batch``: consecutive ids after the table's largest, assigned in
    ``order``; the modification stamp set to ``as_of``; absent columns filled from ``defaults``
    or null.  Columns come out in the table's order.

    Positions come from a distributed global order, so no task holds the whole batch.
    """
    largest = table.agg(F.max(id_col).alias("m")).first()["m"] or 0
    ranked = with_global_position(batch, order, position="_k")
    ranked = ranked.withColumn(id_col, F.lit(largest) + F.col("_k")).withColumn(stamp, instant(as_of))
    defaults = defaults or {}
    cols = []
    for field in table.schema.fields:
        if field.name in ranked.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return ranked.select(*cols)


def append_rows(batch: DataFrame, table_dir: str) -> None:
    """Append a batch to a table folder as new Parquet files; existing files are untouched."""
    batch.write.mode("append").parquet(table_dir)


# ---------------------------------------------------------------- derived tables


def sync_inserts(derived: DataFrame, inserted: DataFrame) -> DataFrame:
    """Add the derived columns of inserted source rows."""
    return derived.unionByName(inserted.select(*derived.columns))


def sync_updates(derived: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rewrite rows found by their old key when the key or a tracked column changed.

    ``updates`` holds ``old_<key>`` and the new image.  Changes are compared null-safely, so a
    change to or from null counts; unchanged updates leave the table as it was.
    """
    tracked = [c for c in derived.columns if c != key]
    old = derived.select(F.col(key).alias(f"old_{key}"), *[F.col(c).alias(f"old_{c}") for c in tracked])
    joined = updates.join(old, f"old_{key}")
    same = F.col(key).eqNullSafe(F.col(f"old_{key}"))
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    changed = joined.where(~same)
    kept = derived.join(changed.select(F.col(f"old_{key}").alias(key)), key, "left_anti")
    return kept.unionByName(changed.select(*derived.columns))


def sync_deletes(derived: DataFrame, deleted_keys: DataFrame, key: str) -> DataFrame:
    """Remove rows whose source row was deleted."""
    return derived.join(deleted_keys.select(key), key, "left_anti")


def apply_changes(derived: DataFrame, inserts: DataFrame, updates: DataFrame, deletes: DataFrame, key: str) -> DataFrame:
    """A derived table after a batch of source inserts, updates and deletes, in that order."""
    return sync_deletes(sync_updates(sync_inserts(derived, inserts), updates, key), deletes, key)


# ---------------------------------------------------------------- key audits

# Primary and unique keys of the twelve tables.
KEYS = [
    ("payment", ["payment_id"]),
    ("rental", ["rental_id"]),
    ("rental", ["rental_date", "inventory_id", "customer_id"]),
    ("renter", ["customer_id"]),
    ("inventory", ["inventory_id"]),
    ("film", ["film_id"]),
    ("film_category", ["film_id", "category_id"]),
    ("category", ["category_id"]),
    ("film_actor", ["actor_id", "film_id"]),
    ("actor", ["actor_id"]),
    ("staff", ["staff_id"]),
    ("store", ["store_id"]),
    ("heart_exam", ["record_id"]),
]


def _as_text(col: Column) -> Column:
    # plain text of a key value; timestamps show a fraction only when it is non-zero
    return F.coalesce(col.cast("string"), F.lit("NULL"))


def key_breaches(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one stored row (exact repeats included)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(
        F.lit(f"{table}.{','.join(keys)}").alias("key_name"),
        F.concat_ws("|", *[_as_text(F.col(k)) for k in keys]).alias("key_value"),
        "occurrences",
    )


def audit_keys(src: TableSource, keys=KEYS) -> DataFrame:
    parts = [key_breaches(src.table(t), t, cols) for t, cols in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_audit_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    return audit_keys(TableSource(spark, base))


def _key_sql(table: str, cols: list[str]) -> str:
    values = " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), 'NULL')" for c in cols)
    return (
        f"SELECT '{table}.{','.join(cols)}' AS key_name, {values} AS key_value, COUNT(*) AS occurrences "
        f"FROM {table} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"
    )


AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_key_sql(t, c) for t, c in KEYS)

# ---------------------------------------------------------------- reference audits

# Declared references: child table, child column, parent table, parent key.
REFERENCES = [
    ("payment", "customer_id", "renter", "customer_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("renter", "store_id", "store", "store_id"),
    ("staff", "store_id", "store", "store_id"),
]


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Non-null child values with no parent row, and how many child rows hold each."""
    counted = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(key).alias("v"))
    return counted.join(parents, "v", "left_anti").select(
        F.lit(name).alias("reference"), F.col("v").cast(LongType()).alias("orphan_value"), "child_rows"
    )


def audit_references(src: TableSource, references=REFERENCES) -> DataFrame:
    parts = [orphans(src.table(c), cc, src.table(p), pk, f"{c}.{cc}") for c, cc, p, pk in references]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_audit_orphan_references(spark: SparkSession, base: str) -> DataFrame:
    return audit_references(TableSource(spark, base))


AUDIT_ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS reference, CAST({cc} AS BIGINT) AS orphan_value, COUNT(*) AS child_rows FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pk in REFERENCES
)

# ---------------------------------------------------------------- domain audits

# Allowed values of the film rating enumeration and the special-features set.
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
SPECIAL_FEATURES = ["Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes"]

# Column rules of the source schema: (table, column, rule, argument).
DOMAIN_RULES = [
    ("film", "title", "not_null", None),
    ("film", "title", "max_length", 128),
    ("film", "rating", "enum", RATINGS),
    ("film", "special_features", "set", SPECIAL_FEATURES),
    ("renter", "first_name", "not_null", None),
    ("renter", "first_name", "max_length", 45),
    ("renter", "last_name", "not_null", None),
    ("renter", "last_name", "max_length", 45),
    ("renter", "email", "max_length", 50),
    ("renter", "address", "not_null", None),
    ("renter", "address", "max_length", 50),
    ("renter", "address2", "max_length", 50),
    ("renter", "district", "not_null", None),
    ("renter", "district", "max_length", 20),
    ("renter", "postal_code", "max_length", 10),
    ("renter", "phone", "not_null", None),
    ("renter", "phone", "max_length", 20),
]


def _violation(column: str, rule: str, arg) -> Column:
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return c.isNotNull() & (F.char_length(c) > arg)
    if rule == "enum":
        return c.isNotNull() & ~c.isin(arg)
    if rule == "set":
        allowed = F.array(*[F.lit(v) for v in arg])
        elements = F.split(c, ",", -1)
        return c.isNotNull() & (c != F.lit("")) & (F.size(F.array_except(elements, allowed)) > 0)
    raise ValueError(f"unknown rule {rule}")


def audit_domains(src: TableSource, rules=DOMAIN_RULES) -> DataFrame:
    """Violations per rule, zero counts included, with one aggregation pass per table."""
    out = None
    for table in dict.fromkeys(t for t, _, _, _ in rules):
        mine = [(i, c, r, a) for i, (t, c, r, a) in enumerate(rules) if t == table]
        counts = src.table(table).agg(*[F.count_if(_violation(c, r, a)).alias(f"r{i}") for i, c, r, a in mine])
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(i).alias("pos"),
                            F.lit(table).alias("table_name"),
                            F.lit(c).alias("column_name"),
                            F.lit(r).alias("rule"),
                            F.col(f"r{i}").alias("violations"),
                        )
                        for i, c, r, a in mine
                    ]
                )
            ).alias("x")
        ).select("x.*")
        out = stacked if out is None else out.unionByName(stacked)
    return out.orderBy("pos").drop("pos")


def run_audit_column_domains(spark: SparkSession, base: str) -> DataFrame:
    return audit_domains(TableSource(spark, base))


def _domain_sql() -> str:
    parts = []
    for t, c, r, a in DOMAIN_RULES:
        if r == "not_null":
            cond = f"{c} IS NULL"
        elif r == "max_length":
            cond = f"length({c}) > {a}"
        elif r == "enum":
            cond = f"{c} NOT IN ({', '.join(repr(v) for v in a)})"
        else:
            allowed = ", ".join(repr(v) for v in a)
            cond = f"{c} <> '' AND len(list_filter(string_split({c}, ','), lambda x: x NOT IN ({allowed}))) > 0"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, COUNT(*) FILTER (WHERE {cond}) AS violations FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


AUDIT_COLUMN_DOMAINS_SQL = _domain_sql()

# ---------------------------------------------------------------- reference actions


def set_null_on_delete(child: DataFrame, column: str, deleted_keys: DataFrame) -> DataFrame:
    """``child`` with ``column`` set to null where it names a deleted parent; every row kept.

    ``deleted_keys`` has one column named like ``column``; it is made distinct before the join
    so each child row matches at most once.
    """
    gone = deleted_keys.select(column).distinct().withColumn("_gone", F.lit(True))
    joined = child.join(gone, column, "left")
    dtype = child.schema[column].dataType
    return joined.select(
        *[
            F.when(F.col("_gone"), F.lit(None).cast(dtype)).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
            for c in child.columns
        ]
    )


def restrict_deletions(requested: DataFrame, key: str, child: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split requested parent deletions into (refused, allowed): a deletion is refused when any
    child row names the parent."""
    named = child.select(F.col(column).alias(key)).where(F.col(key).isNotNull()).distinct()
    refused = requested.join(named, key, "left_semi")
    allowed = requested.join(named, key, "left_anti")
    return refused, allowed


def delete_rows(parent: DataFrame, allowed: DataFrame, key: str) -> DataFrame:
    """``parent`` without the rows whose key is in ``allowed``."""
    return parent.join(allowed.select(key), key, "left_anti")


def cascade_key_updates(child: DataFrame, column: str, key_changes: DataFrame) -> DataFrame:
    """``child`` with ``column`` rewritten from a parent's old key to its new key.

    ``key_changes`` has ``old_key`` and ``new_key`` with at most one row per old key; rows whose
    value names no changed parent are unchanged.  Every child row is kept; the rows of a parent
    with very many children are spread over several tasks.
    """
    changes = key_changes.select(F.col("old_key").alias(column), F.col("new_key").alias("_new"))
    joined = salted_lookup_join(child, changes, column, child.columns, how="left")
    return joined.select(
        *[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c) for c in child.columns]
    )
