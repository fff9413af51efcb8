"""Imports into the lake: full, filtered and null-token text imports, whole-schema imports
with a manifest, range-split reads, incremental appends with a saved mark, last-modified
merges into snapshots, the catalogue listing, and the film and sales text round trips.

Every write is a distributed Spark write.  Work that can be repeated after a failure is laid
out so that a repeat is harmless: append batches are named by their key range, snapshots by
their version, and a mark is saved only after the data it covers is in place.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rentwise.functions.literals import instant, wall_clock
from rentwise.operators.ranges import read_in_ranges
from rentwise.operators.versions import latest_versions
from rentwise.plans import revenue, views
from rentwise.plans.reference_sql import CURRENT_PAYMENTS_CTE
from rentwise.session import work_path
from rentwise.sources.catalog import column_listing
from rentwise.sources.tables import ALL_TABLES, RENTAL_TABLES, TableSource
from rentwise.sources.text import read_csv_header, read_csv_typed, read_text, write_text
from rentwise.sources.versioned import rows_at

# ---------------------------------------------------------------- full and filtered imports


def import_table(df: DataFrame, target: str, null_token: str = "null") -> DataFrame:
    """Copy ``df`` to a new comma-separated folder, null written as ``null_token``.

    The target must not exist: the write refuses it and leaves it untouched.  Returns the rows
    read back from the folder with ``df``'s column names and types.
    """
    write_text(df, target, mode="errorifexists", null_token=null_token)
    return read_text(df.sparkSession, target, df.schema, null_token=null_token)


def run_table_full_import(spark: SparkSession, base: str) -> DataFrame:
    return import_table(TableSource(spark, base).payment, work_path(spark, "payment-import"))


# Imports that copy payment unchanged read back every stored row.
PAYMENT_ROWS_SQL = "SELECT * FROM payment"


FILTERED_IMPORT_AFTER = dt.datetime(2024, 7, 1)
FILTERED_IMPORT_COLUMNS = ["rental_id", "rental_date", "return_date"]


def import_where(df: DataFrame, predicate, columns: list[str], target: str) -> DataFrame:
    """Import only matching rows and listed columns; the filter and the column list reach the
    scan, so the source reads no more than it must."""
    return import_table(df.where(predicate).select(*columns), target)


def run_filtered_import(spark: SparkSession, base: str) -> DataFrame:
    rental = TableSource(spark, base).rental
    return import_where(
        rental,
        F.col("return_date") > wall_clock(FILTERED_IMPORT_AFTER),
        FILTERED_IMPORT_COLUMNS,
        work_path(spark, "rental-filtered-import"),
    )


FILTERED_IMPORT_SQL = """
SELECT rental_id, rental_date, return_date FROM rental WHERE return_date > TIMESTAMP '2024-07-01 00:00:00'
"""

# ---------------------------------------------------------------- null tokens

NULL_STRING_TOKEN = "Empty description"
NULL_OTHER_TOKEN = "999999"
NULL_TOKEN_COLUMNS = [
    "film_id",
    "title",
    "description",
    "release_year",
    "original_language_id",
    "length",
    "rating",
    "special_features",
]


# Stands for null where no value is null; no stored text is this control character alone.
NO_TOKEN = "\x01"


def with_null_tokens(df: DataFrame, string_token: str, other_token: str) -> DataFrame:
    """Every column as text: null strings become ``string_token``, other nulls ``other_token``."""
    cols = []
    for f in df.schema.fields:
        token = string_token if isinstance(f.dataType, StringType) else other_token
        cols.append(F.coalesce(F.col(f.name).cast(StringType()), F.lit(token)).alias(f.name))
    return df.select(*cols)


def import_with_null_tokens(
    df: DataFrame, target: str, string_token: str = NULL_STRING_TOKEN, other_token: str = NULL_OTHER_TOKEN
) -> DataFrame:
    """Import to text with distinct stand-ins for null strings and null non-strings; returns
    the text read back, in which nothing is null.  A stored value equal to a token cannot be told
    apart from it."""
    tokened = with_null_tokens(df, string_token, other_token)
    write_text(tokened, target, null_token=NO_TOKEN)
    return read_text(df.sparkSession, target, tokened.schema, null_token=NO_TOKEN)


def run_null_token_import(spark: SparkSession, base: str) -> DataFrame:
    film = TableSource(spark, base).film.select(*NULL_TOKEN_COLUMNS)
    return import_with_null_tokens(film, work_path(spark, "film-null-tokens"))


NULL_TOKEN_IMPORT_SQL = f"""
SELECT CAST(film_id AS VARCHAR) AS film_id, COALESCE(title, '{NULL_STRING_TOKEN}') AS title,
       COALESCE(description, '{NULL_STRING_TOKEN}') AS description,
       COALESCE(CAST(release_year AS VARCHAR), '{NULL_OTHER_TOKEN}') AS release_year,
       COALESCE(CAST(original_language_id AS VARCHAR), '{NULL_OTHER_TOKEN}') AS original_language_id,
       COALESCE(CAST(length AS VARCHAR), '{NULL_OTHER_TOKEN}') AS length,
       COALESCE(rating, '{NULL_STRING_TOKEN}') AS rating, COALESCE(special_features, '{NULL_STRING_TOKEN}') AS special_features
FROM film
"""

# ---------------------------------------------------------------- whole schema

MANIFEST_SCHEMA = StructType(
    [
        StructField("object_name", StringType(), False),
        StructField("object_kind", StringType(), False),
        StructField("row_count", LongType(), False),
    ]
)


def rental_views(src: TableSource) -> dict[str, DataFrame]:
    """The seven views of the rental database, by name."""
    return {
        "customer_directory": views.customer_directory(src.renter),
        "film_catalog": views.film_catalog(src.film, src.film_category, src.category, src.film_actor, src.actor),
        "film_catalog_capitalized": views.film_catalog(
            src.film, src.film_category, src.category, src.film_actor, src.actor, capitalized=True
        ),
        "staff_directory": views.staff_directory(src.staff),
        "sales_by_store": revenue.sales_by_store(src),
        "sales_by_film_category": revenue.sales_by_film_category(src),
        "actor_portfolio": views.actor_portfolio(src.actor, src.film_actor, src.film, src.film_category, src.category),
    }


def import_all(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    views_: dict[str, DataFrame],
    warehouse: str,
    mode: str = "errorifexists",
    concurrency: int = 4,
) -> DataFrame:
    """Write every table and view to its own Parquet folder under ``warehouse``.

    Objects are written by a few concurrent Spark jobs (each itself distributed).  Returns a
    manifest: object_name, object_kind (table or view) and the row count read back from the
    written files' footers.
    """
    objects = [(n, "table", df) for n, df in tables.items()] + [(n, "view", df) for n, df in views_.items()]

    def write_one(item):
        name, kind, df = item
        path = os.path.join(warehouse, name)
        df.write.mode(mode).parquet(path)
        return name, kind, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        manifest = list(pool.map(write_one, objects))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def run_whole_schema_import(spark: SparkSession, base: str) -> DataFrame:
    src = TableSource(spark, base)
    tables = {name: src.table(name) for name in RENTAL_TABLES}
    return import_all(spark, tables, rental_views(src), work_path(spark, "warehouse"))


# ---------------------------------------------------------------- range-split reads

PARALLEL_RANGES = 8


def run_parallel_range_import(spark: SparkSession, base: str, n: int = PARALLEL_RANGES) -> DataFrame:
    payment = TableSource(spark, base).payment
    bounds = payment.agg(F.min("payment_id").alias("lo"), F.max("payment_id").alias("hi")).first()
    lo = bounds["lo"] if bounds["lo"] is not None else 0
    hi = bounds["hi"] if bounds["hi"] is not None else 0
    return read_in_ranges(payment, "payment_id", lo, hi + 1, n)


# ---------------------------------------------------------------- saved marks


def save_mark(spark: SparkSession, state_path: str, mark, data_type) -> None:
    """Record a high-water mark - called only after the data it covers is written.

    Each mark is added under the next number, so a save that stops half-way leaves the last one.
    """
    earlier = rows_at(spark, state_path)
    number = 0 if earlier is None else 1 + earlier.agg(F.max("number")).first()[0]
    schema = StructType([StructField("number", LongType(), True), StructField("mark", data_type, True)])
    spark.createDataFrame([(number, mark)], schema).coalesce(1).write.mode("append").parquet(state_path)


def load_mark(spark: SparkSession, state_path: str, default=None):
    """The newest saved mark, or ``default`` when none has been saved."""
    saved = rows_at(spark, state_path)
    return default if saved is None else saved.orderBy(F.desc("number")).first()["mark"]


@dataclass
class AppendResult:
    appended: DataFrame
    mark: object


def incremental_append(source: DataFrame, target: str, check_col: str, last_value=None) -> AppendResult:
    """Append rows whose ``check_col`` is above ``last_value`` (all rows when it is None).

    The batch goes to a folder named by its key range, so replaying the same batch rewrites the
    same folder; the new mark (the greatest key appended, or the old one) is saved afterwards.
    """
    spark = source.sparkSession
    data_type = source.schema[check_col].dataType
    delta = source if last_value is None else source.where(F.col(check_col) > F.lit(last_value))
    stats = delta.agg(F.count(F.lit(1)).alias("n"), F.min(check_col).alias("lo"), F.max(check_col).alias("hi")).first()
    state = os.path.join(target, "_mark")
    if stats["n"] == 0:
        save_mark(spark, state, last_value, data_type)
        return AppendResult(source.limit(0), last_value)
    batch = os.path.join(target, "batches", f"{check_col}_{stats['lo']}_{stats['hi']}")
    delta.write.mode("overwrite").parquet(batch)
    new_mark = stats["hi"] if stats["hi"] is not None else last_value
    save_mark(spark, state, new_mark, data_type)
    return AppendResult(spark.read.parquet(batch), new_mark)


def landed_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every row appended to ``target`` so far."""
    return spark.read.parquet(os.path.join(target, "batches", "*"))


def run_incremental_append_import(spark: SparkSession, base: str) -> DataFrame:
    target = work_path(spark, "payment-landing")
    payment = TableSource(spark, base).payment
    return incremental_append(payment, target, "payment_id", load_mark(spark, os.path.join(target, "_mark"))).appended


# ---------------------------------------------------------------- last-modified merge

MERGE_MARK = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MERGE_UNTIL = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

SNAPSHOT_STATE_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("mark", TimestampType(), False),
        StructField("path", StringType(), False),
    ]
)


def _save_snapshot_state(spark: SparkSession, target: str, version: int, mark: dt.datetime, path: str) -> None:
    spark.createDataFrame([(version, mark, path)], SNAPSHOT_STATE_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(target, "_state")
    )


def snapshot_state(spark: SparkSession, target: str):
    """(version, mark, path) of the newest complete snapshot, or None."""
    saved = rows_at(spark, os.path.join(target, "_state"))
    return None if saved is None else saved.orderBy(F.desc("version")).first()


def initial_snapshot(source: DataFrame, target: str, key: str, mark: dt.datetime, stamp: str = "last_update") -> DataFrame:
    """Version 0: per key the stored row with the latest stamp below ``mark``."""
    spark = source.sparkSession
    path = os.path.join(target, "snapshots", "v0")
    latest_versions(source.where(F.col(stamp) < instant(mark)), key, stamp).write.mode("overwrite").parquet(path)
    _save_snapshot_state(spark, target, 0, mark, path)
    return spark.read.parquet(path)


def merge_modified(source: DataFrame, target: str, key: str, until: dt.datetime, stamp: str = "last_update") -> DataFrame:
    """Bring the newest snapshot up to date with rows where mark <= stamp < until.

    Only the modified range is read (a pushed filter).  Snapshot and delta are reduced per key
    to the greatest stamp, so a delta row replaces its base row, new keys are added and nothing
    is deleted.  The result is written as the next version and only then recorded with the new
    mark; a crash before that leaves the previous snapshot current, and a replay with the same
    mark produces the same snapshot.
    """
    spark = source.sparkSession
    state = snapshot_state(spark, target)
    if state is None:
        raise ValueError(f"no snapshot under {target}; write an initial snapshot first")
    mark = state["mark"]
    delta = source.where((F.col(stamp) >= instant(mark)) & (F.col(stamp) < instant(until)))
    base = spark.read.parquet(state["path"])
    merged = latest_versions(base.unionByName(delta), key, stamp)
    version = state["version"] + 1
    path = os.path.join(target, "snapshots", f"v{version}")
    merged.write.mode("overwrite").parquet(path)
    _save_snapshot_state(spark, target, version, until, path)
    return spark.read.parquet(path)


def run_lastmodified_merge_import(spark: SparkSession, base: str) -> DataFrame:
    rental = TableSource(spark, base).rental
    target = work_path(spark, "rental-snapshots")
    initial_snapshot(rental, target, "rental_id", MERGE_MARK)
    return merge_modified(rental, target, "rental_id", MERGE_UNTIL)


LASTMODIFIED_MERGE_IMPORT_SQL = """
SELECT * FROM rental WHERE last_update < TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""

# ---------------------------------------------------------------- current versions


def run_payment_latest_versions(spark: SparkSession, base: str) -> DataFrame:
    return latest_versions(TableSource(spark, base).payment, "payment_id")


PAYMENT_LATEST_VERSIONS_SQL = f"WITH {CURRENT_PAYMENTS_CTE} SELECT * FROM cur_pay"

# ---------------------------------------------------------------- catalogue


def run_source_catalog_listing(spark: SparkSession, base: str) -> DataFrame:
    src = TableSource(spark, base)
    return column_listing(spark, {name: src.table(name) for name in ALL_TABLES})


_TABLE_LIST = ", ".join(f"'{t}'" for t in ALL_TABLES)
SOURCE_CATALOG_LISTING_SQL = f"""
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
         WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' WHEN 'BLOB' THEN 'binary'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ({_TABLE_LIST})
"""

# ---------------------------------------------------------------- film selection and union

EXTEND_FROM_YEAR = 2008


def released_since(film: DataFrame, year: int = EXTEND_FROM_YEAR) -> DataFrame:
    """Films released in ``year`` or later; a null release year is not selected."""
    return film.where(F.col("release_year") >= year)


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """``first`` followed by ``second``, columns matched by name, no key check."""
    return first.unionByName(second)


def save_columnar(df: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` with ``df`` as Parquet and return what was written."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


# ---------------------------------------------------------------- typed sale-line text

# Declared schema of sale-line text, read by position.
SALES_SCHEMA = StructType(
    [
        StructField("date", DateType(), True),
        StructField("product", StringType(), True),
        StructField("category", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("price", DoubleType(), True),
    ]
)
SALES_DATE_FORMAT = "yyyy-MM-dd"


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """Sale lines with a header, read by position with the declared schema and date format."""
    return read_csv_typed(spark, path, SALES_SCHEMA, date_format=SALES_DATE_FORMAT)


# ---------------------------------------------------------------- customer extracts


@dataclass
class ExtractReports:
    by_city: DataFrame
    of_country: DataFrame
    newest_first: DataFrame
    combined: DataFrame


def combine_extracts(spark: SparkSession, paths: list[str], target: str, country: str) -> ExtractReports:
    """Read text extracts (header, all columns text), concatenate them keeping every row, save
    the union as header-less text and report by city, for one country and newest first."""
    parts = [read_csv_header(spark, p) for p in paths]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.union(p)
    write_text(combined, target, mode="overwrite", header=False)
    saved = read_text(spark, target, combined.schema)
    by_city = saved.groupBy("city").agg(F.count(F.lit(1)).alias("customers")).orderBy(F.col("customers").desc(), "city")
    return ExtractReports(
        by_city=by_city,
        of_country=saved.where(F.col("country") == F.lit(country)),
        newest_first=saved.orderBy(F.col("create_date").desc_nulls_last(), F.col("customer_id")),
        combined=saved,
    )


