"""The rental database's views, as DataFrame functions.

Per-film and per-actor texts (actor lists, film portfolios) are aggregated per film or actor
only; the lists are sorted by Unicode code point, which is the byte order Spark uses to compare
strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import capitalize_first, full_name
from rentwise.sources.tables import TableSource

# ---------------------------------------------------------------- directories


def customer_directory(renter: DataFrame) -> DataFrame:
    """Customer list: id, full name, address, postcode, phone, city, country, note, store."""
    return renter.select(
        F.col("customer_id").alias("ID"),
        full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        F.when(F.col("active"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("SID"),
    )


def run_customer_directory(spark: SparkSession, base: str) -> DataFrame:
    return customer_directory(TableSource(spark, base).renter)


CUSTOMER_DIRECTORY_SQL = """
SELECT customer_id AS ID, first_name || ' ' || last_name AS name, address, postal_code AS zip_code, phone, city, country,
       CASE WHEN active THEN 'active' ELSE '' END AS notes, store_id AS SID
FROM renter
"""


def staff_directory(staff: DataFrame) -> DataFrame:
    """Staff list: id, full name, address, postcode, phone, city, country, store."""
    return staff.select(
        F.col("staff_id").alias("ID"),
        full_name("first_name", "last_name").alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        F.col("store_id").alias("SID"),
    )


def run_staff_directory(spark: SparkSession, base: str) -> DataFrame:
    return staff_directory(TableSource(spark, base).staff)


STAFF_DIRECTORY_SQL = """
SELECT staff_id AS ID, first_name || ' ' || last_name AS name, address, postal_code AS zip_code, phone, city, country,
       store_id AS SID
FROM staff
"""

# ---------------------------------------------------------------- film catalogue


def _film_actor_names(film_actor: DataFrame, actor: DataFrame, capitalized: bool) -> DataFrame:
    """``film_id, actors``: the film's distinct actors as sorted, comma-joined names."""
    if capitalized:
        name = F.concat(capitalize_first("first_name"), F.lit(" "), capitalize_first("last_name"))
    else:
        name = full_name("first_name", "last_name")
    names = actor.select("actor_id", name.alias("actor_name"))
    links = film_actor.select("film_id", "actor_id").dropDuplicates(["film_id", "actor_id"])
    return (
        links.join(names, "actor_id")
        .groupBy("film_id")
        .agg(F.array_join(F.array_sort(F.collect_list("actor_name")), ", ").alias("actors"))
    )


def film_catalog(
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    capitalized: bool = False,
) -> DataFrame:
    """A row per film and category name with price, length, rating and the actor list.

    Films with no category keep one row with a null category; films with no actor get null.
    """
    cats = (
        film_category.select("film_id", "category_id")
        .join(F.broadcast(category.select("category_id", F.col("name").alias("category"))), "category_id", "left")
        .select("film_id", "category")
        .dropDuplicates(["film_id", "category"])
    )
    films = film.select(
        F.col("film_id").alias("FID"),
        "title",
        "description",
        "length",
        "rating",
        F.col("rental_rate").alias("price"),
        "film_id",
    )
    actors = _film_actor_names(film_actor, actor, capitalized)
    return (
        films.join(cats, "film_id", "left")
        .join(actors, "film_id", "left")
        .select("FID", "title", "description", "category", "price", "length", "rating", "actors")
    )


def run_film_catalog(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return film_catalog(s.film, s.film_category, s.category, s.film_actor, s.actor)


def run_film_catalog_capitalized(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return film_catalog(s.film, s.film_category, s.category, s.film_actor, s.actor, capitalized=True)


def _film_catalog_sql(name_expr: str) -> str:
    return f"""
WITH fa AS (SELECT DISTINCT film_id, actor_id FROM film_actor),
names AS (SELECT fa.film_id, string_agg({name_expr}, ', ' ORDER BY {name_expr}) AS actors
          FROM fa JOIN actor a ON a.actor_id = fa.actor_id GROUP BY fa.film_id),
cats AS (SELECT DISTINCT fc.film_id, c.name AS category FROM film_category fc LEFT JOIN category c ON c.category_id = fc.category_id)
SELECT f.film_id AS FID, f.title, f.description, cats.category, f.rental_rate AS price, f.length, f.rating, names.actors
FROM film f LEFT JOIN cats ON cats.film_id = f.film_id LEFT JOIN names ON names.film_id = f.film_id
"""


FILM_CATALOG_SQL = _film_catalog_sql("a.first_name || ' ' || a.last_name")
FILM_CATALOG_CAPITALIZED_SQL = _film_catalog_sql(
    "upper(substring(a.first_name, 1, 1)) || lower(substring(a.first_name, 2)) || ' ' || "
    "upper(substring(a.last_name, 1, 1)) || lower(substring(a.last_name, 2))"
)

# ---------------------------------------------------------------- actor portfolio


def actor_portfolio(
    actor: DataFrame, film_actor: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Per actor: ``cat: title, title; cat2: title`` over the actor's films, sorted at both
    levels; actors without films (or whose films have no category) get null."""
    links = film_actor.select("actor_id", "film_id").dropDuplicates(["actor_id", "film_id"])
    cats = film_category.select("film_id", "category_id").join(
        F.broadcast(category.select("category_id", F.col("name").alias("category_name"))), "category_id"
    )
    titled = links.join(film.select("film_id", "title"), "film_id").join(cats, "film_id")
    parts = (
        titled.dropDuplicates(["actor_id", "film_id", "category_name"])
        .groupBy("actor_id", "category_name")
        .agg(F.array_join(F.array_sort(F.collect_list("title")), ", ").alias("titles"))
        .select("actor_id", "category_name", F.concat(F.col("category_name"), F.lit(": "), F.col("titles")).alias("part"))
    )
    info = parts.groupBy("actor_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("category_name", "part"))), lambda s: s["part"]), "; "
        ).alias("film_info")
    )
    return actor.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


def run_actor_portfolio(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return actor_portfolio(s.actor, s.film_actor, s.film, s.film_category, s.category)


ACTOR_PORTFOLIO_SQL = """
WITH t AS (
  SELECT DISTINCT fa.actor_id, f.film_id, f.title, c.name AS category_name
  FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa JOIN film f ON f.film_id = fa.film_id
  JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id),
p AS (SELECT actor_id, category_name, category_name || ': ' || string_agg(title, ', ' ORDER BY title) AS part
      FROM t GROUP BY actor_id, category_name),
i AS (SELECT actor_id, string_agg(part, '; ' ORDER BY category_name, part) AS film_info FROM p GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN i ON i.actor_id = a.actor_id
"""
