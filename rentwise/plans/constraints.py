"""Loads that enforce a table's constraints, and deletions that follow its references.

A database checks each row as it is written.  Here a whole batch is judged at once: rows that break a
rule go to a quarantine with the reason, and a deletion reaches all tables in one commit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators.skew import salted_lookup_join
from rentwise.operators.versions import current_rentals
from rentwise.plans.maintenance import set_null_on_delete
from rentwise.plans.reference_sql import CURRENT_RENTALS_CTE
from rentwise.session import work_path
from rentwise.sources.tables import TableSource
from rentwise.sources.versioned import commit_tables, committed_tables

# ---------------------------------------------------------------- constrained loads


@dataclass
class Reference:
    """``column`` must name a row of ``parent``, whose key has the same name; ``rule`` is the reason given if not."""

    rule: str
    column: str
    parent: DataFrame


def constrained_load(rows: DataFrame, key: str, references: list[Reference], unique: list[str], target: str) -> DataFrame:
    """Load ``rows`` into ``target`` unless they break a rule; returns all with ``rejected_for``.

    ``rejected_for`` is null for loaded rows and else the broken rules, joined by commas.  As in SQL, a null
    refers to nothing and is never a duplicate.  Of rows that are equal in ``unique``, the one with the
    smallest ``key`` is loaded; rows with a broken reference don't take part in that.

    Loaded and rejected rows are written at once, to the folders ``rejected=false`` and ``rejected=true``.
    """
    spark = rows.sparkSession
    staged = work_path(spark, "load-staging")
    rows.write.parquet(staged)  # read once for each rule below
    rows = spark.read.schema(rows.schema).parquet(staged)
    judged, flags = rows, []
    for reference in references:
        column, flag = reference.column, f"_no_{reference.rule}"
        named = rows.where(F.col(column).isNotNull()).select(column).distinct()
        missing = named.join(reference.parent.select(column), column, "left_anti").withColumn(flag, F.lit(reference.rule))
        # a parent with very many rows must not send them all to one task
        judged = salted_lookup_join(judged, missing, column, [key], how="left")
        flags.append(flag)
    reasons = F.nullif(F.concat_ws(",", *flags), F.lit(""))
    judged = judged.select(*rows.columns, reasons.alias("rejected_for"))

    complete = F.lit(True)
    for column in unique:
        complete = complete & F.col(column).isNotNull()
    repeated = judged.where(F.col("rejected_for").isNull() & complete).groupBy(*unique).agg(F.min(key).alias("_first"), F.count("*").alias("_rows"))
    repeated = repeated.where("_rows > 1").drop("_rows")
    judged = judged.join(repeated, unique, "left")
    later = F.col("rejected_for").isNull() & (F.col(key) > F.col("_first"))
    judged = judged.withColumn("rejected_for", F.when(later, "duplicate").otherwise(F.col("rejected_for")))
    judged = judged.select(*rows.columns, "rejected_for", F.col("rejected_for").isNotNull().alias("rejected"))
    judged.write.partitionBy("rejected").parquet(target)
    return spark.read.parquet(target).drop("rejected")


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows that broke no rule, with their own columns; opens no other files."""
    return spark.read.parquet(target).where("rejected = 'false'").drop("rejected", "rejected_for")


def quarantined_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rejected rows with the rules they broke."""
    return spark.read.parquet(target).where("rejected = 'true'").drop("rejected")


def load_rentals(src: TableSource, target: str, rentals: DataFrame | None = None) -> DataFrame:
    """Load current rentals (or the given ones) under the references and the unique key of the rental table."""
    references = [Reference("inventory", "inventory_id", src.inventory), Reference("customer", "customer_id", src.renter), Reference("staff", "staff_id", src.staff)]
    rows = current_rentals(src.rental) if rentals is None else rentals
    return constrained_load(rows, "rental_id", references, ["rental_date", "inventory_id", "customer_id"], target)


def run_constrained_rental_load(spark: SparkSession, base: str) -> DataFrame:
    return load_rentals(TableSource(spark, base), work_path(spark, "rental-load")).select("rental_id", "rejected_for")


CONSTRAINED_RENTAL_LOAD_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, judged AS (
  SELECT *, concat_ws(',', CASE WHEN inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'inventory' END,
                      CASE WHEN customer_id NOT IN (SELECT customer_id FROM renter) THEN 'customer' END,
                      CASE WHEN staff_id NOT IN (SELECT staff_id FROM staff) THEN 'staff' END) AS broken FROM cur_rent)
SELECT rental_id, CASE WHEN broken <> '' THEN broken
       WHEN row_number() OVER (PARTITION BY broken, rental_date, inventory_id, customer_id ORDER BY rental_id) > 1 THEN 'duplicate' END AS rejected_for
FROM judged
"""

# ---------------------------------------------------------------- erasure


def erase_customers(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Delete the customers in ``requests`` from the stored tables renter, rental and payment.

    Their customer row and every stored rental and payment row that names them go, all versions included.
    Payments of other customers stay; their ``rental_id`` becomes null if no row of that rental is left.
    Returns the receipt: ``customer_id``, ``rental_rows`` and ``payment_rows`` deleted.  The three tables
    (see ``sources.versioned``) change in one commit; asking again deletes nothing and returns no rows.
    """
    tables = committed_tables(spark, root)
    asked = requests.select("customer_id").where("customer_id IS NOT NULL").distinct()
    parts = [tables[name].select("customer_id").distinct() for name in ("renter", "rental", "payment")]
    asked = asked.join(parts[0].union(parts[1]).union(parts[2]).distinct(), "customer_id", "left_semi").withColumn("_erased", F.lit(True))

    def marked(name: str, key: str) -> DataFrame:
        return salted_lookup_join(tables[name], asked, "customer_id", [key, "last_update"], how="left")

    rentals, payments = marked("rental", "rental_id"), marked("payment", "payment_id")
    rows = lambda frame, name: frame.where("_erased").groupBy("customer_id").agg(F.count("*").alias(name))
    receipt = asked.drop("_erased").join(rows(rentals, "rental_rows"), "customer_id", "left").join(rows(payments, "payment_rows"), "customer_id", "left")
    receipt = receipt.fillna(0, ["rental_rows", "payment_rows"])

    gone = rentals.groupBy("rental_id").agg(F.every(F.coalesce("_erased", F.lit(False))).alias("_all")).where("_all").select("rental_id")
    left = payments.where("_erased IS NULL").select(*tables["payment"].columns)
    # payments without a rental have nothing to look up
    left = set_null_on_delete(left.where("rental_id IS NOT NULL"), "rental_id", gone).unionByName(left.where("rental_id IS NULL"))
    changed = {
        "renter": tables["renter"].join(asked, "customer_id", "left_anti").select(*tables["renter"].columns),
        "rental": rentals.where("_erased IS NULL").select(*tables["rental"].columns),
        "payment": left,
        "erasure_receipt": receipt,
    }
    return commit_tables(spark, root, changed)["erasure_receipt"]
