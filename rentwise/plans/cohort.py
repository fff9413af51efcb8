"""Clinical cohort: cleaning, age bands, chest-pain rankings, outcome rates, contingency
tables and chi-square tests of association.

Every statistic is an aggregation over the cohort followed by work on a table whose size is
bounded by the number of factor levels, never by the number of patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from rentwise.functions.stats import chi2_p_value
from rentwise.sources.tables import table_path

# Declared schema of the clinical export: every column nullable.
HEART_EXAM_SCHEMA = StructType(
    [StructField("record_id", LongType(), True)]
    + [
        StructField(c, IntegerType(), True)
        for c in ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang")
    ]
    + [StructField("oldpeak", DoubleType(), True)]
    + [StructField(c, IntegerType(), True) for c in ("slope", "ca", "thal", "target")]
)

# Readable names for the export's short column names.
COHORT_RENAMES = {
    "cp": "angina",
    "trestbps": "systolic",
    "chol": "cholesterol",
    "fbs": "diabetes",
    "restecg": "electrocardiogram",
    "thalach": "max_heart_rate",
    "exang": "exercise_induced_angina",
    "oldpeak": "ST_depression",
    "slope": "ST_slope",
    "ca": "number_of_major_vessels",
    "thal": "thalassemia",
    "target": "heart_disease",
}

# The eight categorical factors, in reporting order.
FACTORS = [
    "sex",
    "angina",
    "diabetes",
    "electrocardiogram",
    "exercise_induced_angina",
    "ST_slope",
    "number_of_major_vessels",
    "thalassemia",
]

# Right-closed age bands: (label, lower bound exclusive, upper bound inclusive).
AGE_BANDS = [
    ("29-37", 28, 37),
    ("38-45", 37, 45),
    ("46-53", 45, 53),
    ("54-61", 53, 61),
    ("62-69", 61, 69),
    ("70-77", 69, 77),
]

# Chest-pain codes and their labels, with the output column of each label.
ANGINA_TYPES = [
    (0, "Typical Angina", "typical_angina"),
    (1, "Atypical Angina", "atypical_angina"),
    (2, "Non-anginal Pain", "non_anginal_pain"),
    (3, "Asymptomatic", "asymptomatic"),
]

HYPERTENSION_LIMIT = 130


def read_heart_exam(spark: SparkSession, base: str) -> DataFrame:
    """The clinical export read with its declared, all-nullable schema."""
    return spark.read.schema(HEART_EXAM_SCHEMA).parquet(table_path(base, "heart_exam"))


def clean_cohort(exam: DataFrame, max_vessels: int = 4) -> DataFrame:
    """Whole-row repeats once, readable names, and only rows with a vessel count below 4."""
    renamed = exam.distinct().withColumnsRenamed(COHORT_RENAMES)
    return renamed.where(F.col("number_of_major_vessels") < max_vessels)


def run_cohort_cleaning(spark: SparkSession, base: str) -> DataFrame:
    return clean_cohort(read_heart_exam(spark, base))


COHORT_CLEANING_SQL = """
SELECT DISTINCT record_id, age, sex, cp AS angina, trestbps AS systolic, chol AS cholesterol, fbs AS diabetes,
       restecg AS electrocardiogram, thalach AS max_heart_rate, exang AS exercise_induced_angina, oldpeak AS ST_depression,
       slope AS ST_slope, ca AS number_of_major_vessels, thal AS thalassemia, target AS heart_disease
FROM heart_exam WHERE ca < 4
"""

# ---------------------------------------------------------------- bands and chest pain


def age_band(age) -> F.Column:
    """Right-closed band label of an age; null outside 29-77 or for a null age."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (age > lo) & (age <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def angina_label(code) -> F.Column:
    """Chest-pain label of a code; unknown or null codes give null."""
    expr = None
    for c, label, _ in ANGINA_TYPES:
        expr = F.when(code == c, label) if expr is None else expr.when(code == c, label)
    return expr


def chest_pain_counts(cohort: DataFrame) -> DataFrame:
    """``age_group, chest_pain, count, rank`` - types ranked by count within each band."""
    counts = cohort.groupBy(
        age_band(F.col("age")).alias("age_group"), angina_label(F.col("angina")).alias("chest_pain")
    ).count()
    w = Window.partitionBy("age_group").orderBy(F.col("count").desc())
    return counts.withColumn("rank", F.rank().over(w).cast(IntegerType()))


def chest_pain_rank_matrix(cohort: DataFrame) -> DataFrame:
    """Band-by-type matrix of frequency ranks; a type absent from a band is null."""
    ranks = chest_pain_counts(cohort)
    labels = [label for _, label, _ in ANGINA_TYPES]
    wide = ranks.where(F.col("chest_pain").isNotNull()).groupBy("age_group").pivot("chest_pain", labels).agg(
        F.first("rank")
    )
    bands = ranks.select("age_group").distinct()
    wide = bands.join(wide, bands["age_group"].eqNullSafe(wide["age_group"]), "left").select(
        bands["age_group"], *[wide[label] for label in labels]
    )
    by_col = {label: col for _, label, col in ANGINA_TYPES}
    cols = sorted(by_col.values())
    inverse = {v: k for k, v in by_col.items()}
    return wide.select(
        "age_group", *[F.col(f"`{inverse[c]}`").cast(IntegerType()).alias(c) for c in cols]
    ).orderBy(F.col("age_group").asc_nulls_last())


def run_chest_pain_rank_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    return chest_pain_rank_matrix(clean_cohort(read_heart_exam(spark, base)))


def _band_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} > {lo} AND {col} <= {hi} THEN '{label}'" for label, lo, hi in AGE_BANDS)
    return f"CASE {whens} END"


def _angina_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} = {c} THEN '{label}'" for c, label, _ in ANGINA_TYPES)
    return f"CASE {whens} END"


_RANKS_SQL = f"""
WITH cohort AS ({COHORT_CLEANING_SQL}),
c AS (SELECT {_band_sql('age')} AS age_group, {_angina_sql('angina')} AS chest_pain, COUNT(*) AS cnt FROM cohort GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY age_group ORDER BY cnt DESC) AS INTEGER) AS rnk FROM c)
"""

CHEST_PAIN_RANK_BY_AGE_BAND_SQL = (
    _RANKS_SQL
    + "SELECT age_group, "
    + ", ".join(
        f"MAX(rnk) FILTER (WHERE chest_pain = '{label}') AS {col}"
        for _, label, col in sorted(ANGINA_TYPES, key=lambda t: t[2])
    )
    + " FROM r GROUP BY age_group ORDER BY age_group NULLS LAST"
)


def most_common_chest_pain(cohort: DataFrame) -> DataFrame:
    """Rank-1 chest-pain types per band; tied leaders give several rows."""
    return (
        chest_pain_counts(cohort)
        .where(F.col("rank") == 1)
        .select("age_group", F.col("chest_pain").alias("most_common_chest_pain"))
        .orderBy(F.col("age_group").asc_nulls_last(), F.col("most_common_chest_pain").asc_nulls_last())
    )


def run_most_common_chest_pain_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    from rentwise.session import work_path
    from rentwise.sources.text import write_single_csv

    result = most_common_chest_pain(clean_cohort(read_heart_exam(spark, base)))
    write_single_csv(result, work_path(spark, "most_common_chest_pain"))
    return result


MOST_COMMON_CHEST_PAIN_BY_AGE_BAND_SQL = (
    _RANKS_SQL + "SELECT age_group, chest_pain AS most_common_chest_pain FROM r WHERE rnk = 1"
)

# ---------------------------------------------------------------- outcome rates


def _whole_percent(positives: F.Column, rows: F.Column) -> F.Column:
    # round half up of 100 x positives / rows, in integer arithmetic
    return F.floor((positives * 200 + rows) / (rows * 2)).cast(DoubleType())


def outcome_rates(cohort: DataFrame, factor: F.Column, name: str) -> DataFrame:
    """Patients and heart-disease rate (whole percent) per value of ``factor``."""
    return (
        cohort.groupBy(factor.alias(name))
        .agg(F.count(F.lit(1)).alias("patients"), F.sum("heart_disease").alias("_pos"))
        .select(name, "patients", _whole_percent(F.col("_pos"), F.col("patients")).alias("heart_disease_rate"))
        .orderBy(F.col(name).asc_nulls_last())
    )


def hypertension_label(systolic) -> F.Column:
    """Hypertension above 130 systolic; 130 itself and a null reading are not."""
    return F.when(systolic > HYPERTENSION_LIMIT, "Hypertension").otherwise("No Hypertension")


def run_diabetes_outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    return outcome_rates(clean_cohort(read_heart_exam(spark, base)), F.col("diabetes"), "diabetes")


def run_hypertension_outcome_rates(spark: SparkSession, base: str) -> DataFrame:
    return outcome_rates(
        clean_cohort(read_heart_exam(spark, base)), hypertension_label(F.col("systolic")), "hypertension"
    )


def _rates_sql(expr: str, name: str) -> str:
    return f"""
WITH cohort AS ({COHORT_CLEANING_SQL})
SELECT {expr} AS {name}, COUNT(*) AS patients,
       CAST((SUM(heart_disease) * 200 + COUNT(*)) // (COUNT(*) * 2) AS DOUBLE) AS heart_disease_rate
FROM cohort GROUP BY 1 ORDER BY 1 NULLS LAST
"""


DIABETES_OUTCOME_RATES_SQL = _rates_sql("diabetes", "diabetes")
HYPERTENSION_OUTCOME_RATES_SQL = _rates_sql(
    f"CASE WHEN systolic > {HYPERTENSION_LIMIT} THEN 'Hypertension' ELSE 'No Hypertension' END", "hypertension"
)

# ---------------------------------------------------------------- contingency and expected counts


def contingency_counts(cohort: DataFrame, factors: list[str] = FACTORS, label: str = "heart_disease") -> DataFrame:
    """Observed count per factor, level and label value 0/1; absent pairs are 0.

    One scan unpivots the factors to (factor, level) pairs; the grid of levels x labels is
    built from the distinct levels seen, so its size is bounded by the factors' domains.
    """
    long = cohort.select(label, *factors).unpivot(label, factors, "factor", "level").where(F.col("level").isNotNull())
    counts = long.groupBy("factor", "level", label).agg(F.count(F.lit(1)).alias("observed"))
    levels = counts.select("factor", "level").distinct()
    grid = levels.withColumn(label, F.explode(F.array(F.lit(0), F.lit(1))))
    return (
        grid.join(counts, ["factor", "level", label], "left")
        .select(
            "factor",
            F.col("level").cast(IntegerType()).alias("level"),
            F.col(label).cast(IntegerType()).alias(label),
            F.coalesce(F.col("observed"), F.lit(0).cast(LongType())).alias("observed"),
        )
        .orderBy(_factor_position(factors), "level", label)
    )


def _factor_position(factors: list[str]) -> F.Column:
    positions = F.create_map(*[x for i, f in enumerate(factors) for x in (F.lit(f), F.lit(i))])
    return positions[F.col("factor")]


def run_contingency_counts(spark: SparkSession, base: str) -> DataFrame:
    return contingency_counts(clean_cohort(read_heart_exam(spark, base)))


def expected_frequencies(cells: DataFrame, label: str = "heart_disease") -> DataFrame:
    """Adds ``expected`` = level total x label total / factor total to contingency cells."""
    by_level = Window.partitionBy("factor", "level")
    by_label = Window.partitionBy("factor", label)
    by_factor = Window.partitionBy("factor")
    expected = (
        F.sum("observed").over(by_level).cast(DoubleType())
        * F.sum("observed").over(by_label).cast(DoubleType())
        / F.sum("observed").over(by_factor).cast(DoubleType())
    )
    return cells.withColumn("expected", expected).orderBy(_factor_position(FACTORS), "level", label)


def run_expected_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return expected_frequencies(contingency_counts(clean_cohort(read_heart_exam(spark, base))))


def _contingency_sql() -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{f}' AS factor, {i} AS ord, {f} AS level, heart_disease FROM cohort WHERE {f} IS NOT NULL"
        for i, f in enumerate(FACTORS)
    )
    return f"""
WITH cohort AS ({COHORT_CLEANING_SQL}), long AS ({unions}),
lv AS (SELECT DISTINCT factor, ord, level FROM long),
grid AS (SELECT factor, ord, level, hd AS heart_disease FROM lv, (VALUES (0), (1)) t(hd)),
cnt AS (SELECT factor, level, heart_disease, COUNT(*) AS observed FROM long GROUP BY 1, 2, 3),
cells AS (SELECT g.factor, g.ord, CAST(g.level AS INTEGER) AS level, CAST(g.heart_disease AS INTEGER) AS heart_disease,
                 COALESCE(c.observed, 0) AS observed
          FROM grid g LEFT JOIN cnt c ON c.factor = g.factor AND c.level = g.level AND c.heart_disease = g.heart_disease)
"""


CONTINGENCY_COUNTS_SQL = _contingency_sql() + (
    "SELECT factor, level, heart_disease, observed FROM cells ORDER BY ord, level, heart_disease"
)
EXPECTED_FREQUENCIES_SQL = _contingency_sql() + (
    "SELECT factor, level, heart_disease, observed, "
    "CAST(SUM(observed) OVER (PARTITION BY factor, level) AS DOUBLE) * CAST(SUM(observed) OVER (PARTITION BY factor, heart_disease) AS DOUBLE) "
    "/ CAST(SUM(observed) OVER (PARTITION BY factor) AS DOUBLE) AS expected FROM cells ORDER BY ord, level, heart_disease"
)

# ---------------------------------------------------------------- chi-square test


def chi_square_test(df: DataFrame, row: F.Column, col: F.Column, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of association between two categorical columns.

    Rows with a null in either are left out.  Observed and expected counts cover every pair of
    levels present; a 2x2 table takes the continuity correction max(|O-E| - 0.5, 0).  Output:
    statistic, dof, p_value, reject_null (p_value < alpha).
    """
    pairs = df.select(row.alias("_r"), col.alias("_c")).where(F.col("_r").isNotNull() & F.col("_c").isNotNull())
    counts = pairs.groupBy("_r", "_c").agg(F.count(F.lit(1)).alias("o"))
    everything = Window.partitionBy(F.lit(0))
    # every row level paired with every column level seen: bounded by the two domains
    grid = (
        counts.select("_r", F.collect_set("_c").over(everything).alias("_cs"))
        .dropDuplicates(["_r"])
        .select("_r", F.explode("_cs").alias("_c"))
        .join(counts, ["_r", "_c"], "left")
        .select("_r", "_c", F.coalesce(F.col("o"), F.lit(0)).cast(DoubleType()).alias("o"))
    )
    cells = grid.select(
        "o",
        (
            F.sum("o").over(Window.partitionBy("_r")) * F.sum("o").over(Window.partitionBy("_c")) / F.sum("o").over(everything)
        ).alias("e"),
        F.size(F.collect_set("_r").over(everything)).alias("nr"),
        F.size(F.collect_set("_c").over(everything)).alias("nc"),
    )
    corrected = (F.col("nr") == 2) & (F.col("nc") == 2)
    dev = F.when(corrected, F.greatest(F.abs(F.col("o") - F.col("e")) - F.lit(0.5), F.lit(0.0))).otherwise(
        F.abs(F.col("o") - F.col("e"))
    )
    stat = cells.agg(
        F.sum(dev * dev / F.col("e")).alias("statistic"),
        ((F.max("nr") - 1) * (F.max("nc") - 1)).cast(IntegerType()).alias("dof"),
    )
    p = chi2_p_value(F.col("statistic"), F.col("dof"))
    return stat.select("statistic", "dof", p.alias("p_value")).withColumn("reject_null", F.col("p_value") < alpha)


def run_hypertension_chi_square(spark: SparkSession, base: str) -> DataFrame:
    cohort = clean_cohort(read_heart_exam(spark, base))
    return chi_square_test(cohort, hypertension_label(F.col("systolic")), F.col("heart_disease"))


def run_diabetes_chi_square(spark: SparkSession, base: str) -> DataFrame:
    cohort = clean_cohort(read_heart_exam(spark, base))
    return chi_square_test(cohort, F.col("diabetes"), F.col("heart_disease"))


# ---------------------------------------------------------------- age-adjusted risk


def adjusted_odds(cohort: DataFrame) -> DataFrame:
    """Odds of heart disease with each factor against those without it, plain and with age taken into account.

    The adjusted ratio pools the age bands' own tables, each weighted by its patients, so a factor that only
    comes with age has a ratio near one.  One row for each factor: ``patients``, ``crude_odds_ratio`` and
    ``adjusted_odds_ratio``; a ratio without a divisor is null.  Ages outside the bands are left out, and
    for a factor also the patients for whom it is neither present nor absent.
    """
    stated = lambda column: F.when(F.col(column).isin(0, 1), F.col(column) == 1)
    factors = {
        "diabetes": stated("diabetes"),
        "hypertension": F.coalesce(F.col("systolic") > HYPERTENSION_LIMIT, F.lit(False)),
        "sex": stated("sex"),
        "exercise_induced_angina": stated("exercise_induced_angina"),
    }
    ill, well = F.col("heart_disease") == 1, F.col("heart_disease") != 1
    patients = cohort.select(age_band(F.col("age")).alias("band"), ill.alias("ill"), well.alias("well"), *(found.alias(name) for name, found in factors.items()))
    # one pass: a row for each band and factor follows from the six bands' counts
    cells = lambda name: F.struct(
        F.lit(name).alias("factor"),
        *(F.count_if(state & has).cast("double").alias(cell) for cell, state, has in (
            ("a", F.col("ill"), F.col(name)), ("b", F.col("well"), F.col(name)), ("c", F.col("ill"), ~F.col(name)), ("d", F.col("well"), ~F.col(name)),
        )),
    )
    bands = patients.where("band IS NOT NULL").groupBy("band").agg(F.array(*map(cells, factors)).alias("cells")).select(F.inline("cells"))
    names = cohort.sparkSession.createDataFrame([(name,) for name in factors], "factor string")  # also when no patient is left
    ratio = lambda over, under: F.when(under != 0, over / under)
    n = F.expr("nullif(a + b + c + d, 0D)")
    pooled = bands.groupBy("factor").agg(
        F.sum(F.expr("a + b + c + d")).cast("long").alias("patients"),
        ratio(F.sum("a") * F.sum("d"), F.sum("b") * F.sum("c")).alias("crude_odds_ratio"),
        ratio(F.sum(F.col("a") * F.col("d") / n), F.sum(F.col("b") * F.col("c") / n)).alias("adjusted_odds_ratio"),
    )
    return names.join(pooled, "factor", "left").fillna(0, ["patients"])


def run_age_adjusted_risk(spark: SparkSession, base: str) -> DataFrame:
    return adjusted_odds(clean_cohort(read_heart_exam(spark, base)))


AGE_ADJUSTED_RISK_SQL = f"""
WITH cohort AS ({COHORT_CLEANING_SQL}), judged AS (
  SELECT CASE WHEN age BETWEEN 29 AND 37 THEN 1 WHEN age BETWEEN 38 AND 45 THEN 2 WHEN age BETWEEN 46 AND 53 THEN 3
              WHEN age BETWEEN 54 AND 61 THEN 4 WHEN age BETWEEN 62 AND 69 THEN 5 WHEN age BETWEEN 70 AND 77 THEN 6 END AS band,
         heart_disease, factor, present
  FROM cohort, LATERAL (VALUES ('diabetes', diabetes), ('sex', sex), ('exercise_induced_angina', exercise_induced_angina),
                               ('hypertension', CASE WHEN systolic > 130 THEN 1 ELSE 0 END)) f(factor, present)
  WHERE present IN (0, 1) AND age BETWEEN 29 AND 77), bands AS (
  SELECT factor, band, CAST(COUNT(*) AS DOUBLE) AS n, COUNT(*) FILTER (WHERE heart_disease = 1 AND present = 1) AS a,
         COUNT(*) FILTER (WHERE heart_disease <> 1 AND present = 1) AS b, COUNT(*) FILTER (WHERE heart_disease = 1 AND present = 0) AS c,
         COUNT(*) FILTER (WHERE heart_disease <> 1 AND present = 0) AS d FROM judged GROUP BY factor, band)
SELECT factor, CAST(SUM(n) AS BIGINT) AS patients, CAST(SUM(a) * SUM(d) AS DOUBLE) / NULLIF(SUM(b) * SUM(c), 0) AS crude_odds_ratio,
       SUM(a * d / n) / NULLIF(SUM(b * c / n), 0) AS adjusted_odds_ratio
FROM bands GROUP BY factor
"""
