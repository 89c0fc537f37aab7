"""Queries over the cancer-patient registry.

Raw registry extracts hold several versions of a patient, whole rows resent
twice and free-text categories.  The registry queries (filters, impact and
mortality counts) count every raw row, as the registry reports do;
`prepare_patients` conforms the extracts to one row per patient with
normalised vocabularies, and the cohort analyses run on its output.

'deceased' in the raw-row queries means covid19_outcome equal to
'deceased' exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark import schemas
from epispark.functions.columns import count_where, percent


def deceased() -> F.Column:
    """covid19_outcome equal to 'deceased' exactly."""
    return F.col("covid19_outcome") == F.lit("deceased")


def infected() -> F.Column:
    """covid19_positive true; false and null are not infected."""
    return F.col("covid19_positive") == F.lit(True)


def patients_by_cancer_type(patients: DataFrame, cancer_type: str) -> DataFrame:
    return patients.filter(F.col("cancer_type") == F.lit(cancer_type))


def patients_by_age(patients: DataFrame, min_age: int, max_age: int) -> DataFrame:
    return patients.filter(F.col("age").between(F.lit(min_age), F.lit(max_age)))


def patients_positive(patients: DataFrame) -> DataFrame:
    return patients.filter(infected())


def patients_by_severity(patients: DataFrame, severity: str) -> DataFrame:
    return patients.filter(F.col("covid19_severity") == F.lit(severity))


def patients_by_outcome(patients: DataFrame, outcome: str) -> DataFrame:
    return patients.filter(F.col("covid19_outcome") == F.lit(outcome))


def patients_by_vaccination(patients: DataFrame, status: str) -> DataFrame:
    return patients.filter(F.col("vaccination_status") == F.lit(status))


def impact_by_cancer_type(patients: DataFrame) -> DataFrame:
    """Per cancer type: rows, infected rows, deceased rows (whatever the
    infection flag)."""
    return patients.groupBy("cancer_type").agg(
        F.count(F.lit(1)).alias("total_patients"),
        count_where(infected()).alias("covid_positive"),
        count_where(deceased()).alias("deceased"),
    )


def mortality_by_type_and_status(patients: DataFrame) -> DataFrame:
    """Per cancer type and infection flag (true, false, null): rows,
    deceased rows and their unrounded percentage."""
    return (
        patients.groupBy("cancer_type", "covid19_positive")
        .agg(F.count(F.lit(1)).alias("total_patients"), count_where(deceased()).alias("deceased"))
        .withColumn("mortality_rate", percent(F.col("deceased"), F.col("total_patients")))
    )


def vaccination_impact(patients: DataFrame) -> DataFrame:
    """Infected rows per vaccination status, with their deaths."""
    return (
        patients.filter(infected())
        .groupBy("vaccination_status")
        .agg(
            F.count(F.lit(1)).alias("total_patients"),
            F.count(F.lit(1)).alias("covid_positive"),
            count_where(deceased()).alias("deceased"),
        )
    )


def distinct_cancer_types(patients: DataFrame) -> DataFrame:
    return patients.select("cancer_type").filter(F.col("cancer_type").isNotNull()).distinct()


def cancer_type_distribution(patients: DataFrame) -> DataFrame:
    return patients.groupBy("cancer_type").agg(F.count(F.lit(1)).alias("patients"))


def approx_distinct_patients_by_type(patients: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patient ids per cancer type (HyperLogLog++)."""
    return patients.groupBy("cancer_type").agg(
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("patients")
    )


def _normalise(column: str, vocabulary: list[str], aliases: dict[str, str] | None = None) -> F.Column:
    """Trim and lower-case; map aliases; values outside the vocabulary
    become null."""
    v = F.lower(F.trim(F.col(column)))
    if aliases:
        mapped = None
        for raw, canon in aliases.items():
            mapped = (F.when(v == F.lit(raw), F.lit(canon)) if mapped is None else mapped.when(v == F.lit(raw), F.lit(canon)))
        v = mapped.otherwise(v)
    return F.when(v.isin(vocabulary), v)


def normalise_categories(patients: DataFrame) -> DataFrame:
    """Normalise severity, outcome and vaccination status; other columns are
    copied.  Idempotent."""
    return patients.withColumns(
        {
            "covid19_severity": _normalise("covid19_severity", schemas.SEVERITIES),
            "covid19_outcome": _normalise("covid19_outcome", schemas.OUTCOMES),
            "vaccination_status": _normalise(
                "vaccination_status", schemas.VACCINATION_STATUSES, schemas.VACCINATION_ALIASES
            ),
        }
    )


# What the cohort reports use.  Versions that tie on updated_at are ordered by
# these first, so a report that reads no more takes the same version as one
# that reads every column.
COHORT_COLUMNS = [
    "age", "gender", "cancer_type", "cancer_stage", "smoking_status", "covid19_positive", "covid19_date",
    "covid19_severity", "covid19_outcome", "vaccination_status", "country", "region",
]


def latest_versions(patients: DataFrame, columns: list[str] = schemas.PATIENT_COLUMNS) -> DataFrame:
    """One row per patient_id: `columns` of the version with the greatest
    updated_at.

    The winner is the greatest row by updated_at, then COHORT_COLUMNS, then
    the others asked for, so ties resolve the same way in every run, batch or
    stream.  Columns neither asked for nor in COHORT_COLUMNS are not read.
    An aggregation, not a window: the partial aggregate keeps one candidate
    per patient and task, so no patient's versions need to meet in memory.
    """
    rest = COHORT_COLUMNS + [c for c in columns if c not in ("patient_id", "updated_at", *COHORT_COLUMNS)]
    return (
        patients.groupBy("patient_id")
        .agg(F.max(F.struct("updated_at", *rest)).alias("r"))
        .select([F.col(c) if c == "patient_id" else F.col(f"r.{c}").alias(c) for c in columns])
    )


def prepare_patients(patients: DataFrame, columns: list[str] = schemas.PATIENT_COLUMNS) -> DataFrame:
    """Conform raw extracts: latest version per patient, vocabularies
    normalised; all columns, or those that a report needs.  Rows without a patient_id cannot be versioned and are
    left out."""
    keyed = patients.filter(F.col("patient_id").isNotNull())
    return latest_versions(normalise_categories(keyed), columns)


def check_patient_constraints(patients: DataFrame) -> DataFrame:
    """Every raw row with its sorted violation codes: null_patient_id,
    duplicate_patient_id (another row shares the id), bad_age."""
    from epispark.operators.cases import violations_array

    counts = (
        patients.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.col("patient_id").alias("_pid"), F.lit(True).alias("_dup"))
    )
    joined = patients.join(counts, patients["patient_id"] == counts["_pid"], "left")
    return joined.select(
        *schemas.PATIENT_COLUMNS,
        violations_array(
            [
                ("null_patient_id", F.col("patient_id").isNull()),
                ("duplicate_patient_id", F.col("_dup")),
                ("bad_age", (F.col("age") < 0) | (F.col("age") > 120)),
            ]
        ).alias("violations"),
    )


def age_bands(bounds: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Bands (label, least, greatest age) from each bound to just below the
    next; the last one reaches to 120."""
    closed = [(f"{lo}-{hi - 1}", lo, hi - 1) for lo, hi in zip(bounds, bounds[1:])]
    return closed + [(f"{bounds[-1]}+", bounds[-1], 120)]


AGE_BANDS = age_bands((0, 18, 45, 65, 75))


def age_group(age: F.Column, bands: list[tuple[str, int, int]] = AGE_BANDS) -> F.Column:
    """Label of the band (label, least, greatest age) that holds the age; null
    for a null age or one outside every band."""
    expr = None
    for label, lo, hi in bands:
        cond = age.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def outcomes_by_age_group(conformed: DataFrame, bands: list[tuple[str, int, int]] = AGE_BANDS) -> DataFrame:
    """Patients, infections, deaths among the infected and death rate per
    age band."""
    return (
        conformed.withColumn("age_group", age_group(F.col("age"), bands))
        .groupBy("age_group")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            count_where(infected()).alias("infected"),
            count_where(infected() & deceased()).alias("deaths"),
        )
        .withColumn("death_rate", percent(F.col("deaths"), F.col("infected")))
    )


CATEGORY_COLUMNS = (
    "covid19_severity", "covid19_outcome", "vaccination_status", "gender", "cancer_stage", "smoking_status",
)


def category_shares(conformed: DataFrame, column: str = "covid19_severity") -> DataFrame:
    """Count and unrounded share of each value of one category.  The total
    is a window over the grouped result, one row per category value, so the
    registry is read once and nothing is cross joined."""
    if column not in CATEGORY_COLUMNS:
        raise ValueError(f"column must be one of {CATEGORY_COLUMNS}, got {column!r}")
    grouped = conformed.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("patients"))
    total = F.sum("patients").over(Window.partitionBy())
    return grouped.withColumn("percent", percent(F.col("patients"), total))


VACCINATION_LEVEL = {"unvaccinated": 0, "partially": 1, "fully": 2, "boosted": 3}


def vaccination_level(status: F.Column) -> F.Column:
    expr = None
    for name, level in VACCINATION_LEVEL.items():
        expr = F.when(status == name, F.lit(level)) if expr is None else expr.when(status == name, F.lit(level))
    return expr


def _corr_or_null(x: str, y: str) -> F.Column:
    """Pearson correlation, null when either side has no variance."""
    return F.when((F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y))


def outcome_correlations(conformed: DataFrame) -> DataFrame:
    """Among infected patients with a known outcome: correlation of death
    with age and with vaccination level (0 to 3)."""
    base = conformed.filter(infected() & F.col("covid19_outcome").isNotNull()).select(
        F.when(deceased(), 1.0).otherwise(0.0).alias("died"),
        F.when(F.col("age").between(0, 120), F.col("age").cast("double")).alias("age_x"),
        vaccination_level(F.col("vaccination_status")).cast("double").alias("vacc_x"),
    )
    with_age = F.when(F.col("age_x").isNotNull(), F.col("died"))
    with_vacc = F.when(F.col("vacc_x").isNotNull(), F.col("died"))
    return base.select(
        "age_x", "vacc_x", with_age.alias("died_a"), with_vacc.alias("died_v")
    ).agg(
        _corr_or_null("age_x", "died_a").alias("age_death"),
        F.count("age_x").alias("n_age"),
        _corr_or_null("vacc_x", "died_v").alias("vaccination_death"),
        F.count("vacc_x").alias("n_vaccination"),
    )


def approx_age_quantiles_by_outcome(conformed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of age per
    outcome (Greenwald-Khanna summaries, rank error 1/accuracy)."""
    return (
        conformed.filter(F.col("age").between(0, 120))
        .groupBy("covid19_outcome")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.percentile_approx("age", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "covid19_outcome",
            "patients",
            F.col("q")[0].cast("int").alias("median_age"),
            F.col("q")[1].cast("int").alias("p90_age"),
        )
    )
