"""Cancer-registry reports, runnable against a folder of tables.

Registry reports count every raw row of `patient_records` (versions and
resent rows included); cohort reports run on the conformed registry from
`prepare_patients`, one row per patient.  The SQL constants state each
result over a view named `patient_records` for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epispark import schemas
from epispark.operators import dashboard
from epispark.operators import patients as ops
from epispark.session import new_run_dir
from epispark.sources import sinks
from epispark.sources.tables import read_patient_records

CANCER_TYPE = "Lung Cancer"


def patients_by_cancer_type(spark: SparkSession, tables_dir: str, cancer_type: str = CANCER_TYPE) -> DataFrame:
    return ops.patients_by_cancer_type(read_patient_records(spark, tables_dir), cancer_type)


PATIENTS_BY_CANCER_TYPE_SQL = "SELECT * FROM patient_records WHERE cancer_type = 'Lung Cancer'"


def patients_by_age(spark: SparkSession, tables_dir: str, min_age: int = 65, max_age: int = 74) -> DataFrame:
    return ops.patients_by_age(read_patient_records(spark, tables_dir), min_age, max_age)


PATIENTS_BY_AGE_SQL = "SELECT * FROM patient_records WHERE age BETWEEN 65 AND 74"


def patients_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.patients_positive(read_patient_records(spark, tables_dir))


PATIENTS_POSITIVE_SQL = "SELECT * FROM patient_records WHERE covid19_positive"


def patients_by_severity(spark: SparkSession, tables_dir: str, severity: str = "severe") -> DataFrame:
    return ops.patients_by_severity(read_patient_records(spark, tables_dir), severity)


PATIENTS_BY_SEVERITY_SQL = "SELECT * FROM patient_records WHERE covid19_severity = 'severe'"


def patients_by_outcome(spark: SparkSession, tables_dir: str, outcome: str = "deceased") -> DataFrame:
    return ops.patients_by_outcome(read_patient_records(spark, tables_dir), outcome)


PATIENTS_BY_OUTCOME_SQL = "SELECT * FROM patient_records WHERE covid19_outcome = 'deceased'"


def patients_by_vaccination(spark: SparkSession, tables_dir: str, status: str = "fully") -> DataFrame:
    return ops.patients_by_vaccination(read_patient_records(spark, tables_dir), status)


PATIENTS_BY_VACCINATION_SQL = "SELECT * FROM patient_records WHERE vaccination_status = 'fully'"


def impact_by_cancer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.impact_by_cancer_type(read_patient_records(spark, tables_dir))


IMPACT_BY_CANCER_TYPE_SQL = """
SELECT cancer_type, CAST(COUNT(*) AS BIGINT) AS total_patients,
       CAST(SUM(CASE WHEN covid19_positive THEN 1 ELSE 0 END) AS BIGINT) AS covid_positive,
       CAST(SUM(CASE WHEN covid19_outcome = 'deceased' THEN 1 ELSE 0 END) AS BIGINT) AS deceased
FROM patient_records GROUP BY cancer_type
"""


def mortality_by_type_and_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mortality_by_type_and_status(read_patient_records(spark, tables_dir))


MORTALITY_BY_TYPE_AND_STATUS_SQL = """
WITH g AS (
  SELECT cancer_type, covid19_positive, CAST(COUNT(*) AS BIGINT) AS total_patients,
         CAST(SUM(CASE WHEN covid19_outcome = 'deceased' THEN 1 ELSE 0 END) AS BIGINT) AS deceased
  FROM patient_records GROUP BY cancer_type, covid19_positive)
SELECT *, CAST(deceased AS DOUBLE) / CAST(total_patients AS DOUBLE) * 100.0 AS mortality_rate FROM g
"""


def vaccination_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.vaccination_impact(read_patient_records(spark, tables_dir))


VACCINATION_IMPACT_SQL = """
SELECT vaccination_status, CAST(COUNT(*) AS BIGINT) AS total_patients,
       CAST(COUNT(*) AS BIGINT) AS covid_positive,
       CAST(SUM(CASE WHEN covid19_outcome = 'deceased' THEN 1 ELSE 0 END) AS BIGINT) AS deceased
FROM patient_records WHERE covid19_positive GROUP BY vaccination_status
"""


def distinct_cancer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_cancer_types(read_patient_records(spark, tables_dir))


DISTINCT_CANCER_TYPES_SQL = "SELECT DISTINCT cancer_type FROM patient_records WHERE cancer_type IS NOT NULL"


def cancer_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cancer_type_distribution(read_patient_records(spark, tables_dir))


CANCER_TYPE_DISTRIBUTION_SQL = (
    "SELECT cancer_type, CAST(COUNT(*) AS BIGINT) AS patients FROM patient_records GROUP BY cancer_type"
)


def approx_distinct_patients_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_patients_by_type(read_patient_records(spark, tables_dir))


def cohort_kpis(spark: SparkSession, tables_dir: str, cancer_type: str = "All") -> DataFrame:
    return dashboard.cohort_kpis(read_patient_records(spark, tables_dir), cancer_type)


COHORT_KPIS_SQL = """
WITH k AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total_patients,
         CAST(SUM(CASE WHEN covid19_positive THEN 1 ELSE 0 END) AS BIGINT) AS infected,
         CAST(SUM(CASE WHEN covid19_positive AND covid19_outcome = 'deceased' THEN 1 ELSE 0 END) AS BIGINT)
           AS deaths
  FROM patient_records)
SELECT total_patients, COALESCE(infected, 0) AS infected, COALESCE(deaths, 0) AS deaths,
       CASE WHEN COALESCE(infected, 0) = 0 THEN 0.0
            ELSE floor(CAST(deaths AS DOUBLE) / CAST(infected AS DOUBLE) * 100.0 * 100.0 + 0.5) / 100.0
       END AS mortality_rate
FROM k
"""


def infection_split(spark: SparkSession, tables_dir: str, cancer_type: str = "All") -> DataFrame:
    return dashboard.infection_split(read_patient_records(spark, tables_dir), cancer_type)


INFECTION_SPLIT_SQL = """
WITH k AS (
  SELECT CAST(COALESCE(SUM(CASE WHEN covid19_positive THEN 1 ELSE 0 END), 0) AS BIGINT) AS positive,
         CAST(COUNT(*) AS BIGINT) AS total
  FROM patient_records),
s AS (
  SELECT 'positive' AS status, positive AS patients, total FROM k
  UNION ALL SELECT 'negative', total - positive, total FROM k)
SELECT status, patients,
       CAST(COALESCE(floor(CAST(patients AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100.0 + 0.5), 0)
            AS BIGINT) AS percent
FROM s
"""


def positive_patients_tail(spark: SparkSession, tables_dir: str, cancer_type: str = "All", n: int = 10) -> DataFrame:
    return dashboard.positive_patients_tail(read_patient_records(spark, tables_dir), cancer_type, n)


POSITIVE_PATIENTS_TAIL_SQL = """
SELECT patient_id, age, cancer_type, COALESCE(covid19_outcome, 'N/A') AS outcome, vaccination_status
FROM patient_records WHERE covid19_positive
ORDER BY patient_id DESC NULLS LAST, updated_at DESC NULLS LAST,
         covid19_outcome ASC NULLS FIRST, vaccination_status ASC NULLS FIRST
LIMIT 10
"""


def check_patient_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.check_patient_constraints(read_patient_records(spark, tables_dir))


CHECK_PATIENT_CONSTRAINTS_SQL = """
WITH c AS (
  SELECT *, COUNT(*) OVER (PARTITION BY patient_id) AS n_id FROM patient_records)
SELECT * EXCLUDE (n_id), list_sort(list_distinct(list_filter([
    CASE WHEN patient_id IS NULL THEN 'null_patient_id' END,
    CASE WHEN patient_id IS NOT NULL AND n_id > 1 THEN 'duplicate_patient_id' END,
    CASE WHEN age < 0 OR age > 120 THEN 'bad_age' END], lambda x: x IS NOT NULL))) AS violations
FROM c
"""

# The conformed registry: latest version per patient, vocabularies
# normalised.  Ties on updated_at keep the greatest whole row, the same
# rule the Spark job applies.
PREPARED_PATIENTS_CTE = """
normalised AS (
  SELECT * REPLACE (
    CASE WHEN lower(trim(covid19_severity)) IN ('mild', 'moderate', 'severe', 'critical')
         THEN lower(trim(covid19_severity)) END AS covid19_severity,
    CASE WHEN lower(trim(covid19_outcome)) IN ('recovered', 'hospitalized', 'deceased')
         THEN lower(trim(covid19_outcome)) END AS covid19_outcome,
    CASE WHEN lower(trim(vaccination_status)) = 'fully vaccinated' THEN 'fully'
         WHEN lower(trim(vaccination_status)) = 'partially vaccinated' THEN 'partially'
         WHEN lower(trim(vaccination_status)) IN ('unvaccinated', 'partially', 'fully', 'boosted')
         THEN lower(trim(vaccination_status)) END AS vaccination_status)
  FROM patient_records WHERE patient_id IS NOT NULL),
prepared AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY patient_id
      ORDER BY updated_at DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
               cancer_type DESC NULLS LAST, cancer_stage DESC NULLS LAST, smoking_status DESC NULLS LAST,
               covid19_positive DESC NULLS LAST, covid19_date DESC NULLS LAST, covid19_severity DESC NULLS LAST,
               covid19_outcome DESC NULLS LAST, vaccination_status DESC NULLS LAST, country DESC NULLS LAST,
               region DESC NULLS LAST, diagnosis_date DESC NULLS LAST, treatment_type DESC NULLS LAST,
               treatment_start_date DESC NULLS LAST, treatment_end_date DESC NULLS LAST,
               comorbidities DESC NULLS LAST, bmi DESC NULLS LAST, data_source DESC NULLS LAST,
               created_at DESC NULLS LAST) AS rn
    FROM normalised)
  WHERE rn = 1)
"""


PREPARE_PATIENTS_SQL = f"WITH {PREPARED_PATIENTS_CTE} SELECT * FROM prepared"


def prepared(spark: SparkSession, tables_dir: str, columns: list[str] = schemas.PATIENT_COLUMNS) -> DataFrame:
    """The conformed registry, or `columns` of it, computed lazily from the
    raw extracts."""
    return ops.prepare_patients(read_patient_records(spark, tables_dir), columns)


def prepare_patients(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Conform the registry and write it as the `conformed_patients` table
    (patient_id unique); returns the rows that this run wrote."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    return sinks.replace_and_read(spark, prepared(spark, tables_dir), "conformed_patients", root)


def outcomes_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outcomes_by_age_group(
        prepared(spark, tables_dir, ["age", "covid19_positive", "covid19_outcome"])
    )


OUTCOMES_BY_AGE_GROUP_SQL = f"""
WITH {PREPARED_PATIENTS_CTE},
banded AS (
  SELECT *, CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 44 THEN '18-44'
                 WHEN age BETWEEN 45 AND 64 THEN '45-64' WHEN age BETWEEN 65 AND 74 THEN '65-74'
                 WHEN age BETWEEN 75 AND 120 THEN '75+' END AS age_group
  FROM prepared),
g AS (
  SELECT age_group, CAST(COUNT(*) AS BIGINT) AS patients,
         CAST(SUM(CASE WHEN covid19_positive THEN 1 ELSE 0 END) AS BIGINT) AS infected,
         CAST(SUM(CASE WHEN covid19_positive AND covid19_outcome = 'deceased' THEN 1 ELSE 0 END) AS BIGINT)
           AS deaths
  FROM banded GROUP BY age_group)
SELECT *, CAST(deaths AS DOUBLE) / NULLIF(CAST(infected AS DOUBLE), 0) * 100.0 AS death_rate FROM g
"""


def category_shares(spark: SparkSession, tables_dir: str, column: str = "covid19_severity") -> DataFrame:
    return ops.category_shares(prepared(spark, tables_dir, [column]), column)


CATEGORY_SHARES_SQL = f"""
WITH {PREPARED_PATIENTS_CTE}
SELECT covid19_severity AS value, CAST(COUNT(*) AS BIGINT) AS patients,
       CAST(COUNT(*) AS DOUBLE) / CAST((SELECT COUNT(*) FROM prepared) AS DOUBLE) * 100.0 AS percent
FROM prepared GROUP BY covid19_severity
"""


def outcome_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outcome_correlations(
        prepared(spark, tables_dir, ["age", "covid19_positive", "covid19_outcome", "vaccination_status"])
    )


OUTCOME_CORRELATIONS_SQL = f"""
WITH {PREPARED_PATIENTS_CTE},
b AS (
  SELECT CASE WHEN covid19_outcome = 'deceased' THEN 1.0 ELSE 0.0 END AS died,
         CASE WHEN age BETWEEN 0 AND 120 THEN CAST(age AS DOUBLE) END AS age_x,
         CAST(CASE vaccination_status WHEN 'unvaccinated' THEN 0 WHEN 'partially' THEN 1
              WHEN 'fully' THEN 2 WHEN 'boosted' THEN 3 END AS DOUBLE) AS vacc_x
  FROM prepared WHERE covid19_positive AND covid19_outcome IS NOT NULL),
c AS (
  SELECT age_x, vacc_x, CASE WHEN age_x IS NOT NULL THEN died END AS died_a,
         CASE WHEN vacc_x IS NOT NULL THEN died END AS died_v FROM b)
SELECT CASE WHEN var_pop(age_x) > 0 AND var_pop(died_a) > 0 THEN corr(age_x, died_a) END AS age_death,
       CAST(COUNT(age_x) AS BIGINT) AS n_age,
       CASE WHEN var_pop(vacc_x) > 0 AND var_pop(died_v) > 0 THEN corr(vacc_x, died_v) END AS vaccination_death,
       CAST(COUNT(vacc_x) AS BIGINT) AS n_vaccination
FROM c
"""


def approx_age_quantiles_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_age_quantiles_by_outcome(
        prepared(spark, tables_dir, ["age", "covid19_outcome"])
    )
