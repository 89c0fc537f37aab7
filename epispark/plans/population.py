"""The cancer cohort beside the general population, and stored analyses of it
judged together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epispark.operators import discoveries
from epispark.operators import population as ops
from epispark.operators.linkage import link_patient_rows as link_rows
from epispark.operators.patients import COHORT_COLUMNS, prepare_patients
from epispark.plans.patients import PREPARED_PATIENTS_CTE
from epispark.plans.series import FOLDED_CASES_CTE
from epispark.sources.tables import read_case_records, read_mortality_analysis, read_patient_records


def age_standardised_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per cancer type against those expected at the same ages."""
    cohort = prepare_patients(read_patient_records(spark, tables_dir), COHORT_COLUMNS)
    return ops.age_standardised_mortality(cohort, read_mortality_analysis(spark, tables_dir))


# All columns but the resampled interval.
AGE_STANDARDISED_MORTALITY_SQL = f"""
WITH {PREPARED_PATIENTS_CTE},
rates AS (
  SELECT age_group, sum(general_population_deaths) / sum(general_population_cases) AS rate FROM mortality_analysis
  WHERE general_population_deaths IS NOT NULL AND general_population_cases IS NOT NULL GROUP BY age_group),
cohort AS (
  SELECT lower(trim(cancer_type)) AS cancer_type, covid19_outcome = 'deceased' AS died,
         CASE WHEN age < 18 THEN '0-17' WHEN age < 45 THEN '18-44' WHEN age < 65 THEN '45-64'
              WHEN age < 75 THEN '65-74' ELSE '75+' END AS age_group
  FROM prepared WHERE covid19_positive AND covid19_outcome IS NOT NULL AND age BETWEEN 0 AND 120)
SELECT cancer_type, count(*) AS patients, count(*) FILTER (died) AS deaths, sum(rate) AS expected_deaths,
       count(*) FILTER (died) / nullif(sum(rate), 0) AS mortality_ratio
FROM cohort JOIN rates USING (age_group) WHERE rate IS NOT NULL GROUP BY cancer_type
"""


def deaths_by_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths of infected patients by how high the epidemic ran around them."""
    cohort = prepare_patients(read_patient_records(spark, tables_dir), COHORT_COLUMNS)
    return ops.deaths_by_incidence(cohort, read_case_records(spark, tables_dir))


# Looks up every series' newest total for the two days of every patient.
DEATHS_BY_INCIDENCE_SQL = f"""
WITH {PREPARED_PATIENTS_CTE}, {FOLDED_CASES_CTE},
cohort AS (
  SELECT CASE WHEN lower(trim(country, ' ')) IN ('us', 'usa') THEN 'united states' ELSE lower(trim(country, ' ')) END AS country,
         covid19_date AS day, count(*) AS patients, count(*) FILTER (covid19_outcome = 'deceased') AS deaths
  FROM prepared WHERE covid19_positive AND covid19_outcome IS NOT NULL AND covid19_date IS NOT NULL GROUP BY ALL),
days AS (SELECT country, day FROM cohort UNION SELECT country, day - 14 FROM cohort),
totals AS (
  SELECT country, state_province, date,
         arg_max(confirmed_cases, (coalesce(updated_at, TIMESTAMP '0001-01-01'), id)) AS total
  FROM folded WHERE confirmed_cases IS NOT NULL AND data_source = 'WHO' GROUP BY ALL),
known AS (
  SELECT d.country, d.day, t.state_province, arg_max(t.total, t.date) AS total
  FROM days d JOIN totals t ON t.country = d.country AND t.date <= d.day GROUP BY ALL),
figures AS (
  SELECT country, day, coalesce(max(total) FILTER (state_province IS NULL), sum(total) FILTER (state_province IS NOT NULL)) AS total
  FROM known GROUP BY ALL),
people AS (SELECT country, max(population) AS population FROM folded GROUP BY country),
judged AS (
  SELECT c.*, CASE WHEN population > 0 THEN (n.total - b.total) / population * 100000 END AS incidence
  FROM cohort c LEFT JOIN figures n ON n.country = c.country AND n.day = c.day
  LEFT JOIN figures b ON b.country = c.country AND b.day = c.day - 14 LEFT JOIN people p ON p.country = c.country)
SELECT CAST(CASE WHEN incidence IS NULL THEN NULL WHEN incidence >= 1500 THEN 1500 WHEN incidence >= 500 THEN 500
                 WHEN incidence >= 150 THEN 150 WHEN incidence >= 50 THEN 50 ELSE 0 END AS INTEGER) AS incidence_from,
       CAST(sum(patients) AS BIGINT) AS patients, CAST(sum(deaths) AS BIGINT) AS deaths,
       sum(deaths) / sum(patients) * 100 AS death_rate
FROM judged GROUP BY 1
"""


def control_false_discoveries(spark: SparkSession, tables_dir: str, rate: float = 0.05) -> DataFrame:
    """All stored analyses with p-values adjusted for their number."""
    return discoveries.control_false_discoveries(read_mortality_analysis(spark, tables_dir), rate)


def link_patient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows grouped by the patient that they describe, ids aside."""
    return link_rows(read_patient_records(spark, tables_dir))
