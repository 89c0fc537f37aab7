"""Mortality-analysis reports and jobs, runnable against a folder of tables.

Stored analyses are read from `mortality_analysis`.  `compare_mortality`
computes new analyses from the conformed patient registry and the case
store and appends them to the analysis store.  The SQL constants state each
result over views named after the tables for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import analyses as ops
from epispark.operators.patients import COHORT_COLUMNS, age_bands, prepare_patients
from epispark.operators.stamping import with_fresh_ids
from epispark.session import new_run_dir
from epispark.sources import sinks
from epispark.sources.tables import read_case_records, read_mortality_analysis, read_patient_records

COUNTRY = "United States"
CANCER_TYPE = "Lung Cancer"
START = "2021-01-01"
END = "2022-12-31"


def analyses_by_country(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    return ops.analyses_by_country(read_mortality_analysis(spark, tables_dir), country)


ANALYSES_BY_COUNTRY_SQL = "SELECT * FROM mortality_analysis WHERE country = 'United States'"


def analyses_by_cancer_type(spark: SparkSession, tables_dir: str, cancer_type: str = CANCER_TYPE) -> DataFrame:
    return ops.analyses_by_cancer_type(read_mortality_analysis(spark, tables_dir), cancer_type)


ANALYSES_BY_CANCER_TYPE_SQL = "SELECT * FROM mortality_analysis WHERE cancer_type = 'Lung Cancer'"


def analyses_between(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    return ops.analyses_between(read_mortality_analysis(spark, tables_dir), start, end)


ANALYSES_BETWEEN_SQL = (
    "SELECT * FROM mortality_analysis WHERE analysis_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'"
)


def analyses_by_country_and_type(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, cancer_type: str = CANCER_TYPE
) -> DataFrame:
    return ops.analyses_by_country_and_type(read_mortality_analysis(spark, tables_dir), country, cancer_type)


ANALYSES_BY_COUNTRY_AND_TYPE_SQL = (
    "SELECT * FROM mortality_analysis WHERE country = 'United States' AND cancer_type = 'Lung Cancer'"
)


def analyses_significant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.analyses_significant(read_mortality_analysis(spark, tables_dir))


ANALYSES_SIGNIFICANT_SQL = "SELECT * FROM mortality_analysis WHERE statistical_significance"


def mortality_ratio_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mortality_ratio_stats(read_mortality_analysis(spark, tables_dir))


MORTALITY_RATIO_STATS_SQL = """
SELECT cancer_type, AVG(mortality_ratio) AS avg_mortality_ratio,
       MIN(mortality_ratio) AS min_mortality_ratio, MAX(mortality_ratio) AS max_mortality_ratio
FROM mortality_analysis GROUP BY cancer_type
"""


def risk_factor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.risk_factor_stats(read_mortality_analysis(spark, tables_dir))


RISK_FACTOR_STATS_SQL = """
SELECT cancer_type, AVG(risk_factor) AS avg_risk_factor,
       MIN(risk_factor) AS min_risk_factor, MAX(risk_factor) AS max_risk_factor
FROM mortality_analysis WHERE risk_factor IS NOT NULL GROUP BY cancer_type
"""


def analysis_history(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, cancer_type: str = CANCER_TYPE
) -> DataFrame:
    return ops.analysis_history(read_mortality_analysis(spark, tables_dir), country, cancer_type)


ANALYSIS_HISTORY_SQL = """
SELECT * FROM mortality_analysis WHERE country = 'United States' AND cancer_type = 'Lung Cancer'
ORDER BY analysis_date DESC NULLS LAST, id ASC
"""


def mortality_ratio_series(
    spark: SparkSession,
    tables_dir: str,
    country: str = COUNTRY,
    cancer_type: str = CANCER_TYPE,
    start: str = START,
    end: str = END,
) -> DataFrame:
    return ops.mortality_ratio_series(read_mortality_analysis(spark, tables_dir), country, cancer_type, start, end)


MORTALITY_RATIO_SERIES_SQL = """
SELECT analysis_date, cancer_type, mortality_ratio FROM mortality_analysis
WHERE country = 'United States' AND cancer_type = 'Lung Cancer'
  AND analysis_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
ORDER BY analysis_date, id
"""


def mortality_significance(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    return ops.mortality_significance(read_mortality_analysis(spark, tables_dir), alpha)


# erfc by Abramowitz and Stegun 7.1.26, written out for the SQL side.
_ERFC_SQL = """(t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027
  + t * 1.061405429)))) * exp(-(x * x)))"""

RELATIVE_RISK_SQL_TEMPLATE = """
r0 AS (
  SELECT *, CAST(a AS DOUBLE) / NULLIF(CAST(n1 AS DOUBLE), 0) * 100.0 AS cohort_rate,
         CAST(c AS DOUBLE) / NULLIF(CAST(n0 AS DOUBLE), 0) * 100.0 AS population_rate,
         1.0 / NULLIF(CAST(a AS DOUBLE), 0) - 1.0 / NULLIF(CAST(n1 AS DOUBLE), 0)
         + 1.0 / NULLIF(CAST(c AS DOUBLE), 0) - 1.0 / NULLIF(CAST(n0 AS DOUBLE), 0) AS variance
  FROM base),
r1 AS (
  SELECT *, CASE WHEN population_rate <> 0 THEN cohort_rate / population_rate END AS ratio,
         CASE WHEN variance > 0 THEN sqrt(variance) END AS se FROM r0),
r2 AS (
  SELECT *, ratio IS NOT NULL AND ratio > 0 AND a <> 0 AND c <> 0 AND se IS NOT NULL AS usable FROM r1),
r3 AS (
  SELECT *, CASE WHEN usable THEN ln(ratio) END AS lr,
         CASE WHEN usable THEN abs(ln(ratio)) / se / sqrt(2.0) END AS x FROM r2),
r4 AS (SELECT *, 1.0 / (1.0 + 0.3275911 * x) AS t FROM r3),
rr AS (
  SELECT *, exp(lr - 1.959964 * se) AS ci_lower, exp(lr + 1.959964 * se) AS ci_upper,
         ERFC AS p FROM r4)
""".replace("ERFC", _ERFC_SQL)

MORTALITY_SIGNIFICANCE_SQL = f"""
WITH base AS (
  SELECT id, cancer_patient_deaths AS a, cancer_patient_cases AS n1,
         general_population_deaths AS c, general_population_cases AS n0,
         a IS NULL OR n1 IS NULL OR c IS NULL OR n0 IS NULL AS any_null
  FROM mortality_analysis),
{RELATIVE_RISK_SQL_TEMPLATE}
SELECT id,
       CASE WHEN NOT any_null THEN ratio END AS mortality_ratio,
       CASE WHEN NOT any_null THEN ci_lower END AS confidence_interval_lower,
       CASE WHEN NOT any_null THEN ci_upper END AS confidence_interval_upper,
       CASE WHEN NOT any_null THEN p END AS p_value,
       CASE WHEN NOT any_null AND usable THEN p < 0.05 END AS statistical_significance
FROM rr
"""


def compare_mortality(
    spark: SparkSession,
    tables_dir: str,
    start: str = START,
    end: str = END,
    source: str = "WHO",
    alpha: float = 0.05,
    by: tuple[str, ...] = ("country", "cancer_type"),
) -> DataFrame:
    """New cohort-versus-population analyses for [start, end], per country
    and cancer type or per any other strata `by`."""
    conformed = prepare_patients(read_patient_records(spark, tables_dir), COHORT_COLUMNS)
    return ops.compare_mortality(conformed, read_case_records(spark, tables_dir), start, end, source, alpha, by)


def comparative_mortality_report(
    spark: SparkSession,
    tables_dir: str,
    by: tuple[str, ...] = ("all", *ops.STRATA),
    bounds: tuple[int, ...] = (0, 18, 45, 65, 75),
    source: str = "WHO",
    alpha: float = 0.05,
) -> DataFrame:
    """Death rates of infected cancer patients against the general
    population's, month by month, for all patients and per value of each
    stratum."""
    conformed = prepare_patients(read_patient_records(spark, tables_dir), COHORT_COLUMNS)
    return ops.monthly_mortality(conformed, read_case_records(spark, tables_dir), by, age_bands(bounds), source, alpha)


def append_analyses(spark: SparkSession, analyses: DataFrame, store_path: str, now, load_id: str | None = None) -> int:
    """Add computed analyses to the analysis store at `store_path` with new
    ids and stamps.  Each run writes its own folder named by `load_id`, so a
    rerun replaces its own rows; ids continue after the store's greatest
    id.  Strata that the analyses were not split by are null."""
    from epispark.schemas import ANALYSIS_COLUMNS, MORTALITY_ANALYSIS_SCHEMA

    base = sinks.max_id(spark, store_path, MORTALITY_ANALYSIS_SCHEMA)
    strata = [c for c in ops.STRATA if c in analyses.columns]
    stamped = with_fresh_ids(analyses, strata, base).select(
        "id",
        *analyses.columns,
        *[F.lit(None).cast("string").alias(c) for c in ops.STRATA if c not in strata],
        F.lit(None).cast("double").alias("risk_factor"),
        F.lit("computed").alias("data_source"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
        F.lit(now).cast("timestamp_ntz").alias("updated_at"),
    )
    return sinks.write_load(stamped.select(ANALYSIS_COLUMNS), store_path, load_id or sinks.load_id_of(now))


def compare_mortality_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = START,
    end: str = END,
    source: str = "WHO",
    alpha: float = 0.05,
    by: tuple[str, ...] = ("country", "cancer_type"),
    store_path: str | None = None,
    now=None,
) -> DataFrame:
    """Compute the comparison, append it to the analysis store at
    `store_path` (a fresh folder by default) and return the rows appended
    in this run, in the comparison's columns."""
    import datetime as dt
    import uuid

    from epispark.schemas import MORTALITY_ANALYSIS_SCHEMA

    path = store_path or f"{new_run_dir(spark, 'warehouse')}/computed_analyses"
    stamp = now or dt.datetime.now().replace(microsecond=0)
    result = compare_mortality(spark, tables_dir, start, end, source, alpha, by)
    load_id = uuid.uuid4().hex
    append_analyses(spark, result, path, stamp, load_id)
    written = spark.read.schema(MORTALITY_ANALYSIS_SCHEMA).parquet(sinks.load_folder(path, load_id))
    return written.select(result.columns)


def _compare_mortality_sql() -> str:
    from epispark.plans.patients import PREPARED_PATIENTS_CTE

    return f"""
WITH {PREPARED_PATIENTS_CTE},
cohort AS (
  SELECT country, cancer_type, COUNT(*) AS n1,
         SUM(CASE WHEN covid19_outcome = 'deceased' THEN 1 ELSE 0 END) AS a
  FROM prepared
  WHERE covid19_positive AND covid19_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
  GROUP BY country, cancer_type),
pop AS (
  SELECT country AS pop_country, SUM(new_cases) AS n0, SUM(new_deaths) AS c
  FROM case_records WHERE data_source = 'WHO' AND date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
  GROUP BY country),
base AS (SELECT cohort.*, pop.n0, pop.c FROM cohort LEFT JOIN pop ON cohort.country = pop.pop_country),
{RELATIVE_RISK_SQL_TEMPLATE}
SELECT DATE '2022-12-31' AS analysis_date, country, cancer_type,
       CAST(n0 AS BIGINT) AS general_population_cases, CAST(c AS BIGINT) AS general_population_deaths,
       population_rate AS general_population_mortality_rate,
       CAST(n1 AS BIGINT) AS cancer_patient_cases, CAST(a AS BIGINT) AS cancer_patient_deaths,
       cohort_rate AS cancer_patient_mortality_rate, ratio AS mortality_ratio,
       ci_lower AS confidence_interval_lower, ci_upper AS confidence_interval_upper, p AS p_value,
       CASE WHEN usable THEN p < 0.05 END AS statistical_significance,
       DATE '2021-01-01' AS analysis_period_start, DATE '2022-12-31' AS analysis_period_end
FROM rr
"""


COMPARE_MORTALITY_SQL = _compare_mortality_sql()


def _comparative_mortality_report_sql() -> str:
    from epispark.plans.patients import PREPARED_PATIENTS_CTE

    strata = ", ".join(f"{{'stratum': '{c}', 'value': {c}}}" for c in ops.STRATA)
    return f"""
WITH {PREPARED_PATIENTS_CTE},
cohort AS (
  SELECT date_trunc('month', covid19_date)::DATE AS month, covid19_outcome, country, region, cancer_type, cancer_stage,
         CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 44 THEN '18-44'
              WHEN age BETWEEN 45 AND 64 THEN '45-64' WHEN age BETWEEN 65 AND 74 THEN '65-74'
              WHEN age BETWEEN 75 AND 120 THEN '75+' END AS age_group
  FROM prepared WHERE covid19_positive AND covid19_date IS NOT NULL),
split AS (
  SELECT month, covid19_outcome, unnest([{{'stratum': 'all', 'value': NULL::VARCHAR}}, {strata}]) AS s FROM cohort),
groups AS (
  SELECT month, s.stratum AS stratum, s.value AS value, COUNT(*) AS n1,
         COUNT(*) FILTER (covid19_outcome = 'deceased') AS a
  FROM split GROUP BY ALL),
base AS (
  SELECT g.*,
         (SELECT SUM(new_cases) FROM case_records r WHERE r.data_source = 'WHO'
            AND date_trunc('month', r.date)::DATE = g.month AND (g.stratum <> 'country' OR r.country = g.value)) AS n0,
         (SELECT SUM(new_deaths) FROM case_records r WHERE r.data_source = 'WHO'
            AND date_trunc('month', r.date)::DATE = g.month AND (g.stratum <> 'country' OR r.country = g.value)) AS c
  FROM groups g),
{RELATIVE_RISK_SQL_TEMPLATE}
SELECT month AS analysis_period_start, last_day(month) AS analysis_period_end, stratum, value,
       CAST(n0 AS BIGINT) AS general_population_cases, CAST(c AS BIGINT) AS general_population_deaths,
       population_rate AS general_population_mortality_rate,
       CAST(n1 AS BIGINT) AS cancer_patient_cases, CAST(a AS BIGINT) AS cancer_patient_deaths,
       cohort_rate AS cancer_patient_mortality_rate, ratio AS mortality_ratio,
       ci_lower AS confidence_interval_lower, ci_upper AS confidence_interval_upper, p AS p_value,
       CASE WHEN usable THEN p < 0.05 END AS statistical_significance
FROM rr
"""


COMPARATIVE_MORTALITY_REPORT_SQL = _comparative_mortality_report_sql()
