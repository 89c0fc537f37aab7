"""Case-store reports, runnable against a folder of tables.

Each function takes a SparkSession and the folder holding the Parquet
tables, reads `case_records` and returns the report as a lazy DataFrame.
Report parameters have defaults so every report can run unattended; the
operators in `epispark.operators.cases` and `.dashboard` take any value.

The SQL constants state the same reports in plain SQL over a view named
`case_records`; the test suite runs them in DuckDB as an independent
statement of each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import cases as ops
from epispark.operators import dashboard
from epispark.session import new_run_dir
from epispark.sources import sinks
from epispark.sources.tables import read_case_records

COUNTRY = "United States"
SOURCE = "WHO"
START = "2021-01-01"
END = "2021-06-30"

NEWEST_FIRST_SQL = (
    "date DESC NULLS LAST, country ASC NULLS FIRST, state_province ASC NULLS FIRST, "
    "data_source ASC NULLS FIRST, id ASC NULLS FIRST"
)


def cases_by_country(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    return ops.cases_by_country(read_case_records(spark, tables_dir), country)


CASES_BY_COUNTRY_SQL = "SELECT * FROM case_records WHERE country = 'United States'"


def cases_between(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    return ops.cases_between(read_case_records(spark, tables_dir), start, end)


CASES_BETWEEN_SQL = "SELECT * FROM case_records WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'"


def cases_by_country_between(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, start: str = START, end: str = END
) -> DataFrame:
    return ops.cases_by_country_between(read_case_records(spark, tables_dir), country, start, end)


CASES_BY_COUNTRY_BETWEEN_SQL = (
    "SELECT * FROM case_records WHERE country = 'United States' "
    "AND date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'"
)


def cases_by_source(spark: SparkSession, tables_dir: str, source: str = SOURCE) -> DataFrame:
    return ops.cases_by_source(read_case_records(spark, tables_dir), source)


CASES_BY_SOURCE_SQL = "SELECT * FROM case_records WHERE data_source = 'WHO'"


def cases_by_country_ci(spark: SparkSession, tables_dir: str, country: str = "united STATES") -> DataFrame:
    return ops.cases_by_country_ci(read_case_records(spark, tables_dir), country)


CASES_BY_COUNTRY_CI_SQL = "SELECT * FROM case_records WHERE lower(country) = lower('united STATES')"


def latest_cases(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return ops.latest_cases(read_case_records(spark, tables_dir), n)


LATEST_CASES_SQL = f"SELECT * FROM case_records ORDER BY {NEWEST_FIRST_SQL} LIMIT 100"


def latest_for_country(spark: SparkSession, tables_dir: str, country: str = "US", n: int = 50) -> DataFrame:
    return ops.latest_for_country(read_case_records(spark, tables_dir), country, n)


LATEST_FOR_COUNTRY_SQL = f"SELECT * FROM case_records WHERE country = 'US' ORDER BY {NEWEST_FIRST_SQL} LIMIT 50"


def cases_in_range_desc(
    spark: SparkSession, tables_dir: str, start: str = "2020-01-01", end: str = "2024-12-31"
) -> DataFrame:
    return ops.cases_in_range_desc(read_case_records(spark, tables_dir), start, end)


CASES_IN_RANGE_DESC_SQL = (
    "SELECT * FROM case_records WHERE date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' "
    f"ORDER BY {NEWEST_FIRST_SQL}"
)


def country_history(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    return ops.country_history(read_case_records(spark, tables_dir), country)


COUNTRY_HISTORY_SQL = f"SELECT * FROM case_records WHERE country = 'United States' ORDER BY {NEWEST_FIRST_SQL}"


def daily_new_cases(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, start: str = START, end: str = END
) -> DataFrame:
    return ops.daily_new_cases(read_case_records(spark, tables_dir), country, start, end)


DAILY_NEW_CASES_SQL = (
    "SELECT date, country, new_cases FROM case_records WHERE country = 'United States' "
    "AND date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30' ORDER BY date"
)


def daily_new_deaths(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, start: str = START, end: str = END
) -> DataFrame:
    return ops.daily_new_deaths(read_case_records(spark, tables_dir), country, start, end)


DAILY_NEW_DEATHS_SQL = (
    "SELECT date, country, new_deaths FROM case_records WHERE country = 'United States' "
    "AND date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30' ORDER BY date"
)


def global_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.global_summary(read_case_records(spark, tables_dir))


GLOBAL_SUMMARY_SQL = """
SELECT CAST(COALESCE(SUM(confirmed_cases), 0) AS BIGINT) AS total_cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS total_deaths,
       CAST(COALESCE(SUM(recovered), 0) AS BIGINT) AS total_recovered,
       CAST(COALESCE(SUM(active_cases), 0) AS BIGINT) AS total_active,
       CAST(COUNT(DISTINCT country) AS BIGINT) AS countries_affected
FROM case_records
"""


def approx_global_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_global_summary(read_case_records(spark, tables_dir))


def case_totals_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.case_totals_by_country(read_case_records(spark, tables_dir))


CASE_TOTALS_BY_COUNTRY_SQL = """
SELECT country, CAST(SUM(confirmed_cases) AS BIGINT) AS total_cases,
       CAST(SUM(deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(recovered) AS BIGINT) AS total_recovered, MAX(date) AS last_updated
FROM case_records GROUP BY country
"""


def top_countries(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return ops.top_countries(read_case_records(spark, tables_dir), limit)


TOP_COUNTRIES_SQL = """
SELECT country, CAST(COALESCE(SUM(confirmed_cases), 0) AS BIGINT) AS total_cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS total_deaths
FROM case_records GROUP BY country
ORDER BY SUM(confirmed_cases) DESC NULLS LAST, country ASC NULLS FIRST LIMIT 10
"""


def current_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_totals(read_case_records(spark, tables_dir))


CURRENT_TOTALS_CTE = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY data_source, country, state_province
      ORDER BY date DESC, updated_at DESC NULLS LAST, id DESC) AS rn
    FROM case_records WHERE confirmed_cases IS NOT NULL)
  WHERE rn = 1)
"""

CURRENT_TOTALS_SQL = f"WITH {CURRENT_TOTALS_CTE} SELECT * FROM current"


def true_global_summary(spark: SparkSession, tables_dir: str, source: str = SOURCE) -> DataFrame:
    own = ops.cases_by_source(read_case_records(spark, tables_dir), source)
    return ops.global_summary(ops.current_totals(own))


TRUE_GLOBAL_SUMMARY_SQL = f"""
WITH {CURRENT_TOTALS_CTE}
SELECT CAST(COALESCE(SUM(confirmed_cases), 0) AS BIGINT) AS total_cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS total_deaths,
       CAST(COALESCE(SUM(recovered), 0) AS BIGINT) AS total_recovered,
       CAST(COALESCE(SUM(active_cases), 0) AS BIGINT) AS total_active,
       CAST(COUNT(DISTINCT country) AS BIGINT) AS countries_affected
FROM current WHERE data_source = 'WHO'
"""


def true_top_countries(spark: SparkSession, tables_dir: str, source: str = SOURCE, limit: int = 10) -> DataFrame:
    own = ops.cases_by_source(read_case_records(spark, tables_dir), source)
    return ops.top_countries(ops.current_totals(own), limit)


TRUE_TOP_COUNTRIES_SQL = f"""
WITH {CURRENT_TOTALS_CTE}
SELECT country, CAST(COALESCE(SUM(confirmed_cases), 0) AS BIGINT) AS total_cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS total_deaths
FROM current WHERE data_source = 'WHO' GROUP BY country
ORDER BY SUM(confirmed_cases) DESC NULLS LAST, country ASC NULLS FIRST LIMIT 10
"""


def recovery_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.recovery_rates(read_case_records(spark, tables_dir))


RECOVERY_RATES_SQL = f"""
WITH {CURRENT_TOTALS_CTE},
g AS (
  SELECT data_source, country, CAST(SUM(confirmed_cases) AS BIGINT) AS confirmed,
         CAST(SUM(deaths) AS BIGINT) AS deaths, CAST(SUM(recovered) AS BIGINT) AS recovered
  FROM current GROUP BY data_source, country)
SELECT data_source, country, confirmed, deaths, recovered,
       confirmed - deaths - recovered AS active,
       CAST(recovered AS DOUBLE) / NULLIF(CAST(confirmed AS DOUBLE), 0) * 100.0 AS recovery_rate,
       CAST(deaths AS DOUBLE) / NULLIF(CAST(confirmed AS DOUBLE), 0) * 100.0 AS death_rate
FROM g
"""


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_countries(read_case_records(spark, tables_dir))


DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM case_records"


def series_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.series_extent(read_case_records(spark, tables_dir))


SERIES_EXTENT_SQL = """
SELECT MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COALESCE(MAX(confirmed_cases), 0) AS BIGINT) AS peak_cases,
       CAST(COALESCE(MAX(deaths), 0) AS BIGINT) AS peak_deaths,
       CAST(COALESCE(MAX(greatest(confirmed_cases, deaths)), 0) AS BIGINT) AS peak
FROM case_records
"""


def check_case_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.check_case_constraints(read_case_records(spark, tables_dir))


CHECK_CASE_CONSTRAINTS_SQL = """
WITH c AS (
  SELECT *, COUNT(*) OVER (PARTITION BY id) AS n_id,
         COUNT(*) OVER (PARTITION BY date, country, state_province, data_source) AS n_obs
  FROM case_records)
SELECT id, list_sort(list_distinct(list_filter([
    CASE WHEN date IS NULL THEN 'null_date' END,
    CASE WHEN country IS NULL THEN 'null_country' END,
    CASE WHEN id IS NOT NULL AND n_id > 1 THEN 'duplicate_id' END,
    CASE WHEN n_obs > 1 THEN 'duplicate_observation' END], lambda x: x IS NOT NULL))) AS violations
FROM c
"""


def case_kpis(spark: SparkSession, tables_dir: str, country: str = "All") -> DataFrame:
    return dashboard.case_kpis(read_case_records(spark, tables_dir), country)


CASE_KPIS_SQL = """
SELECT CAST(COALESCE(SUM(confirmed_cases), 0) AS BIGINT) AS total_cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS total_deaths,
       CAST(COALESCE(SUM(recovered), 0) AS BIGINT) AS total_recovered,
       CAST(COALESCE(SUM(active_cases), 0) AS BIGINT) AS total_active
FROM case_records
"""


def general_mortality_rate(spark: SparkSession, tables_dir: str, country: str = "All") -> DataFrame:
    return dashboard.general_mortality_rate(read_case_records(spark, tables_dir), country)


GENERAL_MORTALITY_RATE_SQL = """
SELECT CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE
  floor(CAST(SUM(deaths) AS DOUBLE) / NULLIF(CAST(SUM(confirmed_cases) AS DOUBLE), 0) * 100.0 * 100.0 + 0.5)
  / 100.0 END AS mortality_rate
FROM case_records
"""


def latest_case_kpis(spark: SparkSession, tables_dir: str, country: str = "All") -> DataFrame:
    return dashboard.latest_case_kpis(read_case_records(spark, tables_dir), country)


LATEST_CASE_KPIS_SQL = f"""
WITH recent AS (SELECT * FROM case_records ORDER BY {NEWEST_FIRST_SQL} LIMIT 100)
SELECT CAST(COALESCE(SUM(confirmed_cases), 0) AS BIGINT) AS total_cases,
       CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS total_deaths,
       CAST(COALESCE(SUM(recovered), 0) AS BIGINT) AS total_recovered,
       CAST(COALESCE(SUM(active_cases), 0) AS BIGINT) AS total_active,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE
         floor(CAST(SUM(deaths) AS DOUBLE) / NULLIF(CAST(SUM(confirmed_cases) AS DOUBLE), 0) * 100.0 * 100.0 + 0.5)
         / 100.0 END AS mortality_rate
FROM recent
"""


def top_countries_recent(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return dashboard.top_countries_recent(read_case_records(spark, tables_dir), limit)


TOP_COUNTRIES_RECENT_SQL = f"""
WITH recent AS (SELECT * FROM case_records ORDER BY {NEWEST_FIRST_SQL} LIMIT 100)
SELECT country, CAST(SUM(COALESCE(confirmed_cases, 0)) AS BIGINT) AS total_cases,
       CAST(SUM(COALESCE(deaths, 0)) AS BIGINT) AS total_deaths
FROM recent GROUP BY country
ORDER BY SUM(COALESCE(confirmed_cases, 0)) DESC NULLS LAST, country ASC NULLS FIRST LIMIT 10
"""


def recent_cases_tail(spark: SparkSession, tables_dir: str, country: str = "All", n: int = 10) -> DataFrame:
    return dashboard.recent_cases_tail(read_case_records(spark, tables_dir), country, n)


RECENT_CASES_TAIL_SQL = f"""
WITH recent AS (
  SELECT *, row_number() OVER (ORDER BY {NEWEST_FIRST_SQL}) AS rn FROM case_records QUALIFY rn <= 100),
tail AS (SELECT * FROM recent ORDER BY rn DESC LIMIT 10)
SELECT * EXCLUDE (rn) FROM tail ORDER BY rn
"""


def export_cases_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the case store as JSON lines to `out_dir` (a fresh folder
    under the shared folder by default) and return the written documents."""
    path = out_dir or new_run_dir(spark, "case_json")
    sinks.export_json(read_case_records(spark, tables_dir), path)
    return spark.read.text(path).select(F.col("value").alias("json"))


def canonical_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.canonical_country_totals(read_case_records(spark, tables_dir))


CANONICAL_PLACES_CTE = """
folded AS (
  SELECT *, CASE WHEN lower(trim(country)) IN ('us', 'usa') THEN 'united states'
                 ELSE lower(trim(country)) END AS folded_country
  FROM case_records),
spellings AS (
  SELECT folded_country, trim(country) AS spelling, COUNT(*) AS n
  FROM folded WHERE folded_country IS NOT NULL GROUP BY 1, 2),
canon AS (
  SELECT folded_country, spelling AS canonical FROM (
    SELECT *, row_number() OVER (PARTITION BY folded_country ORDER BY n DESC, spelling DESC) AS rn
    FROM spellings) WHERE rn = 1),
placed AS (
  SELECT f.* REPLACE (c.canonical AS country,
                      CASE WHEN length(trim(f.state_province)) > 0 THEN trim(f.state_province) END
                        AS state_province)
  FROM folded f LEFT JOIN canon c ON f.folded_country = c.folded_country)
"""

CANONICAL_COUNTRY_TOTALS_SQL = f"""
WITH {CANONICAL_PLACES_CTE},
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY data_source, country, state_province
      ORDER BY date DESC, updated_at DESC NULLS LAST, id DESC) AS rn
    FROM placed WHERE confirmed_cases IS NOT NULL)
  WHERE rn = 1)
SELECT data_source, country, CAST(COUNT(*) AS BIGINT) AS series,
       CAST(SUM(confirmed_cases) AS BIGINT) AS confirmed_cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM current GROUP BY data_source, country
"""


def weekly_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_new_cases(read_case_records(spark, tables_dir))


WEEKLY_NEW_CASES_SQL = f"""
WITH {CANONICAL_PLACES_CTE},
obs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, country, state_province, data_source
      ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
    FROM placed WHERE date IS NOT NULL)
  WHERE rn = 1)
SELECT data_source, country, state_province, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(COUNT(*) AS BIGINT) AS days, CAST(SUM(new_cases) AS BIGINT) AS new_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
FROM obs GROUP BY 1, 2, 3, 4
"""


def case_growth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.case_growth_rates(read_case_records(spark, tables_dir))


CASE_GROWTH_RATES_SQL = f"""
WITH {CANONICAL_PLACES_CTE},
obs AS (
  SELECT *, date - DATE '1970-01-01' AS d FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, country, state_province, data_source
      ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
    FROM placed WHERE date IS NOT NULL)
  WHERE rn = 1),
w AS (
  SELECT data_source, country, state_province, date, new_cases,
         SUM(new_cases) OVER (PARTITION BY data_source, country, state_province ORDER BY d
                              RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
         SUM(new_deaths) OVER (PARTITION BY data_source, country, state_province ORDER BY d
                               RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS d7,
         SUM(new_cases) OVER (PARTITION BY data_source, country, state_province ORDER BY d
                              RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING) AS p7
  FROM obs)
SELECT data_source, country, state_province, date, new_cases,
       CAST(c7 AS BIGINT) AS new_cases_7d, CAST(d7 AS BIGINT) AS new_deaths_7d,
       CASE WHEN p7 <> 0 THEN CAST(c7 AS DOUBLE) / CAST(p7 AS DOUBLE) END AS growth_factor
FROM w
"""
