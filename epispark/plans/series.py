"""Reports on reporting series: where sources disagree, and where a series
has gaps or contradicts itself.  The SQL constants state each result over a
view named `case_records`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epispark.operators import series as ops
from epispark.sources.tables import read_case_records

FOLDED_CASES_CTE = """
folded AS (
  SELECT * REPLACE (
    CASE WHEN lower(trim(country, ' ')) IN ('us', 'usa') THEN 'united states'
         ELSE lower(trim(country, ' ')) END AS country,
    nullif(lower(trim(state_province, ' ')), '') AS state_province)
  FROM case_records WHERE date IS NOT NULL)
"""


def reconcile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources' running case totals side by side per country and day."""
    return ops.reconcile_sources(read_case_records(spark, tables_dir))


# Looks up every series' newest total for every day, where the operator adds up steps.
RECONCILE_SOURCES_SQL = f"""
WITH {FOLDED_CASES_CTE},
days AS (SELECT DISTINCT country, date FROM folded),
series AS (SELECT DISTINCT data_source, country, state_province FROM folded),
totals AS (
  SELECT data_source, country, state_province, date,
         arg_max(confirmed_cases, (coalesce(updated_at, TIMESTAMP '0001-01-01'), coalesce(id, -1))) AS total
  FROM folded WHERE confirmed_cases IS NOT NULL GROUP BY ALL),
known AS (
  SELECT d.country, d.date, s.data_source, s.state_province,
         (SELECT arg_max(t.total, t.date) FROM totals t
          WHERE t.data_source IS NOT DISTINCT FROM s.data_source AND t.country IS NOT DISTINCT FROM s.country
            AND t.state_province IS NOT DISTINCT FROM s.state_province AND t.date <= d.date) AS total
  FROM days d JOIN series s ON s.country IS NOT DISTINCT FROM d.country),
figures AS (
  SELECT country, date, data_source,
         coalesce(max(total) FILTER (state_province IS NULL), sum(total) FILTER (state_province IS NOT NULL)) AS total
  FROM known GROUP BY ALL),
wide AS (
  SELECT country, date,
         CAST(max(total) FILTER (data_source = 'WHO') AS BIGINT) AS who,
         CAST(max(total) FILTER (data_source = 'CDC') AS BIGINT) AS cdc,
         CAST(max(total) FILTER (data_source = 'Johns Hopkins') AS BIGINT) AS johns_hopkins,
         CAST(max(total) FILTER (data_source = 'our_world_in_data') AS BIGINT) AS our_world_in_data,
         count(total) FILTER (data_source IN ('WHO', 'CDC', 'Johns Hopkins', 'our_world_in_data')) AS n
  FROM figures GROUP BY ALL)
SELECT country, date, who, cdc, johns_hopkins, our_world_in_data,
       CASE WHEN n >= 2 AND greatest(who, cdc, johns_hopkins, our_world_in_data) > 0
            THEN CAST(greatest(who, cdc, johns_hopkins, our_world_in_data)
                      - least(who, cdc, johns_hopkins, our_world_in_data) AS DOUBLE)
                 / greatest(who, cdc, johns_hopkins, our_world_in_data) * 100.0 END AS spread_percent
FROM wide
"""


def audit_case_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, falling totals and contradictions of every reporting series."""
    return ops.audit_case_series(read_case_records(spark, tables_dir))


AUDIT_CASE_SERIES_SQL = f"""
WITH {FOLDED_CASES_CTE},
daily AS (
  SELECT * FROM folded
  QUALIFY row_number() OVER (PARTITION BY data_source, country, state_province, date
                             ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1),
compared AS (
  SELECT *, date - lag(date) OVER s AS days_since, lag(confirmed_cases) OVER s AS cases_before,
         last_value(confirmed_cases IGNORE NULLS) OVER e AS known_cases,
         last_value(deaths IGNORE NULLS) OVER e AS known_deaths
  FROM daily
  WINDOW s AS (PARTITION BY data_source, country, state_province ORDER BY date),
         e AS (PARTITION BY data_source, country, state_province ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT data_source, country, state_province, min(date) AS first_date, max(date) AS last_date,
       count(*) AS reported_days, max(date) - min(date) + 1 - count(*) AS missing_days,
       coalesce(max(days_since) - 1, 0) AS longest_gap,
       count(*) FILTER (confirmed_cases < known_cases) AS case_falls,
       count(*) FILTER (deaths < known_deaths) AS death_falls,
       count(*) FILTER (new_cases < 0 OR new_deaths < 0) AS negative_days,
       count(*) FILTER (days_since = 1 AND new_cases <> confirmed_cases - cases_before) AS contradicted_days
FROM compared GROUP BY data_source, country, state_province
"""
