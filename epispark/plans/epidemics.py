"""How the epidemic and its reporting develop: places that still report,
reproduction rates and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators import activity, dynamics
from epispark.operators.snapshots import daily_metrics
from epispark.plans.series import FOLDED_CASES_CTE
from epispark.session import new_run_dir
from epispark.sources.tables import read_case_records, read_snapshot_files


def reporting_activity(spark: SparkSession, tables_dir: str, digests_dir: str | None = None) -> DataFrame:
    """Places that each source reported in the week, four weeks and year up to
    every day.  The daily digests stay in `digests_dir`, where
    `activity.places_between` answers other ranges from them."""
    path = digests_dir or f"{new_run_dir(spark, 'place-digests')}/digests"
    activity.place_digests(read_case_records(spark, tables_dir)).write.parquet(path)
    return activity.reporting_activity(spark.read.parquet(path))


# The exact numbers, which the digests may miss by 5%.
REPORTING_ACTIVITY_SQL = f"""
WITH {FOLDED_CASES_CTE},
places AS (SELECT DISTINCT data_source, date, country, coalesce(state_province, '') AS state FROM folded)
SELECT d.data_source, d.date,
       count(DISTINCT (p.country, p.state)) FILTER (p.date > d.date - 7) AS places_7,
       count(DISTINCT (p.country, p.state)) FILTER (p.date > d.date - 28) AS places_28,
       count(DISTINCT (p.country, p.state)) AS places_365
FROM (SELECT DISTINCT data_source, date FROM places) d
JOIN places p ON p.data_source IS NOT DISTINCT FROM d.data_source AND p.date BETWEEN d.date - 364 AND d.date
GROUP BY ALL
"""


def reproduction_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's reproduction rate per day, estimated from its new cases
    and as the feed states it."""
    return dynamics.reproduction_rates(
        daily_metrics(read_snapshot_files(spark, tables_dir), metrics=["new_cases", "reproduction_rate"])
    )


def forecast_new_cases(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    """Daily new cases of every country for four weeks after `cutoff`, by
    default four weeks before the latest download, so that they can be judged."""
    files = read_snapshot_files(spark, tables_dir)
    if cutoff is None:
        cutoff = files.select(F.date_sub(F.max("snapshot_date"), dynamics.AHEAD).cast("string")).first()[0]
    return dynamics.forecast_new_cases(daily_metrics(files, metrics=["new_cases"]), cutoff)
