"""Reporting series compared and audited.

A series is what one source reports for one place: (data_source, country,
state_province), with names folded so that letter case, outer spaces and
known abbreviations do not split it.  Rows are first reduced to one per
series and day by an aggregation, so every window below holds at most one
row per calendar day, however many rows the store has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark import schemas
from epispark.functions.columns import count_where, percent
from epispark.operators.cases import fold_country

# Output column of each source that is set side by side.
SOURCE_COLUMNS = {
    "WHO": "who",
    "CDC": "cdc",
    "Johns Hopkins": "johns_hopkins",
    "our_world_in_data": "our_world_in_data",
}


def with_folded_names(rows: DataFrame) -> DataFrame:
    """`country` and `state_province` trimmed and lower-cased, country
    abbreviations expanded; a blank state_province, meaning national, is
    null."""
    state = F.lower(F.trim("state_province"))
    return rows.withColumns(
        {"country": fold_country(F.col("country")), "state_province": F.when(F.length(state) > 0, state)}
    )


def reconcile_sources(cases: DataFrame) -> DataFrame:
    """Per country and day with any row, each source's running case total and
    the spread between the sources in percent of the greatest.

    A source's total is that of its national series, or the sum over its other
    series while there is no national one.  The sum is built from each series'
    steps: what a series adds on a day is its new total less its last one, so
    adding up the steps of all days gives the sum of the newest totals.
    Rows without a date belong to no day and are left out."""
    daily = (
        with_folded_names(cases)
        .filter(F.col("date").isNotNull())
        .groupBy(*schemas.SERIES_KEYS, "date")
        .agg(
            F.max_by(
                "confirmed_cases", F.when(F.col("confirmed_cases").isNotNull(), F.struct("updated_at", "id"))
            ).alias("total")
        )
    )
    earlier = Window.partitionBy(*schemas.SERIES_KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    step = F.col("total") - F.coalesce(F.last("total", ignorenulls=True).over(earlier), F.lit(0))
    national = F.col("state_province").isNull()
    by_day = daily.withColumn("step", step).groupBy("country", "date").agg(
        *[
            column
            for source, name in SOURCE_COLUMNS.items()
            for column in (
                F.max(F.when((F.col("data_source") == source) & national, F.col("total"))).alias(f"{name}_national"),
                F.sum(F.when((F.col("data_source") == source) & ~national, F.col("step"))).alias(f"{name}_steps"),
            )
        ]
    )
    so_far = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    figures = by_day.select(
        "country",
        "date",
        *[
            F.coalesce(
                F.last(f"{name}_national", ignorenulls=True).over(so_far), F.sum(f"{name}_steps").over(so_far)
            ).alias(name)
            for name in SOURCE_COLUMNS.values()
        ],
    )
    names = list(SOURCE_COLUMNS.values())
    greatest, least = F.greatest(*names), F.least(*names)
    known = sum((F.col(name).isNotNull().cast("int") for name in names), F.lit(0))
    return figures.withColumn(
        "spread_percent", F.when((known >= 2) & (greatest > 0), percent(greatest - least, greatest))
    )


def audit_case_series(cases: DataFrame) -> DataFrame:
    """Per series: its first and last date, days reported and missing, the
    longest gap, days on which a running total fell below the one before,
    days with negative daily figures and days whose new cases contradict the
    running totals.  Of several rows for one date the last updated counts.
    Rows without a date are left out."""
    values = ["confirmed_cases", "deaths", "new_cases", "new_deaths"]
    daily = (
        with_folded_names(cases)
        .filter(F.col("date").isNotNull())
        .groupBy(*schemas.SERIES_KEYS, "date")
        .agg(F.max_by(F.struct(*values), F.struct("updated_at", "id")).alias("v"))
        .select(*schemas.SERIES_KEYS, "date", "v.*")
    )
    by_date = Window.partitionBy(*schemas.SERIES_KEYS).orderBy("date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    compared = daily.select(
        "*",
        F.datediff("date", F.lag("date").over(by_date)).alias("days_since"),
        F.lag("confirmed_cases").over(by_date).alias("cases_before"),
        F.last("confirmed_cases", ignorenulls=True).over(earlier).alias("known_cases"),
        F.last("deaths", ignorenulls=True).over(earlier).alias("known_deaths"),
    )
    contradicted = (F.col("days_since") == 1) & (
        F.col("new_cases") != F.col("confirmed_cases") - F.col("cases_before")
    )
    days = F.count(F.lit(1))
    return compared.groupBy(*schemas.SERIES_KEYS).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        days.alias("reported_days"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - days).cast("bigint").alias("missing_days"),
        F.coalesce(F.max("days_since") - 1, F.lit(0)).cast("bigint").alias("longest_gap"),
        count_where(F.col("confirmed_cases") < F.col("known_cases")).alias("case_falls"),
        count_where(F.col("deaths") < F.col("known_deaths")).alias("death_falls"),
        count_where((F.col("new_cases") < 0) | (F.col("new_deaths") < 0)).alias("negative_days"),
        count_where(contradicted).alias("contradicted_days"),
    )
