"""The cohort against the general population: deaths expected at the same ages,
and deaths by how high the epidemic ran where and when a patient was infected.

Patients are counted per cell (e.g. cancer type and age group) first, so nothing
that follows grows with their number."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions.columns import percent
from epispark.operators.cases import fold_country
from epispark.operators.cohort_models import infected_with_outcome
from epispark.operators.patients import age_group, deceased
from epispark.operators.series import reconcile_sources, with_folded_names

RESAMPLES = 4000
INCIDENCE_BOUNDS = (50, 150, 500, 1500)


def standardised_ratio(cells: pd.DataFrame, resamples: int, seed: int) -> tuple[int, int, float, float | None, float | None, float | None]:
    """Patients, deaths, expected deaths, their ratio and its 95% interval from
    cells (patients n, died, population rate).

    Drawing patients anew with replacement only changes how many fall into each
    cell, so one multinomial draw stands for a whole resampled cohort."""
    n, died, rate = cells.n.to_numpy(), cells.died.to_numpy(), cells.rate.to_numpy()
    expected = float(n @ rate)
    if expected == 0:
        return int(n.sum()), int(n @ died), expected, None, None, None
    drawn = np.random.default_rng(seed).multinomial(n.sum(), n / n.sum(), size=resamples)
    expectations = drawn @ rate
    ratios = (drawn @ died)[expectations > 0] / expectations[expectations > 0]
    lower, upper = np.percentile(ratios, [2.5, 97.5])
    return int(n.sum()), int(n @ died), expected, float(n @ died) / expected, float(lower), float(upper)


def age_standardised_mortality(conformed: DataFrame, analyses: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Per cancer type, deaths among infected patients against those expected at
    the general population's death rates of the same age groups, with a
    bootstrap interval.  Patients whose age group has no rate are left out."""
    both = F.col("general_population_deaths").isNotNull() & F.col("general_population_cases").isNotNull()
    rates = analyses.filter(both).groupBy("age_group").agg(
        F.try_divide(F.sum("general_population_deaths"), F.sum("general_population_cases")).cast("double").alias("rate")
    )
    cells = (
        infected_with_outcome(conformed)
        .select(F.lower(F.trim("cancer_type")).alias("cancer_type"), age_group(F.col("age")).alias("age_group"), deceased().alias("died"))
        .groupBy("cancer_type", "age_group", "died")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(rates.filter(F.col("rate").isNotNull()), "age_group")
    )

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        name = rows.cancer_type.iloc[0]
        name = None if pd.isna(name) else name
        # Each type has its own draws, the same in every run.
        found = standardised_ratio(rows.sort_values(["age_group", "died"]), resamples, zlib.crc32((name or "").encode()))
        return pd.DataFrame([(name, *found)], columns=[f.split()[0] for f in columns.split(", ")])

    columns = (
        "cancer_type string, patients long, deaths long, expected_deaths double, mortality_ratio double, lower double, upper double"
    )
    return cells.groupBy("cancer_type").applyInPandas(compared, columns)


def daily_totals(cases: DataFrame, source: str, last: str) -> DataFrame:
    """A source's running case total of every country and calendar day from
    its first to `last`, whether or not anything was reported: country, date,
    total."""
    known = reconcile_sources(cases.filter(F.col("data_source") == source)).select("country", "date", F.greatest(
        "who", "cdc", "johns_hopkins", "our_world_in_data").alias("total"))
    until = F.date_sub(F.lead("date").over(Window.partitionBy("country").orderBy("date")), 1)
    end = F.greatest(F.coalesce("until", F.lit(last).cast("date")), F.col("date"))
    return known.withColumn("until", until).select("country", F.explode(F.sequence("date", end)).alias("date"), "total")


def deaths_by_incidence(conformed: DataFrame, cases: DataFrame, bounds: tuple[int, ...] = INCIDENCE_BOUNDS, source: str = "WHO") -> DataFrame:
    """Deaths among infected patients by the 14-day incidence per 100,000 people
    in their country on the day of infection: incidence_from (the bound that it
    reached, 0 below all, null if it is unknown), patients, deaths and
    death_rate in percent."""
    infected = (
        infected_with_outcome(conformed)
        .filter(F.col("covid19_date").isNotNull())
        .groupBy(fold_country(F.col("country")).alias("country"), F.col("covid19_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("patients"), F.count_if(deceased()).alias("deaths"))
    )
    last = infected.select(F.max("date").cast("string")).first()[0]
    totals = daily_totals(cases, source, last or "1970-01-01")
    earlier = totals.select("country", F.date_add("date", 14).alias("date"), F.col("total").alias("before"))
    people = with_folded_names(cases).groupBy("country").agg(F.max("population").alias("population"))
    joined = (
        infected.join(totals, ["country", "date"], "left").join(earlier, ["country", "date"], "left").join(people, "country", "left")
    )
    incidence = F.when(F.col("population") > 0, (F.col("total") - F.col("before")) / F.col("population") * 100000)
    reached = F.when(F.col("incidence").isNotNull(), F.lit(0))
    for bound in sorted(bounds):
        reached = F.when(F.col("incidence") >= bound, F.lit(bound)).otherwise(reached)
    return (
        joined.withColumn("incidence", incidence)
        .groupBy(reached.cast("int").alias("incidence_from"))
        .agg(F.sum("patients").alias("patients"), F.sum("deaths").alias("deaths"))
        .withColumn("death_rate", percent(F.col("deaths"), F.col("patients")))
    )
