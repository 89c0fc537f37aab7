"""Figures behind the monitoring dashboard.

The dashboard filters by country or cancer type, where `All` switches the
filter off.  Its case figures are computed either over the whole store or
over the newest 100 records (the list it polls), with the filter applied
after that limit.  Every figure is one lazy plan; nothing is collected on
the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.functions.columns import count_where, equals_or_all, rounded_percent, sum_or_zero
from epispark.operators import cases as case_ops
from epispark.operators.patients import deceased, infected

KPI_COUNTS = [
    ("confirmed_cases", "total_cases"),
    ("deaths", "total_deaths"),
    ("recovered", "total_recovered"),
    ("active_cases", "total_active"),
]


def optional_filter(df: DataFrame, column: str, value: str | None = "All") -> DataFrame:
    """Keep rows whose `column` equals `value`; `All` (or None) keeps every
    row."""
    return df.filter(equals_or_all(column, value))


def case_kpis(cases: DataFrame, country: str = "All") -> DataFrame:
    """Sums of cases, deaths, recovered and active with null as 0."""
    return cases.filter(equals_or_all("country", country)).agg(
        *[sum_or_zero(src).alias(out) for src, out in KPI_COUNTS]
    )


def _mortality_rate_column() -> F.Column:
    """sum(deaths) / sum(confirmed_cases) * 100 rounded half up to 2
    decimals; 0 for no rows, null when the case sum is 0 or null."""
    rate = rounded_percent(F.sum("deaths"), F.sum("confirmed_cases"))
    return F.when(F.count(F.lit(1)) == 0, F.lit(0.0)).otherwise(rate)


def general_mortality_rate(cases: DataFrame, country: str = "All") -> DataFrame:
    return cases.filter(equals_or_all("country", country)).agg(_mortality_rate_column().alias("mortality_rate"))


def latest_case_kpis(cases: DataFrame, country: str = "All", n: int = 100) -> DataFrame:
    """Totals and mortality rate over the newest n rows, filtered after the
    limit."""
    recent = case_ops.latest_cases(cases, n).filter(equals_or_all("country", country))
    return recent.agg(
        *[sum_or_zero(src).alias(out) for src, out in KPI_COUNTS],
        _mortality_rate_column().alias("mortality_rate"),
    )


def top_countries_recent(cases: DataFrame, limit: int = 10, n: int = 100) -> DataFrame:
    """top_countries over the newest n rows only, null counts as 0."""
    recent = case_ops.latest_cases(cases, n).fillna(0, subset=["confirmed_cases", "deaths"])
    return case_ops.top_countries(recent, limit)


def recent_cases_tail(cases: DataFrame, country: str = "All", n: int = 10, window: int = 100) -> DataFrame:
    """The last n of the newest-`window` list after the country filter, in
    that list's order (newest first), which are its oldest rows."""
    recent = case_ops.latest_cases(cases, window).filter(equals_or_all("country", country))
    reversed_order = [
        F.col("date").asc_nulls_first(),
        F.col("country").desc_nulls_last(),
        F.col("state_province").desc_nulls_last(),
        F.col("data_source").desc_nulls_last(),
        F.col("id").desc_nulls_last(),
    ]
    return case_ops.newest_first(recent.orderBy(*reversed_order).limit(n))


def cohort_kpis(patients: DataFrame, cancer_type: str = "All") -> DataFrame:
    """Patients, infected, deaths among the infected and their rate."""
    return (
        patients.filter(equals_or_all("cancer_type", cancer_type))
        .agg(
            F.count(F.lit(1)).alias("total_patients"),
            count_where(infected()).alias("infected"),
            count_where(infected() & deceased()).alias("deaths"),
        )
        .withColumn(
            "mortality_rate",
            F.when(F.col("infected") == 0, F.lit(0.0)).otherwise(
                rounded_percent(F.col("deaths"), F.col("infected"))
            ),
        )
    )


def infection_split(patients: DataFrame, cancer_type: str = "All") -> DataFrame:
    """Two rows, positive and negative (false or null), with whole
    percentages; both sides use the same filter."""
    counts = patients.filter(equals_or_all("cancer_type", cancer_type)).agg(
        count_where(infected()).alias("positive"), F.count(F.lit(1)).alias("total")
    )
    stacked = counts.select(
        "total",
        F.explode(
            F.array(
                F.struct(F.lit("positive").alias("status"), F.col("positive").alias("patients")),
                F.struct(F.lit("negative").alias("status"), (F.col("total") - F.col("positive")).alias("patients")),
            )
        ).alias("s"),
    )
    return stacked.select(
        "s.status",
        F.col("s.patients").cast("bigint").alias("patients"),
        F.coalesce(rounded_percent(F.col("s.patients"), F.col("total"), 0), F.lit(0.0))
        .cast("bigint")
        .alias("percent"),
    )


def positive_patients_tail(patients: DataFrame, cancer_type: str = "All", n: int = 10) -> DataFrame:
    """The n infected rows with the greatest patient_id (then later
    updated_at), as the dashboard lists them."""
    return (
        patients.filter(infected() & equals_or_all("cancer_type", cancer_type))
        .orderBy(
            F.col("patient_id").desc_nulls_last(),
            F.col("updated_at").desc_nulls_last(),
            F.col("covid19_outcome").asc_nulls_first(),
            F.col("vaccination_status").asc_nulls_first(),
        )
        .limit(n)
        .select(
            "patient_id",
            "age",
            "cancer_type",
            F.coalesce(F.col("covid19_outcome"), F.lit("N/A")).alias("outcome"),
            "vaccination_status",
        )
    )
