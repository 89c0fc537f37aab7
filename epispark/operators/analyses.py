"""Cohort-versus-population mortality analyses.

Stored analyses compare the COVID-19 death rate of infected cancer patients
with that of the general population for one stratum and period.  The
filters and summaries here read the analysis store; `compare_mortality`
computes new analyses from the patient registry and the case store, and
`mortality_significance` recomputes the statistics of stored ones from
their counts.  Both use the method in `epispark.functions.stats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.functions.stats import relative_risk_columns
from epispark.operators.patients import AGE_BANDS, age_group, deceased, infected
from epispark.functions.columns import count_where


def analyses_by_country(analyses: DataFrame, country: str) -> DataFrame:
    return analyses.filter(F.col("country") == F.lit(country))


def analyses_by_cancer_type(analyses: DataFrame, cancer_type: str) -> DataFrame:
    return analyses.filter(F.col("cancer_type") == F.lit(cancer_type))


def analyses_between(analyses: DataFrame, start: str, end: str) -> DataFrame:
    return analyses.filter(
        F.col("analysis_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def analyses_by_country_and_type(analyses: DataFrame, country: str, cancer_type: str) -> DataFrame:
    return analyses_by_cancer_type(analyses_by_country(analyses, country), cancer_type)


def analyses_significant(analyses: DataFrame) -> DataFrame:
    return analyses.filter(F.col("statistical_significance") == F.lit(True))


def mortality_ratio_stats(analyses: DataFrame) -> DataFrame:
    """Per cancer type: unweighted mean, least and greatest ratio; types
    whose ratios are all null stay, with nulls."""
    return analyses.groupBy("cancer_type").agg(
        F.avg("mortality_ratio").alias("avg_mortality_ratio"),
        F.min("mortality_ratio").alias("min_mortality_ratio"),
        F.max("mortality_ratio").alias("max_mortality_ratio"),
    )


def risk_factor_stats(analyses: DataFrame) -> DataFrame:
    """Per cancer type over rows with a risk factor; types without one
    vanish."""
    return (
        analyses.filter(F.col("risk_factor").isNotNull())
        .groupBy("cancer_type")
        .agg(
            F.avg("risk_factor").alias("avg_risk_factor"),
            F.min("risk_factor").alias("min_risk_factor"),
            F.max("risk_factor").alias("max_risk_factor"),
        )
    )


def analysis_history(analyses: DataFrame, country: str, cancer_type: str) -> DataFrame:
    """All analyses of one country and type, newest first."""
    return analyses_by_country_and_type(analyses, country, cancer_type).orderBy(
        F.col("analysis_date").desc_nulls_last(), F.col("id").asc_nulls_first()
    )


def mortality_ratio_series(
    analyses: DataFrame, country: str, cancer_type: str, start: str, end: str
) -> DataFrame:
    """analysis_date, cancer_type, mortality_ratio, oldest first."""
    return (
        analyses_between(analyses_by_country_and_type(analyses, country, cancer_type), start, end)
        .orderBy(F.col("analysis_date").asc_nulls_last(), F.col("id").asc_nulls_first())
        .select("analysis_date", "cancer_type", "mortality_ratio")
    )


def mortality_significance(analyses: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Ratio, 95% interval, p-value and flag recomputed from each stored
    analysis's four counts; stored statistics are ignored."""
    counts = [
        F.col("cancer_patient_deaths"),
        F.col("cancer_patient_cases"),
        F.col("general_population_deaths"),
        F.col("general_population_cases"),
    ]
    rr = relative_risk_columns(*counts, alpha=alpha)
    any_null = F.lit(False)
    for c in counts:
        any_null = any_null | c.isNull()
    ratio_ok = ~any_null
    return analyses.select(
        "id",
        F.when(ratio_ok, rr["mortality_ratio"]).alias("mortality_ratio"),
        *[
            F.when(ratio_ok, rr[name]).alias(name)
            for name in ("confidence_interval_lower", "confidence_interval_upper", "p_value", "statistical_significance")
        ],
    )


# The columns by which a comparison can be split.
STRATA = ("country", "region", "age_group", "cancer_type", "cancer_stage")


def _comparison_columns(alpha: float) -> list[F.Column]:
    """The figures of a comparison from the counts a, n1 (cohort deaths and
    cases), c and n0 (those of the population)."""
    rr = relative_risk_columns(F.col("a"), F.col("n1"), F.col("c"), F.col("n0"), alpha=alpha)
    return [
        F.col("n0").cast("bigint").alias("general_population_cases"),
        F.col("c").cast("bigint").alias("general_population_deaths"),
        rr["population_rate"].alias("general_population_mortality_rate"),
        F.col("n1").cast("bigint").alias("cancer_patient_cases"),
        F.col("a").cast("bigint").alias("cancer_patient_deaths"),
        rr["cohort_rate"].alias("cancer_patient_mortality_rate"),
        *[
            rr[name].alias(name)
            for name in (
                "mortality_ratio", "confidence_interval_lower", "confidence_interval_upper", "p_value",
                "statistical_significance",
            )
        ],
    ]


def compare_mortality(
    conformed_patients: DataFrame,
    cases: DataFrame,
    start: str,
    end: str,
    source: str = "WHO",
    alpha: float = 0.05,
    by: tuple[str, ...] = ("country", "cancer_type"),
) -> DataFrame:
    """Compare infected cancer patients' death rate with the general
    population's over [start, end], per combination of the strata `by`
    (any of STRATA).

    Cohort: conformed patients infected in the period; n1 patients, a
    deceased.  Population: the source's case rows in the period; n0 =
    sum(new_cases), c = sum(new_deaths), of the group's country when `by`
    holds it, else of all countries.  Both sides are aggregated before they
    meet.  The method (crude rate ratio, Katz log interval) is this library's:
    it is not age-adjusted and treats the two groups as independent.
    """
    unknown = set(by) - set(STRATA)
    if unknown or not by:
        raise ValueError(f"by must hold some of {STRATA}, got {by!r}")
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    cohort = (
        conformed_patients.filter(infected() & F.col("covid19_date").between(start_d, end_d))
        .withColumn("age_group", age_group(F.col("age")))
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n1"), count_where(deceased()).alias("a"))
    )
    in_period = cases.filter((F.col("data_source") == F.lit(source)) & F.col("date").between(start_d, end_d))
    totals = [F.sum("new_cases").alias("n0"), F.sum("new_deaths").alias("c")]
    if "country" in by:
        population = in_period.groupBy(F.col("country").alias("pop_country")).agg(*totals)
        joined = cohort.join(population, cohort["country"] == population["pop_country"], "left")
    else:
        population = in_period.agg(*totals)
        joined = cohort.withColumns({n: population.select(n).scalar() for n in ("n0", "c")})
    return joined.select(
        end_d.alias("analysis_date"),
        *by,
        *_comparison_columns(alpha),
        start_d.alias("analysis_period_start"),
        end_d.alias("analysis_period_end"),
    )


def monthly_mortality(
    conformed_patients: DataFrame,
    cases: DataFrame,
    by: tuple[str, ...] = ("all", *STRATA),
    bands: list[tuple[str, int, int]] = AGE_BANDS,
    source: str = "WHO",
    alpha: float = 0.05,
) -> DataFrame:
    """The comparison of `compare_mortality` per calendar month of infection,
    for all patients ('all', with a null value) and for each value of each
    stratum in `by`.  A country is compared with its own population, every
    other group with that of all countries.

    Patients are counted once per month and combination of strata; only these
    counts are repeated for each stratum."""
    month = F.trunc("covid19_date", "month").alias("month")
    counted = (
        conformed_patients.filter(infected() & F.col("covid19_date").isNotNull())
        .withColumn("age_group", age_group(F.col("age"), bands))
        .groupBy(month, *STRATA)
        .agg(F.count(F.lit(1)).alias("n1"), count_where(deceased()).alias("a"))
    )
    groups = F.array(
        *[
            F.struct(F.lit(s).alias("stratum"), (F.lit(None) if s == "all" else F.col(s)).cast("string").alias("value"))
            for s in by
        ]
    )
    cohort = (
        counted.select("month", "n1", "a", F.inline(groups))
        .groupBy("month", "stratum", "value")
        .agg(F.sum("n1").alias("n1"), F.sum("a").alias("a"))
    )
    national = (
        cases.filter((F.col("data_source") == F.lit(source)) & F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"), F.col("country").alias("value"))
        .agg(F.sum("new_cases").alias("country_n0"), F.sum("new_deaths").alias("country_c"))
        .withColumn("stratum", F.lit("country"))
    )
    world = national.groupBy("month").agg(F.sum("country_n0").alias("all_n0"), F.sum("country_c").alias("all_c"))
    own = F.col("stratum") == "country"
    joined = (
        cohort.join(world, "month", "left")
        .join(national, ["month", "stratum", "value"], "left")
        .withColumns({n: F.when(own, F.col(f"country_{n}")).otherwise(F.col(f"all_{n}")) for n in ("n0", "c")})
    )
    return joined.select(
        F.col("month").alias("analysis_period_start"),
        F.last_day("month").alias("analysis_period_end"),
        "stratum",
        "value",
        *_comparison_columns(alpha),
    )
