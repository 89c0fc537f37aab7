"""Queries over the case store: one observation per date, place and source.

Filters return every column unchanged.  Sorted results break ties by
country, state_province and data_source (nulls first) and then id, so a
limit cuts at the same rows under any partitioning.  Top-k queries compile
to Spark's TakeOrderedAndProject (a per-partition top-k followed by a small
merge), never a full sort.

Running totals: confirmed_cases, deaths and recovered are cumulative.  The
`*_totals`/`top_countries` queries add them across days as the warehouse
reports always have; `current_totals` keeps each series' newest row, and
summaries fed from it give the true totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark import schemas
from epispark.functions.columns import percent, sum_or_zero


def cases_by_country(cases: DataFrame, country: str) -> DataFrame:
    return cases.filter(F.col("country") == F.lit(country))


def cases_between(cases: DataFrame, start: str, end: str) -> DataFrame:
    return cases.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def cases_by_country_between(cases: DataFrame, country: str, start: str, end: str) -> DataFrame:
    return cases_between(cases_by_country(cases, country), start, end)


def cases_by_source(cases: DataFrame, source: str) -> DataFrame:
    return cases.filter(F.col("data_source") == F.lit(source))


def cases_by_country_ci(cases: DataFrame, country: str) -> DataFrame:
    """Country matched after lower-casing both sides; spaces still matter."""
    return cases.filter(F.lower(F.col("country")) == F.lower(F.lit(country)))


def tie_break() -> list[F.Column]:
    """Order among rows of the same date: country, state_province and
    data_source ascending with nulls first, then id."""
    return [
        F.col("country").asc_nulls_first(),
        F.col("state_province").asc_nulls_first(),
        F.col("data_source").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
    ]


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("date").desc_nulls_last(), *tie_break())


def latest_cases(cases: DataFrame, n: int = 100) -> DataFrame:
    """The n newest rows overall (not per country)."""
    return newest_first(cases).limit(n)


def latest_for_country(cases: DataFrame, country: str, n: int = 50) -> DataFrame:
    return newest_first(cases_by_country(cases, country)).limit(n)


def cases_in_range_desc(cases: DataFrame, start: str = "2020-01-01", end: str = "2024-12-31") -> DataFrame:
    """Every row in an inclusive date range, newest first, no limit."""
    return newest_first(cases_between(cases, start, end))


def country_history(cases: DataFrame, country: str) -> DataFrame:
    """One country's whole history, newest first."""
    return newest_first(cases_by_country(cases, country))


def oldest_first(df: DataFrame) -> DataFrame:
    """Ascending by date.  The tie-break columns let the range partitioner
    split a date that holds many rows."""
    return df.orderBy(F.col("date").asc_nulls_last(), *tie_break())


def daily_new_cases(cases: DataFrame, country: str, start: str, end: str) -> DataFrame:
    return oldest_first(cases_by_country_between(cases, country, start, end)).select("date", "country", "new_cases")


def daily_new_deaths(cases: DataFrame, country: str, start: str, end: str) -> DataFrame:
    return oldest_first(cases_by_country_between(cases, country, start, end)).select("date", "country", "new_deaths")


def global_summary(cases: DataFrame) -> DataFrame:
    """One row: summed counts (null as 0) and the exact number of distinct
    countries.  Sums add running totals across days."""
    return cases.agg(
        sum_or_zero("confirmed_cases").alias("total_cases"),
        sum_or_zero("deaths").alias("total_deaths"),
        sum_or_zero("recovered").alias("total_recovered"),
        sum_or_zero("active_cases").alias("total_active"),
        F.count_distinct("country").cast("bigint").alias("countries_affected"),
    )


def approx_global_summary(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """global_summary with a HyperLogLog++ country count: one pass, no
    second exchange for the distinct count, for very large stores."""
    return cases.agg(
        sum_or_zero("confirmed_cases").alias("total_cases"),
        sum_or_zero("deaths").alias("total_deaths"),
        sum_or_zero("recovered").alias("total_recovered"),
        sum_or_zero("active_cases").alias("total_active"),
        F.approx_count_distinct("country", rsd).cast("bigint").alias("countries_affected"),
    )


def case_totals_by_country(cases: DataFrame) -> DataFrame:
    """Per country: summed counts (null when all are null), last date."""
    return cases.groupBy("country").agg(
        F.sum("confirmed_cases").alias("total_cases"),
        F.sum("deaths").alias("total_deaths"),
        F.sum("recovered").alias("total_recovered"),
        F.max("date").alias("last_updated"),
    )


def _most_cases(cases: DataFrame, limit: int) -> DataFrame:
    """The countries with the most summed confirmed cases (null sums last,
    ties by country), with their `position` from 1; null sums shown as 0."""
    order = [F.desc_nulls_last("total_cases"), F.asc_nulls_first("country")]
    totals = cases.groupBy("country").agg(
        F.sum("confirmed_cases").alias("total_cases"),
        F.sum("deaths").alias("total_deaths"),
    )
    return totals.orderBy(*order).limit(limit).select(
        "country",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_cases", "total_deaths")],
        F.row_number().over(Window.orderBy(*order)).alias("position"),
    )


def top_countries(cases: DataFrame, limit: int = 10) -> DataFrame:
    """Countries ranked by summed confirmed cases (null sums last, ties by
    country); null sums shown as 0."""
    return _most_cases(cases, limit).drop("position")


def current_totals(cases: DataFrame) -> DataFrame:
    """Per series (data_source, country, state_province; null equal to
    null) the newest row with a case count: latest date, then later
    updated_at, then greater id.

    An aggregation with max_by instead of a row_number window: the partial
    aggregate keeps one candidate per series and task before the shuffle, so
    a series holding a large share of all rows costs no more than any other.
    """
    order = F.struct("date", "updated_at", "id")
    return (
        cases.filter(F.col("confirmed_cases").isNotNull())
        .groupBy(*schemas.SERIES_KEYS)
        .agg(F.max_by(F.struct(*schemas.CASE_COLUMNS), order).alias("r"))
        .select("r.*")
    )


def recovery_rates(cases: DataFrame) -> DataFrame:
    """Per source and country over each series' newest row: confirmed,
    deaths, recovered, active and the recovery and death rates."""
    current = current_totals(cases)
    grouped = current.groupBy("data_source", "country").agg(
        F.sum("confirmed_cases").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
    )
    return grouped.select(
        "data_source",
        "country",
        "confirmed",
        "deaths",
        "recovered",
        (F.col("confirmed") - F.col("deaths") - F.col("recovered")).alias("active"),
        F.when(F.col("confirmed") != 0, percent(F.col("recovered"), F.col("confirmed"))).alias("recovery_rate"),
        F.when(F.col("confirmed") != 0, percent(F.col("deaths"), F.col("confirmed"))).alias("death_rate"),
    )


def distinct_countries(cases: DataFrame) -> DataFrame:
    return cases.select("country").distinct()


def series_extent(cases: DataFrame) -> DataFrame:
    """Date extent and peaks for charting; peaks default to 0."""
    return cases.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.max("confirmed_cases"), F.lit(0)).cast("bigint").alias("peak_cases"),
        F.coalesce(F.max("deaths"), F.lit(0)).cast("bigint").alias("peak_deaths"),
        F.coalesce(F.max(F.greatest("confirmed_cases", "deaths")), F.lit(0)).cast("bigint").alias("peak"),
    )


def to_case_records(metrics: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """Narrow daily metrics (or any frame with case columns) to the case
    store's schema; missing columns come back as typed nulls."""
    from epispark.sources.tables import conform

    out = conform(metrics, schemas.CASE_RECORDS_SCHEMA)
    if null_as_zero:
        out = out.fillna(0, subset=schemas.CASE_COUNT_COLUMNS)
    return out


def _duplicate_flags(df: DataFrame, keys: list[str], flag: str, non_null_key: bool) -> DataFrame:
    """Per key, whether more than one row carries it.  Aggregated with a
    partial combine; the caller joins the flags back (AQE splits a hot key
    of the large side)."""
    src = df
    if non_null_key:
        for k in keys:
            src = src.filter(F.col(k).isNotNull())
    return (
        src.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*keys, F.lit(True).alias(flag))
    )


def _join_flags(df: DataFrame, flags: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(flags[k])
        cond = c if cond is None else cond & c
    return df.join(flags, cond, "left").select(df["*"], flags[flags.columns[-1]])


def violations_array(codes: list[tuple[str, F.Column]]) -> F.Column:
    """A sorted array of the distinct codes whose condition holds."""
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in codes])
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def split_by_violations(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, violating rows) of a checked frame with a `violations`
    array column."""
    clean = F.size("violations") == 0
    return checked.filter(clean), checked.filter(~clean)


def check_case_constraints(cases: DataFrame) -> DataFrame:
    """One row per case row: id and its sorted violation codes."""
    base = cases.select("id", *schemas.OBSERVATION_KEYS)
    id_flags = _duplicate_flags(base, ["id"], "_dup_id", non_null_key=True)
    obs_flags = _duplicate_flags(base, schemas.OBSERVATION_KEYS, "_dup_obs", non_null_key=False)
    flagged = _join_flags(base, id_flags, ["id"])
    flagged = _join_flags(flagged, obs_flags, schemas.OBSERVATION_KEYS)
    return flagged.select(
        "id",
        violations_array(
            [
                ("null_date", F.col("date").isNull()),
                ("null_country", F.col("country").isNull()),
                ("duplicate_id", F.col("_dup_id")),
                ("duplicate_observation", F.col("_dup_obs")),
            ]
        ).alias("violations"),
    )


# Abbreviations that name another country, after trimming and lower-casing.
COUNTRY_ALIASES = {"us": "united states", "usa": "united states"}


def fold_country(country: F.Column) -> F.Column:
    """Trimmed, lower-cased country with known abbreviations expanded."""
    folded = F.lower(F.trim(country))
    expr = None
    for alias, target in COUNTRY_ALIASES.items():
        cond = folded == F.lit(alias)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(folded) if expr is not None else folded


def canonical_spellings(cases: DataFrame) -> DataFrame:
    """Per folded country name, its most common trimmed spelling (ties to
    the greater text): one row per country, built with two partial
    aggregations."""
    return (
        cases.select(fold_country(F.col("country")).alias("folded"), F.trim(F.col("country")).alias("spelling"))
        .filter(F.col("folded").isNotNull())
        .groupBy("folded", "spelling")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("folded")
        .agg(F.max_by("spelling", F.struct("n", "spelling")).alias("canonical"))
    )


def with_folded_places(cases: DataFrame) -> DataFrame:
    """Case rows with `country` folded and `state_province` trimmed (empty as
    null).  Reports group by these and name the countries in their result
    (`with_spellings`), so the case rows themselves meet no spelling table."""
    state = F.trim(F.col("state_province"))
    return cases.withColumns(
        {"country": fold_country(F.col("country")), "state_province": F.when(F.length(state) > 0, state)}
    )


def with_spellings(report: DataFrame, cases: DataFrame) -> DataFrame:
    """A report over folded countries with `country` replaced by its most
    common spelling among the case rows."""
    spellings = canonical_spellings(cases)
    joined = report.join(spellings, report["country"] == spellings["folded"], "left")
    return joined.select(*[F.col("canonical").alias(c) if c == "country" else report[c] for c in report.columns])


def canonical_country_totals(cases: DataFrame) -> DataFrame:
    """Per source and canonical country: the number of reporting series and
    the summed current confirmed cases and deaths, where each series
    (source, canonical country, trimmed state) contributes its newest row
    with a case count.  Misspelled rows join their proper series instead of
    forming stale series of their own."""
    current = current_totals(with_folded_places(cases))
    totals = current.groupBy("data_source", "country").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("confirmed_cases").alias("confirmed_cases"),
        F.sum("deaths").alias("deaths"),
    )
    return with_spellings(totals, cases)


def folded_observations(cases: DataFrame) -> DataFrame:
    """One row per observation (folded place, date, source): the latest
    inserted, then the greater id, so rows inserted twice count once."""
    placed = with_folded_places(cases).filter(F.col("date").isNotNull())
    return (
        placed.groupBy(*schemas.OBSERVATION_KEYS)
        .agg(F.max_by(F.struct("new_cases", "new_deaths"), F.struct("created_at", "id")).alias("v"))
        .select(*schemas.OBSERVATION_KEYS, "v.*")
    )


def case_growth_rates(cases: DataFrame) -> DataFrame:
    """Per canonical series and reported day: the day's new cases, 7-day
    sums of new cases and deaths (the day and the six before it, by
    calendar, so gaps are not bridged), and the growth factor against the
    seven days before that (null when that sum is 0 or null).

    The window runs over one series after observations are de-duplicated,
    so a partition holds at most one row per calendar day: its size is
    bounded by the span of the data, not by the number of rows stored."""
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    series = Window.partitionBy(*schemas.SERIES_KEYS).orderBy("_day")
    this_week = series.rangeBetween(-6, 0)
    last_week = series.rangeBetween(-13, -7)
    obs = folded_observations(cases).withColumn("_day", day)
    cases_7d = F.sum("new_cases").over(this_week)
    prior_7d = F.sum("new_cases").over(last_week)
    rates = obs.select(
        "data_source",
        "country",
        "state_province",
        "date",
        "new_cases",
        cases_7d.alias("new_cases_7d"),
        F.sum("new_deaths").over(this_week).alias("new_deaths_7d"),
        F.when(prior_7d != 0, F.try_divide(cases_7d.cast("double"), prior_7d.cast("double"))).alias("growth_factor"),
    )
    return with_spellings(rates, cases)


def weekly_new_cases(cases: DataFrame) -> DataFrame:
    """Per canonical series and week (starting Monday): days reported and
    summed new cases and new deaths, after keeping one row per observation
    (the latest inserted, then the greater id) so rows inserted twice count
    once."""
    weeks = (
        folded_observations(cases).withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
        .groupBy("data_source", "country", "state_province", "week_start")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
        )
    )
    return with_spellings(weeks, cases)


def published_reports(cases: DataFrame, latest: int = 100, per_country: int = 50, top: int = 10) -> DataFrame:
    """The dashboard's three case lists in one table: 'latest', the newest
    rows of all; 'country', each country's newest rows; 'top', the countries
    with the most summed confirmed cases (running totals added up, as the
    dashboard does).  `position` counts from 1 within each list, by date
    descending, then country.  Rows without a date count only in 'top'.
    Takes one row per country and day, so that a country's list sorts no more
    rows than there are days."""
    counts = ["confirmed_cases", "deaths", "recovered", "active_cases"]
    newest = [F.col("date").desc(), F.col("country").asc()]
    dated = cases.filter(F.col("date").isNotNull())

    def listed(report: str, rows: DataFrame, position: F.Column) -> DataFrame:
        return rows.select(
            F.lit(report).alias("report"),
            position.alias("position"),
            *[F.col(c) for c in ("date", "country", "state_province", *counts, "data_source")],
        )

    best = _most_cases(cases, top).select(
        F.lit(None).cast("date").alias("date"),
        "country",
        F.lit(None).cast("string").alias("state_province"),
        F.col("total_cases").alias("confirmed_cases"),
        F.col("total_deaths").alias("deaths"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("recovered", "active_cases")],
        F.lit(None).cast("string").alias("data_source"),
        F.col("position"),
    )
    by_country = listed(
        "country", dated, F.row_number().over(Window.partitionBy("country").orderBy(F.col("date").desc()))
    ).filter(F.col("position") <= per_country)
    return (
        listed("latest", dated.orderBy(*newest).limit(latest), F.row_number().over(Window.orderBy(*newest)))
        .unionByName(by_country)
        .unionByName(listed("top", best, F.col("position")))
    )
