"""Comparisons with the population, adjusted p-values, patient links, reporting
activity, reproduction rates and forecasts against plain Python and SQL."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from conftest import assert_same_rows, duck_rows, tables_dir
from epispark import schemas
from epispark.functions.stats import tail_probability
from epispark.operators import activity, discoveries, dynamics, linkage, population
from epispark.plans import epidemics
from epispark.plans import population as plans
from epispark.sources.tables import read_case_records, read_mortality_analysis, read_patient_records

METRIC_SPEC = [(raw, out, t.simpleString()) for raw, out, t in schemas.METRIC_SPEC]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deaths_by_incidence(spark, scale):
    assert_same_rows(plans.deaths_by_incidence(spark, tables_dir(scale)), tables_dir(scale), plans.DEATHS_BY_INCIDENCE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_standardised_mortality(spark, scale):
    found = plans.age_standardised_mortality(spark, tables_dir(scale))
    rows = found.collect()
    assert all(r.lower <= r.mortality_ratio <= r.upper for r in rows if r.deaths > 5)
    assert_same_rows(found.drop("lower", "upper"), tables_dir(scale), plans.AGE_STANDARDISED_MORTALITY_SQL)


def test_interval_covers_the_true_ratio():
    """Simulated cohorts that die twice as often as the population: about 95% of
    the intervals hold the 2, and they agree with drawing single patients."""
    rng = np.random.default_rng(2)
    rates, sizes = np.array([0.02, 0.05, 0.1]), np.array([300, 300, 300])

    def cells(deaths):
        return pd.DataFrame({"n": [*deaths, *(sizes - deaths)], "died": [True] * 3 + [False] * 3, "rate": [*rates, *rates]})

    held = 0
    for seed in range(300):
        *_, lower, upper = population.standardised_ratio(cells(rng.binomial(sizes, 2 * rates)), 1000, seed)
        held += lower <= 2 <= upper
    assert 0.91 <= held / 300 <= 0.98
    deaths = np.array([12, 30, 60])
    *_, lower, upper = population.standardised_ratio(cells(deaths), 4000, 1)
    rate = np.repeat(rates, sizes)
    died = np.concatenate([np.arange(n) < d for n, d in zip(sizes, deaths)])
    draws = rng.integers(0, 900, (4000, 900))
    expected = np.percentile(died[draws].sum(axis=1) / rate[draws].sum(axis=1), [2.5, 97.5])
    assert np.abs(expected - [lower, upper]).max() < 0.1 * (upper - lower)


def test_tail_probability(spark):
    z = [0.0, 1e-9, 0.3, 1.96, 2.999, 3.0, 3.1, 8.0, 21.0]
    got = [r.p for r in spark.createDataFrame([(x,) for x in z], "z double").select(tail_probability(F.col("z")).alias("p")).collect()]
    assert all(math.isclose(p, math.erfc(x / math.sqrt(2)), rel_tol=1e-9) for p, x in zip(got, z))


def benjamini_hochberg(values):
    known = sorted(v for v in values if v is not None)
    adjusted, least = {}, math.inf
    for i in range(len(known), 0, -1):
        if i == len(known) or known[i] != known[i - 1]:
            least = min(least, len(known) * known[i - 1] / i)
        adjusted[known[i - 1]] = least
    return [None if v is None else adjusted[v] for v in values]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_false_discoveries(spark, scale):
    rows = plans.control_false_discoveries(spark, tables_dir(scale)).collect()
    stored = {r["id"]: r for r in pq.read_table(f"{tables_dir(scale)}/mortality_analysis.parquet").to_pylist()}
    assert len(rows) == len(stored)
    for r in rows:
        a, n1, c, n0 = (stored[r.id][name] for name in discoveries.COUNTS)
        p = None
        if None not in (a, n1, c, n0) and a and c and n1 and n0 and 1 / a - 1 / n1 + 1 / c - 1 / n0 > 0:
            p = math.erfc(abs(math.log(a / n1 / (c / n0))) / math.sqrt(1 / a - 1 / n1 + 1 / c - 1 / n0) / math.sqrt(2))
            p = 0.0 if p < 1e-100 else p
        assert (p is None) == (r.p_value is None)
        assert p is None or math.isclose(p, r.p_value, rel_tol=1e-6)
    expected = benjamini_hochberg([r.p_value for r in rows])
    for r, q in zip(rows, expected):
        assert q is None and r.adjusted_p_value is None and r.discovery is None or (
            math.isclose(r.adjusted_p_value, q, rel_tol=1e-12) and r.discovery == (q <= 0.05) and q >= r.p_value
        )


def test_adjustment_with_ties_and_many_zeros(spark):
    values = [0.0] * 40 + [None] * 5 + [0.01, 0.01, 0.02, 0.5, 0.5, 1.0, 1.0] + [i / 1000 for i in range(300)]
    tests = spark.createDataFrame(list(enumerate(values)), "id long, p_value double")
    got = {r.p_value: r.adjusted_p_value for r in discoveries.adjusted_p_values(tests).collect()}
    for value, q in zip(values, benjamini_hochberg(values)):
        assert value is None or math.isclose(got[value], q, rel_tol=1e-12)
    assert discoveries.control_false_discoveries(read_mortality_analysis(spark, tables_dir("odd")).limit(0)).count() == 0


def shares(rows):
    """Precision and recall of pairs that share a person."""
    def pairs(key):
        return sum(n * (n - 1) // 2 for n in collections.Counter(map(key, rows)).values())

    both = pairs(lambda r: (r.person, r.patient_id))
    return both / pairs(lambda r: r.person), both / pairs(lambda r: r.patient_id)


def test_patient_links(spark):
    patients = read_patient_records(spark, tables_dir("sf0.01"))
    rows = plans.link_patient_rows(spark, tables_dir("sf0.01")).collect()
    assert len(rows) == patients.distinct().count()
    precision, recall = shares(rows)
    assert precision > 0.95 and recall > 0.95
    # Patients entered under two ids: other ids and spellings change nothing but the ids.
    renamed = patients.withColumns({
        "patient_id": F.concat(F.lit("x"), F.xxhash64("patient_id", "updated_at").cast("string")),
        "region": F.concat(F.lit(" "), F.upper("region")),
    })
    again = linkage.link_patient_rows(renamed)
    groups = collections.Counter(r.person for r in rows)
    assert collections.Counter(r.person for r in again.collect()) == groups
    twice = {r.person for r in linkage.entered_twice(again).collect()}
    assert len(twice) > 500 and twice <= {person for person, n in groups.items() if n > 1}
    assert linkage.link_patient_rows(patients.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reporting_activity(spark, scale, scratch_dir):
    got = {(r.data_source, r.date): r[2:] for r in epidemics.reporting_activity(spark, tables_dir(scale), f"{scratch_dir}/d").collect()}
    _, rows = duck_rows(tables_dir(scale), epidemics.REPORTING_ACTIVITY_SQL)
    assert len(rows) == len(got)
    for source, date, *exact in rows:
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(got[source, date], exact)), (source, date)
    _, rows = duck_rows(tables_dir(scale), f"""
        WITH {epidemics.FOLDED_CASES_CTE} SELECT data_source, count(DISTINCT (country, coalesce(state_province, ''))) FROM folded
        WHERE date BETWEEN '2021-03-01' AND '2021-05-13' GROUP BY ALL""")
    found = activity.places_between(spark.read.parquet(f"{scratch_dir}/d"), "2021-03-01", "2021-05-13")
    assert {r.data_source: r.places for r in found.collect()} == pytest.approx(dict(rows), rel=0.05, abs=1)


def test_digests_of_many_places(spark):
    cases = spark.range(60_000).select(
        F.lit("WHO").alias("data_source"), F.date_add(F.lit(dt.date(2021, 1, 1)), F.pmod("id", F.lit(400)).cast("int")).alias("date"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("country"), F.lit(None).cast("string").alias("state_province"),
    )
    rows = activity.reporting_activity(activity.place_digests(cases.union(cases))).collect()
    for r in rows:
        day = (r.date - dt.date(2021, 1, 1)).days + 1
        assert all(abs(n - 150 * min(day, w)) <= 0.05 * 150 * min(day, w) for n, w in zip(r[2:], activity.WINDOWS))


def test_reproduction_rates(spark):
    files = brute.read_rows(f"{tables_dir('sf0.01')}/snapshot_files.parquet")
    points = [p for p in brute.newest_versions(brute.flatten_snapshots(files, METRIC_SPEC)) if p["date"]]
    cases = {(p["country"], p["date"]): max(p["new_cases"] or 0, 0) for p in points}
    first = {c: min(d for cc, d in cases if cc == c) for c, _ in cases}
    weights = [k**3 * math.exp(-k) for k in range(1, 15)]

    def rate(country, date):
        seen = expected = 0
        for i in range(7):
            day = date - dt.timedelta(days=i)
            seen += cases.get((country, day), 0)
            expected += sum(w * cases.get((country, day - dt.timedelta(days=k)), 0) for k, w in enumerate(weights, 1)) / sum(weights)
        return seen / expected if expected and (date - first[country]).days >= 20 else None

    got = epidemics.reproduction_rates(spark, tables_dir("sf0.01")).collect()
    assert len(got) == len(points)
    stated = {(p["country"], p["date"]): p["reproduction_rate"] for p in points}
    for r in got:
        expected = rate(r.country, r.date)
        assert r.estimated_rate == (expected if expected is None else pytest.approx(expected)), r
        assert r.reported_rate == stated[r.country, r.date]


def test_known_reproduction_rates(spark):
    """Steady cases have rate 1; a series grown by a rate gives it back."""
    days, true = 120, 1.3
    grown = [100.0] * 14
    for _ in range(days - 14):
        grown.append(true * sum(w * grown[-k] for k, w in enumerate(dynamics.GENERATION, 1)))
    rows = [(c, dt.date(2021, 1, 1) + dt.timedelta(days=i), v, None) for c, s in (("AAA", [7.0] * days), ("BBB", grown)) for i, v in enumerate(s)]
    metrics = spark.createDataFrame(rows, "country string, date date, new_cases double, reproduction_rate double")
    got = {(r.country, (r.date - dt.date(2021, 1, 1)).days): r.estimated_rate for r in dynamics.reproduction_rates(metrics).collect()}
    assert all(got["AAA", d] is None for d in range(20)) and all(got["AAA", d] == pytest.approx(1) for d in range(20, days))
    assert all(got["BBB", d] == pytest.approx(true) for d in range(40, days))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast(spark, scale):
    """Less than half the error of repeating the last week, on several dates."""
    files = brute.read_rows(f"{tables_dir(scale)}/snapshot_files.parquet")
    points = brute.newest_versions(brute.flatten_snapshots(files, METRIC_SPEC))
    cases = {(p["country"], p["date"]): p["new_cases"] for p in points if p["date"] and p["new_cases"] is not None}
    latest = max(f["snapshot_date"] for f in files)
    for weeks in (4, 12):
        cutoff = latest - dt.timedelta(weeks=weeks)
        rows = epidemics.forecast_new_cases(spark, tables_dir(scale), None if weeks == 4 else str(cutoff)).collect()
        assert {(r.country, r.date) for r in rows} == {
            (c, cutoff + dt.timedelta(days=i)) for c in {c for c, d in cases if d <= cutoff} for i in range(1, 29)
        }
        judged = [(r, cases[r.country, r.date]) for r in rows if (r.country, r.date) in cases]
        error = sum(abs(r.forecast_cases - n) for r, n in judged)
        repeated = sum(abs(cases.get((r.country, cutoff - dt.timedelta(days=-(r.date - cutoff).days % 7)), 0) - n) for r, n in judged)
        assert all(math.isfinite(r.forecast_cases) and r.forecast_cases >= 0 for r in rows) and error <= repeated / 2


def test_forecast_ignores_later_days(spark):
    day = dt.date(2021, 3, 1)
    rows = [("AAA", day + dt.timedelta(days=i), 100 + i) for i in range(60)] + [("BBB", day, None), ("CCC", day, 5)]
    schema = "country string, date date, new_cases long"
    whole = dynamics.forecast_new_cases(spark.createDataFrame(rows, schema), "2021-04-10").collect()
    early = [r for r in rows if r[1] <= dt.date(2021, 4, 10)]
    assert sorted(whole) == sorted(dynamics.forecast_new_cases(spark.createDataFrame(early, schema), "2021-04-10").collect())
    assert {r.country for r in whole} == {"AAA", "CCC"}
