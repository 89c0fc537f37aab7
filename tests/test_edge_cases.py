"""Edge cases on small hand-built rows: empty input, large counts, inverted
ranges, null groups, duplicate and null keys, zero deaths, dirty snapshot
values.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from epispark import schemas
from epispark.operators import analyses, cases, dashboard, patients, snapshots
from epispark.sources.tables import conform

D = dt.date
T0 = dt.datetime(2022, 1, 1)


def _cases(spark, rows):
    """Case rows given as dicts; unspecified columns are null."""
    full = [tuple(r.get(c) for c in schemas.CASE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.CASE_RECORDS_SCHEMA)


def _patients(spark, rows):
    full = [tuple(r.get(c) for c in schemas.PATIENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.PATIENT_RECORDS_SCHEMA)


def test_empty_case_store_gives_zero_rows_of_totals(spark):
    empty = _cases(spark, [])
    assert tuple(cases.global_summary(empty).first()) == (0, 0, 0, 0, 0)
    assert tuple(dashboard.case_kpis(empty).first()) == (0, 0, 0, 0)
    assert dashboard.general_mortality_rate(empty).first()[0] == 0.0
    assert cases.case_totals_by_country(empty).count() == 0
    assert tuple(cases.series_extent(empty).first()) == (None, None, 0, 0, 0)


def test_counts_above_32_bits_are_kept(spark):
    big = 3_000_000_000
    df = _cases(spark, [{"id": 1, "date": D(2021, 1, 1), "country": "A", "confirmed_cases": big, "deaths": 1}])
    assert cases.global_summary(df).first()["total_cases"] == big
    assert cases.top_countries(df).first()["total_cases"] == big


def test_inverted_range_is_empty_and_ends_are_included(spark):
    df = _cases(spark, [{"id": i, "date": D(2021, 1, i), "country": "A"} for i in (1, 2, 3)])
    assert cases.cases_between(df, "2021-01-03", "2021-01-01").count() == 0
    assert sorted(r["id"] for r in cases.cases_between(df, "2021-01-01", "2021-01-03").collect()) == [1, 2, 3]


def test_general_mortality_rate_null_when_no_cases(spark):
    df = _cases(spark, [{"id": 1, "date": D(2021, 1, 1), "country": "A", "confirmed_cases": 0, "deaths": 0}])
    assert dashboard.general_mortality_rate(df).first()[0] is None


def test_revised_running_total_keeps_peak_and_newest(spark):
    rows = [
        {"id": 1, "date": D(2021, 1, 1), "country": "A", "data_source": "WHO", "confirmed_cases": 100, "updated_at": T0},
        {"id": 2, "date": D(2021, 1, 2), "country": "A", "data_source": "WHO", "confirmed_cases": 90, "updated_at": T0},
    ]
    df = _cases(spark, rows)
    assert cases.series_extent(df).first()["peak_cases"] == 100
    assert [r["id"] for r in cases.current_totals(df).collect()] == [2]


def test_ties_at_a_limit_are_cut_the_same_under_any_partitioning(spark):
    rows = [{"id": i, "date": D(2021, 1, 1), "country": "A"} for i in range(50)]
    df = _cases(spark, rows)
    first = [r["id"] for r in cases.latest_cases(df.repartition(7), 10).collect()]
    second = [r["id"] for r in cases.latest_cases(df.repartition(3), 10).collect()]
    assert first == second == list(range(10))


def test_deceased_without_infection_counts_only_in_raw_row_reports(spark):
    rows = [
        {"patient_id": "P1", "cancer_type": "X", "covid19_positive": False, "covid19_outcome": "deceased",
         "created_at": T0, "updated_at": T0},
        {"patient_id": "P2", "cancer_type": "X", "covid19_positive": True, "covid19_outcome": "Deceased",
         "created_at": T0, "updated_at": T0},
    ]
    df = _patients(spark, rows)
    impact = patients.impact_by_cancer_type(df).first()
    assert (impact["total_patients"], impact["covid_positive"], impact["deceased"]) == (2, 1, 1)
    assert tuple(dashboard.cohort_kpis(df).first()) == (2, 1, 0, 0.0)
    assert patients.vaccination_impact(df).first()["deceased"] == 0


def test_null_only_ratios_are_kept_but_null_risk_factors_vanish(spark):
    rows = [(1, D(2021, 1, 1), "Melanoma", None, None), (2, D(2021, 1, 1), "Lung", 2.0, 1.5)]
    df = spark.createDataFrame(rows, "id bigint, analysis_date date, cancer_type string, mortality_ratio double, risk_factor double")
    ratios = {r["cancer_type"]: r["avg_mortality_ratio"] for r in analyses.mortality_ratio_stats(df).collect()}
    assert ratios == {"Melanoma": None, "Lung": 2.0}
    assert [r["cancer_type"] for r in analyses.risk_factor_stats(df).collect()] == ["Lung"]


def test_patient_id_checks(spark):
    rows = [
        {"patient_id": "P1", "age": 40, "created_at": T0, "updated_at": T0},
        {"patient_id": "P1", "age": 41, "created_at": T0, "updated_at": T0},
        {"patient_id": None, "age": 130, "created_at": T0, "updated_at": T0},
        {"patient_id": None, "age": -1, "created_at": T0, "updated_at": T0},
    ]
    got = [r["violations"] for r in patients.check_patient_constraints(_patients(spark, rows)).collect()]
    assert sorted(map(tuple, got)) == sorted(
        [("duplicate_patient_id",), ("duplicate_patient_id",), ("bad_age", "null_patient_id"),
         ("bad_age", "null_patient_id")]
    )


def test_zero_deaths_in_cohort_or_population(spark):
    rows = [(1, 0, 100, 15000, 1000000), (2, 3, 100, 0, 1000000), (3, 200, 5000, 15000, 1000000)]
    df = spark.createDataFrame(
        rows,
        "id bigint, cancer_patient_deaths bigint, cancer_patient_cases bigint, "
        "general_population_deaths bigint, general_population_cases bigint",
    )
    got = {r["id"]: r for r in analyses.mortality_significance(df).collect()}
    assert got[1]["mortality_ratio"] == 0.0 and got[1]["confidence_interval_lower"] is None
    assert got[2]["mortality_ratio"] is None and got[2]["p_value"] is None
    # 200 deaths in 5000 against 15000 in 1000000: ratio 4/1.5, Katz interval.
    assert got[3]["mortality_ratio"] == pytest.approx(4.0 / 1.5)
    assert got[3]["confidence_interval_lower"] == pytest.approx(2.3259, abs=1e-4)
    assert got[3]["confidence_interval_upper"] == pytest.approx(3.0573, abs=1e-4)
    assert got[3]["statistical_significance"] is True


def test_non_significant_ratio(spark):
    df = spark.createDataFrame(
        [(1, 3, 100, 15000, 1000000)],
        "id bigint, cancer_patient_deaths bigint, cancer_patient_cases bigint, "
        "general_population_deaths bigint, general_population_cases bigint",
    )
    r = analyses.mortality_significance(df).first()
    assert r["mortality_ratio"] == pytest.approx(2.0)
    assert r["confidence_interval_lower"] == pytest.approx(0.6561, abs=1e-4)
    assert r["confidence_interval_upper"] == pytest.approx(6.0967, abs=1e-4)
    assert r["p_value"] == pytest.approx(0.2229, abs=1e-4)
    assert r["statistical_significance"] is False


def test_snapshot_dirt(spark):
    body = json.dumps(
        {
            "USA": {"data": [
                {"date": "2021-01-01", "total_cases": 5.0, "new_cases": 9.9, "total_deaths": "x"},
                {"date": "2021-02-32", "total_cases": 7.0},
                {"date": "2021-01-02", "total_cases": 6.0, "tests_units": "tests performed"},
            ]},
            "usa": {"data": [{"date": "2021-01-01", "total_cases": 1.0}]},
            "OWID_WRL": {"data": [{"date": "2021-01-01", "total_cases": 1.0}]},
            "GBR": None,
            "FRA": {"data": []},
        }
    )
    later = json.dumps({"USA": {"data": [{"date": "2021-01-02", "total_cases": 8.0}]}})
    files = spark.createDataFrame(
        [("a.json", "our_world_in_data", D(2021, 1, 3), body), ("b.json", "our_world_in_data", D(2021, 1, 10), later)],
        schemas.SNAPSHOT_FILES_SCHEMA,
    )
    rows = {(r["date"], r["confirmed_cases"]): r for r in snapshots.daily_metrics(files).collect()}
    assert set(rows) == {(D(2021, 1, 1), 5), (None, 7), (D(2021, 1, 2), 8)}
    first = rows[(D(2021, 1, 1), 5)]
    assert (first["new_cases"], first["deaths"], first["country"]) == (9, None, "USA")
    keys = {(r["snapshot_date"], r["country"]) for r in snapshots.discover_countries(files).collect()}
    assert keys == {(D(2021, 1, 3), "USA"), (D(2021, 1, 3), "GBR"), (D(2021, 1, 3), "FRA"), (D(2021, 1, 10), "USA")}
    assert snapshots.daily_metrics(files, dedupe=False).count() == 4


def test_conform_adds_missing_columns_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, "A")], "id bigint, country string")
    once = conform(df, schemas.CASE_RECORDS_SCHEMA)
    assert once.columns == schemas.CASE_COLUMNS
    assert conform(once, schemas.CASE_RECORDS_SCHEMA).collect() == once.collect()


def test_prepare_patients_is_idempotent(spark):
    rows = [
        {"patient_id": "P1", "covid19_severity": " Moderate", "vaccination_status": "Fully Vaccinated",
         "covid19_outcome": "RECOVERED", "created_at": T0, "updated_at": T0},
        {"patient_id": "P1", "covid19_severity": "unknown", "vaccination_status": "partially vaccinated",
         "covid19_outcome": "deceased ", "created_at": T0, "updated_at": T0 + dt.timedelta(days=1)},
    ]
    once = patients.prepare_patients(_patients(spark, rows))
    r = once.first()
    assert (r["covid19_severity"], r["vaccination_status"], r["covid19_outcome"]) == (None, "partially", "deceased")
    assert once.collect() == patients.prepare_patients(once).collect()


def test_configure_for_scale_sets_runtime_options(spark):
    from epispark.session import SCALE_SETTINGS, configure_for_scale

    before = {k: spark.conf.get(k, None) for k in SCALE_SETTINGS}
    try:
        configure_for_scale(spark)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
