"""Plan shapes that matter at scale, and results under a hot key.

Plans: top-k reports avoid a global sort, filters and column pruning reach
the Parquet scan, the snapshot ETL scans the raw files once, and no query
evaluates Python row by row.  Skew: one observation key or patient id
holding a large share of the rows gives the same answers as a plain-Python
count.
"""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from epispark.operators import cases as case_ops
from epispark.operators import patients as patient_ops
from epispark.operators.upsert import upsert_case_records
from epispark.plans import analyses, cases, feeds, patients, snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("report", [cases.latest_cases, cases.latest_for_country, cases.top_countries,
                                    patients.positive_patients_tail])
def test_top_k_without_global_sort(spark, report):
    plan = _plan(report(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = cases.daily_new_cases(spark, tables_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(country), IsNotNull(date), EqualTo(country,United States)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("confirmed_cases", "deaths", "recovered", "population", "created_at", "updated_at"):
        assert unused not in scan
    summary = _plan(cases.global_summary(spark, tables_dir("sf0.001")))
    assert ("ReadSchema: struct<country:string,confirmed_cases:bigint,deaths:bigint,recovered:bigint,"
            "active_cases:bigint>") in summary


def test_snapshot_etl_scans_raw_files_once(spark):
    from epispark.operators.snapshots import daily_metrics
    from epispark.sources.tables import read_snapshot_files

    plan = _plan(daily_metrics(read_snapshot_files(spark, tables_dir("sf0.001"))))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "report",
    [cases.current_totals, cases.check_case_constraints, cases.weekly_new_cases, patients.outcome_correlations,
     analyses.mortality_significance, analyses.compare_mortality, snapshots.snapshot_country_summary,
     feeds.load_case_feeds],
)
def test_no_python_evaluation(spark, report):
    plan = _plan(report(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_row_per_series_is_partially_aggregated(spark):
    plan = _plan(cases.current_totals(spark, tables_dir("sf0.001")))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_filters_on_messages_do_not_parse_them_again(spark):
    from epispark.sources.tables import read_feed_messages
    from epispark.streaming.messages import parse_messages

    rows = parse_messages(read_feed_messages(spark, tables_dir("sf0.001")))
    plan = _optimized(rows.filter("type = 'case_update' AND country IS NOT NULL AND date IS NOT NULL"))
    parsing = [line for line in plan.splitlines() if "parseJson" in line or "from_json" in line]
    assert len(parsing) == 1 and "Generate explode" in parsing[0]


def _hot_store(spark, copies: int):
    """A made-up case store: one observation inserted `copies` times (ids
    1..copies) plus a few ordinary rows."""
    t = dt.datetime(2021, 1, 2)
    hot = [(i, dt.date(2021, 1, 1), "Hotland", None, 100, 1, None, None, 10, 0, None, "WHO", t, t)
           for i in range(1, copies + 1)]
    cold = [(copies + i, dt.date(2021, 1, 1 + i), "Coldland", "North", i, 0, None, None, 1, 0, None, "WHO", t, t)
            for i in range(1, 6)]
    schema = ("id bigint, date date, country string, state_province string, confirmed_cases bigint, "
              "deaths bigint, recovered bigint, active_cases bigint, new_cases bigint, new_deaths bigint, "
              "population bigint, data_source string, created_at timestamp_ntz, updated_at timestamp_ntz")
    return spark.createDataFrame(hot + cold, schema).repartition(8)


def test_constraints_with_a_hot_key(spark):
    store = _hot_store(spark, 3000)
    got = {r["id"]: r["violations"] for r in case_ops.check_case_constraints(store).collect()}
    assert len(got) == 3005
    assert all(got[i] == ["duplicate_observation"] for i in range(1, 3001))
    assert all(got[i] == [] for i in range(3001, 3006))


def test_merge_with_a_hot_key(spark):
    store = _hot_store(spark, 3000)
    incoming = spark.createDataFrame(
        [
            (dt.date(2021, 1, 1), "Hotland", None, 120, 2, None, None, 12, 1, None, "WHO", "who", dt.date(2021, 1, 3), 2),
            (dt.date(2021, 1, 9), "Newland", None, 5, 0, None, None, 5, 0, None, "WHO", "who", dt.date(2021, 1, 9), 2),
        ],
        "date date, country string, state_province string, confirmed_cases bigint, deaths bigint, "
        "recovered bigint, active_cases bigint, new_cases bigint, new_deaths bigint, population bigint, "
        "data_source string, feed string, file_date date, line_no bigint",
    )
    now = dt.datetime(2023, 3, 10)
    merged = upsert_case_records(store, incoming, now).collect()
    assert len(merged) == 3006
    hot = [r for r in merged if r["country"] == "Hotland"]
    assert len(hot) == 3000 and all(r["confirmed_cases"] == 120 and r["updated_at"] == now for r in hot)
    assert len({r["id"] for r in merged}) == 3006


def test_latest_version_with_a_hot_patient(spark):
    t0 = dt.datetime(2022, 1, 1)
    rows = [("CP1", 50 + (i % 7), t0 + dt.timedelta(minutes=i)) for i in range(4000)] + [("CP2", 40, t0)]
    raw = spark.createDataFrame(rows, "patient_id string, age int, updated_at timestamp_ntz")
    from epispark.sources.tables import conform
    from epispark import schemas

    conformed = patient_ops.prepare_patients(
        conform(raw.withColumn("created_at", F.col("updated_at")), schemas.PATIENT_RECORDS_SCHEMA).repartition(8)
    )
    got = {r["patient_id"]: r for r in conformed.collect()}
    assert got["CP1"]["updated_at"] == t0 + dt.timedelta(minutes=3999) and got["CP1"]["age"] == 50 + 3999 % 7
    assert collections.Counter(r["patient_id"] for r in conformed.collect()) == {"CP1": 1, "CP2": 1}


def test_split_by_violations(spark):
    store = _hot_store(spark, 3)
    clean, bad = case_ops.split_by_violations(case_ops.check_case_constraints(store))
    assert sorted(r["id"] for r in clean.collect()) == [4, 5, 6, 7, 8]
    assert sorted(r["id"] for r in bad.collect()) == [1, 2, 3]


def _merge_plan(spark, tables):
    from epispark.operators.feeds import feed_rows_with_version
    from epispark.sources.tables import read_case_records, read_feed_lines

    return upsert_case_records(
        read_case_records(spark, tables), feed_rows_with_version(read_feed_lines(spark, tables)), dt.datetime(2023, 3, 10)
    )


@pytest.mark.parametrize(
    "report", [cases.check_case_constraints, patients.check_patient_constraints, patients.outcomes_by_age_group, _merge_plan]
)
def test_no_unbounded_windows(spark, report):
    plan = _plan(report(spark, tables_dir("sf0.001")))
    assert "Window" not in plan
    assert "partial_" in plan
