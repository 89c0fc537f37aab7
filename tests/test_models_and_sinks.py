"""Cohort models (held-out accuracy, nearest-centre assignment, brute-force
counts), landing and ingest laws, and sink round trips."""

from __future__ import annotations

import collections
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from epispark.operators.patients import outcomes_by_age_group, prepare_patients
from epispark.plans import cases as case_plans
from epispark.plans import snapshots
from epispark.sources import feeds as feed_sources
from epispark.sources import sinks
from epispark.sources import snapshots as snap_sources
from epispark.sources import tables


def _row_key(r):
    return tuple((v is None, str(v)) for v in r)


def _auc(scores_labels: list[tuple[float, int]]) -> float:
    pos = [s for s, y in scores_labels if y == 1]
    neg = [s for s, y in scores_labels if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_outcomes_by_chosen_age_bands(spark):
    ages = [(39, True, "deceased"), (40, True, "recovered"), (120, False, None), (121, True, "deceased"), (None, None, None)]
    patients = spark.createDataFrame(ages, "age int, covid19_positive boolean, covid19_outcome string")
    rows = outcomes_by_age_group(patients, [("under 40", 0, 39), ("40 and over", 40, 120)]).collect()
    assert {tuple(r) for r in rows} == {("under 40", 1, 1, 1, 100.0), ("40 and over", 2, 1, 0, 0.0), (None, 2, 1, 1, 100.0)}


def test_land_snapshots_replaces_only_landed_days(spark, scratch_dir):
    files = tables.read_snapshot_files(spark, tables_dir("sf0.001"))
    store = os.path.join(scratch_dir, "store")
    snap_sources.land_snapshots(files, store)
    first = sorted(map(tuple, snap_sources.read_landed(spark, store).collect()))
    snap_sources.land_snapshots(files, store)
    assert sorted(map(tuple, snap_sources.read_landed(spark, store).collect())) == first
    one_day = files.select(F.max("snapshot_date")).first()[0]
    single = files.filter(F.col("snapshot_date") == one_day).limit(1)
    snap_sources.land_snapshots(single, store)
    after = snap_sources.read_landed(spark, store)
    assert after.filter(F.col("snapshot_date") == one_day).count() == 1
    assert after.filter(F.col("snapshot_date") != one_day).count() == files.filter(
        F.col("snapshot_date") != one_day
    ).count()
    landed = sorted(map(tuple, snapshots.land_snapshots(spark, tables_dir("sf0.001")).collect()))
    expected = sorted(map(tuple, files.select("file_name", "source", "snapshot_date", "body").collect()))
    assert landed == expected


def test_ingest_continues_past_a_failing_feed(spark, scratch_dir):
    def lines():
        return tables.read_feed_lines(spark, tables_dir("sf0.001"))

    good = feed_sources.line_feeds(lines)

    def broken():
        raise OSError("feed unreachable")

    report = feed_sources.ingest_sources(spark, good + [feed_sources.Feed("broken", broken)], scratch_dir)
    rows = {r["source"]: r for r in report.collect()}
    assert rows["broken"]["ok"] is False and "unreachable" in rows["broken"]["error"]
    for f in good:
        expected = lines().filter(F.col("file_name").startswith(
            {"WHO": "who/", "CDC": "cdc/", "Johns Hopkins": "jhu/"}[f.name]
        )).select("file_name").distinct().count()
        assert rows[f.name]["ok"] is True and rows[f.name]["rows"] == expected
    with pytest.raises(RuntimeError):
        feed_sources.ingest_sources(spark, [feed_sources.Feed("broken", broken)], os.path.join(scratch_dir, "b"))


def test_replace_table_keeps_old_version_on_empty_input(spark, scratch_dir):
    df = spark.range(5).withColumnRenamed("id", "x")
    assert sinks.replace_table(spark, df, "t_replace_check", scratch_dir) == 5
    assert sinks.replace_table(spark, df.limit(0), "t_replace_check", scratch_dir) == 0
    assert spark.table("t_replace_check").count() == 5
    assert sinks.replace_table(spark, df.filter("x < 2"), "t_replace_check", scratch_dir) == 2
    assert spark.table("t_replace_check").count() == 2


def test_export_json_round_trip(spark, scratch_dir):
    tdir = tables_dir("odd")
    path = os.path.join(scratch_dir, "json")
    out = case_plans.export_cases_json(spark, tdir, out_dir=path)
    docs = [json.loads(r["json"]) for r in out.collect()]
    src = {r["id"]: r for r in tables.read_case_records(spark, tdir).collect()}
    assert len(docs) == len(src)
    for d in docs:
        r = src[d["id"]]
        assert set(d) == {
            "id", "date", "country", "stateProvince", "confirmedCases", "deaths", "recovered", "activeCases",
            "newCases", "newDeaths", "population", "dataSource", "createdAt", "updatedAt",
        }
        assert d["confirmedCases"] == r["confirmed_cases"] and d["stateProvince"] == r["state_province"]
        assert d["date"] == (r["date"].isoformat() if r["date"] else None)
        assert d["createdAt"] == (r["created_at"].strftime("%Y-%m-%d %H:%M:%S") if r["created_at"] else None)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert files


def test_compare_mortality_job_appends_what_it_computes(spark, scratch_dir):
    from epispark.plans import analyses

    tdir = tables_dir("sf0.001")
    store = os.path.join(scratch_dir, "analyses")
    job = analyses.compare_mortality_job(spark, tdir, store_path=store)
    lazy = analyses.compare_mortality(spark, tdir)
    assert sorted(map(tuple, job.collect()), key=_row_key) == sorted(map(tuple, lazy.collect()), key=_row_key)
    from epispark.schemas import MORTALITY_ANALYSIS_SCHEMA

    stored = sinks.read_store(spark, store, MORTALITY_ANALYSIS_SCHEMA)
    assert stored.count() == lazy.count()
    assert stored.select("id").distinct().count() == stored.count()


def test_stamp_records_rules(spark):
    import datetime as dt

    from epispark.operators.stamping import stamp_records

    t0, t1 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    existing = spark.createDataFrame(
        [(1, "A", None, 5, t0, t0), (2, "B", "x", 7, t0, t0), (3, None, None, 1, t0, t0)],
        "id bigint, country string, state string, cases bigint, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    incoming = spark.createDataFrame(
        [("A", None, 5), ("B", "x", 8), ("C", None, 2), (None, None, 1)],
        "country string, state string, cases bigint",
    )
    got = {(r["country"], r["state"]): r for r in stamp_records(incoming, ["country", "state"], t1, existing).collect()}
    assert len(got) == 4
    assert (got[("A", None)]["id"], got[("A", None)]["updated_at"]) == (1, t0)
    assert (got[("B", "x")]["id"], got[("B", "x")]["cases"], got[("B", "x")]["updated_at"]) == (2, 8, t1)
    assert got[("B", "x")]["created_at"] == t0
    assert got[(None, None)]["id"] == 3 and got[(None, None)]["updated_at"] == t0
    assert got[("C", None)]["id"] > 3 and got[("C", None)]["created_at"] == t1
    fresh = stamp_records(incoming, ["country", "state"], t1).collect()
    assert len({r["id"] for r in fresh}) == 4


def test_optional_filter(spark):
    from epispark.operators.dashboard import optional_filter

    df = spark.createDataFrame([("A",), ("B",), (None,)], "country string")
    assert optional_filter(df, "country", "All").count() == 3
    assert [r[0] for r in optional_filter(df, "country", "B").collect()] == ["B"]
