"""Ids of merged rows, the streamed case store, what a report reads, case
lists of the metrics table and revisions between snapshot downloads."""

from __future__ import annotations

import datetime as dt
import json
import os

from conftest import tables_dir
from epispark import schemas
from epispark.operators import cases, snapshots
from epispark.operators.feeds import feed_rows_with_version
from epispark.operators.upsert import upsert_case_records
from epispark.plans import analyses, patients
from epispark.sources.tables import read_case_records, read_feed_lines, table_path
from epispark.streaming import feeds
from epispark.streaming.common import single_file_glob


def test_merged_rows_do_not_depend_on_partitions(spark):
    tables = tables_dir("sf0.001")
    store, lines = read_case_records(spark, tables), feed_rows_with_version(read_feed_lines(spark, tables))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append({tuple(r) for r in upsert_case_records(store, lines, dt.datetime(2023, 3, 10)).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    assert len({r[0] for r in found[0]}) == len(found[0]) > store.count()


def test_feed_stream_fills_a_case_store(spark, scratch_dir):
    root = os.path.join(scratch_dir, "feeds")
    loaded = feeds.stream_case_feeds(spark, single_file_glob(table_path(tables_dir("sf0.001"), "feed_lines")), root)
    store = feeds.case_store(spark, root)
    assert store.columns == schemas.CASE_COLUMNS
    assert store.select("id").distinct().count() == store.count() == loaded.count() > 0
    assert store.filter("created_at IS NULL OR updated_at IS NULL").count() == 0


def test_cohort_reports_read_only_their_columns(spark):
    tables = tables_dir("sf0.001")
    for report in (
        patients.outcomes_by_age_group, patients.category_shares, patients.outcome_correlations,
        patients.approx_age_quantiles_by_outcome, analyses.compare_mortality,
    ):
        assert "comorbidities" not in report(spark, tables)._jdf.queryExecution().executedPlan().toString(), report


def test_comparison_by_other_strata(spark):
    rows = analyses.compare_mortality(spark, tables_dir("sf0.001"), by=("region", "age_group")).collect()
    assert {"region", "age_group"} <= set(rows[0].asDict())
    assert len({r.general_population_cases for r in rows}) == 1


def _snapshot(spark, downloads):
    """Downloads made up for the test: {date: {country: [points]}}."""
    rows = [
        (f"{day}.json", "made up", dt.date.fromisoformat(day), json.dumps({c: {"data": p} for c, p in body.items()}))
        for day, body in downloads.items()
    ]
    return spark.createDataFrame(rows, schemas.SNAPSHOT_FILES_SCHEMA)


def test_snapshot_revisions(spark):
    def point(day, total):
        return {"date": f"2021-01-0{day}", "total_cases": total}

    first = [point(1, 10), point(2, 20), point(4, 40)]
    found = snapshots.snapshot_revisions(
        _snapshot(
            spark,
            {
                "2021-02-01": {"AAA": first},
                "2021-02-02": {"AAA": first, "BBB": first},
                "2021-02-03": {"AAA": [point(1, 11), point(3, 30), point(4, 40), point(5, 50)]},
            },
        )
    ).collect()
    assert {(r.date.day, r.change, tuple(r.changed_metrics), r.previous_confirmed_cases, r.confirmed_cases) for r in found} == {
        (1, "revised", ("confirmed_cases",), 10, 11),
        (2, "removed", ("confirmed_cases",), 20, None),
        (3, "added", ("confirmed_cases",), None, 30),
    }
    assert {(r.country, r.snapshot_date.day, r.previous_snapshot_date.day) for r in found} == {("AAA", 3, 2)}


def test_published_reports(spark):
    rows = [("A", dt.date(2021, 1, d), 10 * d) for d in (1, 2, 3)] + [("B", dt.date(2021, 1, 3), None), ("C", None, 99)]
    metrics = spark.createDataFrame(rows, "country string, date date, confirmed_cases bigint")
    found = cases.published_reports(cases.to_case_records(metrics), latest=3, per_country=2, top=3).collect()
    assert {(r.report, r.position, r.country, r.date and r.date.day, r.confirmed_cases) for r in found} == {
        ("latest", 1, "A", 3, 30), ("latest", 2, "B", 3, None), ("latest", 3, "A", 2, 20),
        ("country", 1, "A", 3, 30), ("country", 2, "A", 2, 20), ("country", 1, "B", 3, None),
        ("top", 1, "C", None, 99), ("top", 2, "A", None, 60), ("top", 3, "B", None, 0),
    }
