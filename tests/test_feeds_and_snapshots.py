"""Feed parsing, snapshot flattening and the case merge against plain-Python
statements of their rules, on the small tables and the odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute
from conftest import tables_dir
from epispark import schemas
from epispark.plans import feeds, snapshots

SCALES = ["sf0.001", "odd"]


def _table(scale: str, name: str) -> str:
    return os.path.join(tables_dir(scale), f"{name}.parquet")


def _as_tuple(row: dict, cols: list[str]) -> tuple:
    return tuple(row[c] for c in cols)


@pytest.mark.parametrize("scale", SCALES)
def test_load_case_feeds_matches_rules(spark, scale):
    rows, _ = brute.parse_feed_lines(brute.read_rows(_table(scale, "feed_lines")))
    expected = collections.Counter(_as_tuple(r, brute.CASE_COLS) for r, _, _, _ in rows)
    got = collections.Counter(tuple(r) for r in feeds.load_case_feeds(spark, tables_dir(scale)).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_reject_feed_lines_matches_rules(spark, scale):
    _, rejects = brute.parse_feed_lines(brute.read_rows(_table(scale, "feed_lines")))
    got = sorted(tuple(r) for r in feeds.reject_feed_lines(spark, tables_dir(scale)).collect())
    assert got == sorted(rejects)
    assert {r[3] for r in got} <= {"field_count", "bad_date", "bad_number"}


METRIC_SPEC = [(raw, out, t.typeName() if t.typeName() != "long" else "bigint") for raw, out, t in schemas.METRIC_SPEC]
METRIC_COLS = schemas.DAILY_METRICS_SCHEMA.fieldNames()


def _row_key(r):
    return tuple((v is None, str(v)) for v in r)


def _close_rows(got, exp):
    assert len(got) == len(exp)
    key = _row_key
    for g, e in zip(sorted(got, key=key), sorted(exp, key=key)):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_etl_matches_rules(spark, scale):
    files = brute.read_rows(_table(scale, "snapshot_files"))
    expected = [_as_tuple(p, METRIC_COLS) for p in brute.newest_versions(brute.flatten_snapshots(files, METRIC_SPEC))]
    got = [tuple(r) for r in snapshots.snapshot_etl(spark, tables_dir(scale)).collect()]
    _close_rows(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_points_all_versions_law(spark, scale):
    """Resolving all versions by newest download gives the ETL's rows."""
    files = brute.read_rows(_table(scale, "snapshot_files"))
    points = brute.flatten_snapshots(files, METRIC_SPEC)
    got = [tuple(r) for r in snapshots.snapshot_points_all_versions(spark, tables_dir(scale)).collect()]
    expected = [_as_tuple(p, METRIC_COLS) + (p["_version"][0],) for p in points]
    _close_rows(got, expected)


def test_country_summary_and_load_counts(spark):
    tables = tables_dir("sf0.001")
    files = brute.read_rows(_table("sf0.001", "snapshot_files"))
    rows = brute.newest_versions(brute.flatten_snapshots(files, METRIC_SPEC))
    per = collections.defaultdict(list)
    for r in rows:
        per[r["country"]].append(r)
    summary = {r["country"]: tuple(r)[1:] for r in snapshots.snapshot_country_summary(spark, tables).collect()}
    for c, rs in per.items():
        conf = [r["confirmed_cases"] for r in rs if r["confirmed_cases"] is not None]
        dea = [r["deaths"] for r in rs if r["deaths"] is not None]
        dates = [r["date"] for r in rs if r["date"] is not None]
        assert summary[c] == (len(rs), max(conf, default=None), max(dea, default=None), max(dates, default=None))
    counts = {(r["country"], r["is_total"]): r["rows"] for r in snapshots.snapshot_load_counts(spark, tables).collect()}
    assert counts[(None, True)] == len(rows)
    assert {c: n for (c, t), n in counts.items() if not t} == {c: len(rs) for c, rs in per.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_matches_rules(spark, scratch_dir, scale):
    now = dt.datetime(2023, 3, 10)
    store = brute.read_rows(_table(scale, "case_records"))
    rows, _ = brute.parse_feed_lines(brute.read_rows(_table(scale, "feed_lines")))
    keys = ["date", "country", "state_province", "data_source"]
    incoming = {}
    for row, fdate, line_no, feed in rows:
        k = tuple(row[c] for c in keys)
        if k not in incoming or (fdate, line_no) > incoming[k][0]:
            incoming[k] = ((fdate, line_no), row, feed)
    carried = {f: [t for t in brute.FEEDS[f][1] if t in brute.COUNTS] for f in brute.FEEDS}
    expected_existing = []
    stored_keys = set()
    for s in store:
        k = tuple(s[c] for c in keys)
        stored_keys.add(k)
        out = dict(s)
        if k in incoming:
            _, row, feed = incoming[k]
            changed = False
            for c in carried[feed]:
                if out[c] != row[c]:
                    changed = True
                out[c] = row[c]
            if changed:
                out["updated_at"] = now
        expected_existing.append(out)
    new_keys = [k for k in incoming if k not in stored_keys]

    merged = feeds.upsert_case_records(spark, tables_dir(scale), now=now, warehouse_dir=scratch_dir)
    got = [r.asDict() for r in merged.collect()]
    assert len(got) == len(store) + len(new_keys)
    ids = [r["id"] for r in got]
    assert len(set(ids)) == len(ids)
    by_id = {r["id"]: r for r in got}
    for e in expected_existing:
        assert by_id[e["id"]] == e
    existing_ids = {s["id"] for s in store}
    fresh = [r for r in got if r["id"] not in existing_ids]
    assert collections.Counter(tuple(r[c] for c in keys) for r in fresh) == collections.Counter(new_keys)
    assert all(r["created_at"] == now and r["updated_at"] == now for r in fresh)

    # A rerun over the merged store with the same input and time changes nothing.
    from epispark.operators.feeds import feed_rows_with_version
    from epispark.operators.upsert import upsert_case_records
    from epispark.sources.tables import read_feed_lines

    again = upsert_case_records(merged, feed_rows_with_version(read_feed_lines(spark, tables_dir(scale))), now)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_feed_load_job_appends_with_ids_and_quarantine(spark, scratch_dir):
    from epispark.operators import feeds as feed_ops
    from epispark.sources.tables import read_feed_lines

    tdir = tables_dir("sf0.001")
    lines = read_feed_lines(spark, tdir)
    store, rejects = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "rejects")
    first = feeds.run_feed_load(spark, lines, store, rejects, dt.datetime(2023, 3, 10))
    second = feeds.run_feed_load(spark, lines, store, rejects, dt.datetime(2023, 3, 11))
    expected_rows = feed_ops.load_case_feeds(lines).count()
    expected_rejects = feed_ops.reject_feed_lines(lines).count()
    assert first == second == (expected_rows, expected_rejects)
    from epispark.sources.sinks import read_store

    written = read_store(spark, store, schemas.CASE_RECORDS_SCHEMA)
    ids = [r["id"] for r in written.select("id").collect()]
    assert len(ids) == len(set(ids)) == 2 * expected_rows
    later = written.filter(F.col("created_at") == F.lit(dt.datetime(2023, 3, 11)).cast("timestamp_ntz"))
    earlier = written.filter(F.col("created_at") == F.lit(dt.datetime(2023, 3, 10)).cast("timestamp_ntz"))
    assert later.agg(F.min("id")).first()[0] > earlier.agg(F.max("id")).first()[0]
    job_rows = feeds.load_case_feeds_job(spark, tdir, warehouse_dir=os.path.join(scratch_dir, "job"))
    assert collections.Counter(map(tuple, job_rows.collect())) == collections.Counter(
        map(tuple, feed_ops.load_case_feeds(lines).collect())
    )


def test_feed_csv_files_round_trip(spark, scratch_dir):
    """Feed lines written out as CSV files read back to the same rows."""
    from epispark.operators import feeds as feed_ops
    from epispark.sources import feeds as feed_sources
    from epispark.sources.tables import read_feed_lines

    rows = brute.read_rows(_table("sf0.001", "feed_lines"))
    files = collections.defaultdict(dict)
    for r in rows:
        files[r["file_name"]][r["line_no"]] = r["line"]
    for name, numbered in files.items():
        path = os.path.join(scratch_dir, "files", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(numbered[i] for i in sorted(numbered)) + "\n")
    lines = read_feed_lines(spark, tables_dir("sf0.001"))
    for feed, reader in (("who", feed_sources.read_who_csv), ("cdc", feed_sources.read_cdc_csv),
                         ("jhu", feed_sources.read_jhu_csv)):
        got = reader(spark, os.path.join(scratch_dir, "files", feed, "*", "*.csv"))
        expected = feed_ops.load_case_feeds(lines.filter(F.col("file_name").startswith(feed + "/")))
        assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, expected.collect()))


def test_union_by_name_fills_missing_columns(spark):
    from epispark.operators.feeds import union_by_name

    a = spark.createDataFrame([(1, "x")], "id bigint, country string")
    b = spark.createDataFrame([("y", 2)], "country string, deaths bigint")
    got = union_by_name([a, b, a]).collect()
    assert [tuple(r) for r in got] == [(1, "x", None), (None, "y", 2), (1, "x", None)]


def test_combine_feeds_equals_one_parse(spark):
    from epispark.operators import feeds as feed_ops
    from epispark.sources.tables import read_feed_lines

    lines = read_feed_lines(spark, tables_dir("odd"))
    parts = [lines.filter(F.col("file_name").startswith(p + "/")) for p in ("who", "cdc", "jhu")]
    got = collections.Counter(map(tuple, feed_ops.combine_feeds(*parts).collect()))
    assert got == collections.Counter(map(tuple, feed_ops.load_case_feeds(lines).collect()))


def test_tag_source_and_empty_countries(spark):
    from epispark.operators import feeds as feed_ops
    from epispark.operators import snapshots as snap_ops
    from epispark.sources.tables import read_snapshot_files

    rows = spark.createDataFrame([("2021-01-01",)], "date string")
    tagged = feed_ops.tag_source(rows, feed_ops.CDC).first()
    assert (tagged["data_source"], tagged["country"]) == ("CDC", "United States")
    countries = snap_ops.explode_countries(read_snapshot_files(spark, tables_dir("odd")))
    kept = snap_ops.drop_empty_countries(countries.filter(snap_ops.is_country_code(F.col("country"))))
    points = snap_ops.explode_points(read_snapshot_files(spark, tables_dir("odd")))
    assert kept.select("file_name", "country").distinct().count() == points.select("file_name", "country").distinct().count()


def test_snapshot_files_round_trip(spark, scratch_dir):
    """Snapshot bodies written out as JSON files under dated folders read
    back, through the whole-file reader, to the same daily metrics."""
    from epispark.operators import snapshots as snap_ops
    from epispark.sources.snapshots import read_snapshot_glob
    from epispark.sources.tables import read_snapshot_files

    for r in brute.read_rows(_table("sf0.001", "snapshot_files")):
        folder = os.path.join(scratch_dir, "owid", r["snapshot_date"].isoformat())
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, os.path.basename(r["file_name"])), "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    from_files = read_snapshot_glob(spark, os.path.join(scratch_dir, "owid", "*", "*.json"))
    from_table = read_snapshot_files(spark, tables_dir("sf0.001"))
    got = snap_ops.daily_metrics(from_files).collect()
    expected = snap_ops.daily_metrics(from_table).collect()
    _close_rows([tuple(r) for r in got], [tuple(r) for r in expected])


@pytest.mark.parametrize("scale", SCALES)
def test_continent_daily_metrics_matches_rules(spark, scale):
    import json as js

    files = brute.read_rows(_table(scale, "snapshot_files"))
    spec = [(raw, out, kind) for raw, out, kind in METRIC_SPEC if out in ("new_cases", "new_deaths")]
    points = brute.flatten_snapshots(files, spec)
    continents = {}
    for f in files:
        try:
            body = js.loads(f["body"])
        except ValueError:
            continue
        for code, entry in (body.items() if isinstance(body, dict) else []):
            if isinstance(entry, dict):
                c = entry.get("continent")
                continents[(f["snapshot_date"], f["file_name"], code)] = c if isinstance(c, str) else None
    expected = collections.defaultdict(lambda: [0, None, None])
    for p in brute.newest_versions(points):
        if p["date"] is None:
            continue
        cont = continents.get((p["_version"][0], p["_version"][1], p["country"]))
        e = expected[(cont, p["date"])]
        e[0] += 1
        for i, k in ((1, "new_cases"), (2, "new_deaths")):
            if p[k] is not None:
                e[i] = (e[i] or 0) + p[k]
    got = {(r["continent"], r["date"]): [r["countries"], r["new_cases"], r["new_deaths"]]
           for r in snapshots.continent_daily_metrics(spark, tables_dir(scale)).collect()}
    assert got == dict(expected)


def test_rerun_of_a_load_replaces_its_own_rows(spark, scratch_dir):
    from epispark.sources.tables import read_feed_lines

    lines = read_feed_lines(spark, tables_dir("sf0.001"))
    store, rejects = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "rejects")
    t = dt.datetime(2023, 3, 10)
    first = feeds.run_feed_load(spark, lines, store, rejects, t)
    again = feeds.run_feed_load(spark, lines, store, rejects, t)
    assert first == again
    from epispark.sources.sinks import read_store

    assert read_store(spark, store, schemas.CASE_RECORDS_SCHEMA).count() == first[0]
    assert read_store(spark, rejects, "file_name string, line_no bigint, line string, reason string").count() == first[1]


@pytest.mark.parametrize("scale", SCALES)
def test_feed_vs_store_drift_matches_rules(spark, scale):
    store = brute.read_rows(_table(scale, "case_records"))
    rows, _ = brute.parse_feed_lines(brute.read_rows(_table(scale, "feed_lines")))
    keys = ["date", "country", "state_province", "data_source"]
    incoming = {}
    for row, fdate, line_no, feed in rows:
        k = tuple(row[c] for c in keys)
        if k not in incoming or (fdate, line_no) > incoming[k][0]:
            incoming[k] = ((fdate, line_no), row, feed)
    latest = {}
    for s in store:
        k = tuple(s[c] for c in keys)
        order = (s["created_at"] is not None, s["created_at"], s["id"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, s)
    carried = {f: [t for t in brute.FEEDS[f][1] if t in brute.COUNTS] for f in brute.FEEDS}
    expected = set()
    for k, (_, row, feed) in incoming.items():
        if k not in latest:
            continue
        s = latest[k][1]
        changed = tuple(sorted(c for c in carried[feed] if s[c] != row[c]))
        if changed:
            expected.add(k + (s["confirmed_cases"], row["confirmed_cases"], s["deaths"], row["deaths"], changed))
    got = {tuple(r)[:8] + (tuple(r[8]),) for r in feeds.feed_vs_store_drift(spark, tables_dir(scale)).collect()}
    assert got == expected
