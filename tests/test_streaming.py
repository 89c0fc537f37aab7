"""Streaming jobs equal their batch counterparts after the input arrives in
several files, across a stop and restart from the checkpoint, and a
replayed micro-batch leaves the output unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from epispark.operators import feeds as feed_ops
from epispark.operators import patients as patient_ops
from epispark.operators import snapshots as snap_ops
from epispark.sources import tables
from epispark.streaming import feeds, live_stats, messages, patients, snapshots

SCALE = "sf0.001"


def _arrive(df, folder: str, parts: int, key: str) -> list[str]:
    """Split a table into `parts` Parquet files by a hash of `key` (all rows
    of one key in one file), written one file per sub-folder so they can be
    released to the stream one at a time."""
    bucketed = df.withColumn("_part", F.pmod(F.hash(key), F.lit(parts)))
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        bucketed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _release(paths: list[str], incoming: str, upto: int) -> None:
    """Make the first `upto` files visible in the stream's source folder."""
    os.makedirs(incoming, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(incoming, f"f{i}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(os.path.join(p, src), target)


def _row_key(r):
    return tuple((v is None, str(v)) for v in r)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_stream_snapshots_equals_batch(spark, scratch_dir):
    tdir = tables_dir(SCALE)
    files = tables.read_snapshot_files(spark, tdir)
    parts = _arrive(files, os.path.join(scratch_dir, "staged"), 3, "file_name")
    incoming, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _release(parts, incoming, 1)
    snapshots.stream_snapshots(spark, incoming, root, max_files_per_trigger=1)
    _release(parts, incoming, 3)
    got = snapshots.stream_snapshots(spark, incoming, root, max_files_per_trigger=1)
    assert _multiset(got) == _multiset(snap_ops.daily_metrics(files))


def test_stream_case_feeds_equals_batch(spark, scratch_dir):
    lines = tables.read_feed_lines(spark, tables_dir(SCALE))
    parts = _arrive(lines, os.path.join(scratch_dir, "staged"), 4, "file_name")
    incoming, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _release(parts, incoming, 2)
    feeds.stream_case_feeds(spark, incoming, root, max_files_per_trigger=1)
    _release(parts, incoming, 4)
    got = feeds.stream_case_feeds(spark, incoming, root, max_files_per_trigger=1)
    assert _multiset(got) == _multiset(feed_ops.load_case_feeds(lines))
    assert _multiset(feeds.rejected_lines(spark, root)) == _multiset(feed_ops.reject_feed_lines(lines))


def test_stream_case_feeds_skips_file_seen_before(spark, scratch_dir):
    """A feed file delivered again in a later source file is not loaded
    twice."""
    lines = tables.read_feed_lines(spark, tables_dir(SCALE))
    one_file = lines.select("file_name").orderBy("file_name").first()[0]
    again = lines.filter(F.col("file_name") == one_file)
    incoming, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    lines.coalesce(1).write.parquet(os.path.join(incoming, "a"))
    feeds.stream_case_feeds(spark, os.path.join(incoming, "*"), root)
    again.coalesce(1).write.parquet(os.path.join(incoming, "b"))
    got = feeds.stream_case_feeds(spark, os.path.join(incoming, "*"), root)
    assert _multiset(got) == _multiset(feed_ops.load_case_feeds(lines))


def test_stream_live_stats_equals_batch(spark, scratch_dir):
    cases = tables.read_case_records(spark, tables_dir("odd"))
    parts = _arrive(cases, os.path.join(scratch_dir, "staged"), 3, "id")
    incoming, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _release(parts, incoming, 1)
    live_stats.stream_live_stats(spark, incoming, root, max_files_per_trigger=1)
    _release(parts, incoming, 3)
    got = live_stats.stream_live_stats(spark, incoming, root, max_files_per_trigger=1)
    assert got.collect() == live_stats.live_totals(cases).collect()


def test_stream_patient_latest_equals_batch(spark, scratch_dir):
    raw = tables.read_patient_records(spark, tables_dir("odd"))
    parts = _arrive(raw, os.path.join(scratch_dir, "staged"), 3, "updated_at")
    incoming, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    # Later versions arrive first: an older version must not win later.
    _release(list(reversed(parts)), incoming, 2)
    patients.stream_patient_latest(spark, incoming, root, max_files_per_trigger=1)
    _release(list(reversed(parts)), incoming, 3)
    got = patients.stream_patient_latest(spark, incoming, root, max_files_per_trigger=1)
    assert _multiset(got) == _multiset(patient_ops.prepare_patients(raw))


def test_stream_feed_messages(spark, scratch_dir):
    raw = tables.read_feed_messages(spark, tables_dir("odd"))
    incoming, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    parts = _arrive(raw, os.path.join(scratch_dir, "staged"), 2, "connection_id")
    _release(parts, incoming, 1)
    messages.stream_feed_messages(spark, incoming, root)
    _release(parts, incoming, 2)
    got = messages.stream_feed_messages(spark, incoming, root)
    assert _multiset(got) == _multiset(messages.parse_messages(raw))


def test_parse_messages_rules(spark):
    # Made-up messages for the test: object, array, plain text, broken JSON.
    rows = [
        ("{\"type\":\"case_update\",\"country\":\"A\",\"date\":\"2023-01-02\",\"confirmed_cases\":5}",),
        ("[{\"type\":\"case_update\",\"confirmed_cases\":\"x\"},{\"type\":\"stats\"},7]",),
        ("ping",),
        (" {\"type\":\"case_update\"}",),
        ("{\"type\":\"case_update\",\"date\":\"2023-02-30\"",),
        ("{\"type\":\"case_update\",\"date\":\"2023/01/02\",\"deaths\":12.5}",),
    ]
    df = spark.createDataFrame(
        [(None, "c1", p) for (p,) in rows], "received_at timestamp_ntz, connection_id string, payload string"
    )
    got = [r.asDict() for r in messages.parse_messages(df).collect()]
    assert [(r["type"], r["country"], str(r["date"]), r["confirmed_cases"], r["deaths"]) for r in got] == [
        ("case_update", "A", "2023-01-02", 5, None),
        ("case_update", None, "None", None, None),
        ("stats", None, "None", None, None),
        ("case_update", None, "None", None, None),
    ]


@pytest.mark.parametrize("batches", [1, 3])
def test_replayed_batch_leaves_output_unchanged(spark, scratch_dir, batches):
    """Running a foreachBatch handler twice for the same batch id gives the
    same output as running it once."""
    from epispark.streaming.snapshots import batch_handler, current_metrics

    files = tables.read_snapshot_files(spark, tables_dir(SCALE))
    root = os.path.join(scratch_dir, "out")
    handle = batch_handler(spark, root)
    for b in range(batches):
        handle(files, b)
    first = _multiset(current_metrics(spark, root))
    handle(files, batches - 1)
    assert _multiset(current_metrics(spark, root)) == first


def test_raw_file_streams_equal_batch(spark, scratch_dir):
    """Raw JSON snapshots and CSV feed files streamed as they land give the
    batch results, across two arrivals."""
    import brute
    from epispark.streaming.common import run_until_caught_up

    tdir = tables_dir(SCALE)
    snaps = brute.read_rows(os.path.join(tdir, "snapshot_files.parquet"))
    landing = os.path.join(scratch_dir, "owid")
    for i, r in enumerate(sorted(snaps, key=lambda r: r["file_name"])):
        folder = os.path.join(landing, r["snapshot_date"].isoformat())
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, os.path.basename(r["file_name"])), "w", encoding="utf-8") as fh:
            fh.write(r["body"])
        if i == 1:
            run_until_caught_up(snapshots.start_snapshot_file_stream(spark, landing, os.path.join(scratch_dir, "s")))
    run_until_caught_up(snapshots.start_snapshot_file_stream(spark, landing, os.path.join(scratch_dir, "s")))
    got = snapshots.current_metrics(spark, os.path.join(scratch_dir, "s"))
    expected = snap_ops.daily_metrics(tables.read_snapshot_files(spark, tdir))
    assert _multiset(got) == _multiset(expected)

    lines = brute.read_rows(os.path.join(tdir, "feed_lines.parquet"))
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    feed_root = os.path.join(scratch_dir, "feeds")
    names = sorted(by_file)
    for i, name in enumerate(names):
        path = os.path.join(feed_root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(by_file[name][k] for k in sorted(by_file[name])) + "\n")
        if i == len(names) // 2:
            run_until_caught_up(feeds.start_feed_file_stream(spark, feed_root, os.path.join(scratch_dir, "f")))
    run_until_caught_up(feeds.start_feed_file_stream(spark, feed_root, os.path.join(scratch_dir, "f")))
    got_rows = feeds.loaded_rows(spark, os.path.join(scratch_dir, "f"))
    assert _multiset(got_rows) == _multiset(feed_ops.load_case_feeds(tables.read_feed_lines(spark, tdir)))


def _brute_messages(rows):
    """Plain-Python statement of the message rules."""
    import datetime as dt
    import json
    import re

    def text(v):
        return v if isinstance(v, str) else None

    def count(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

    def day(v):
        if not isinstance(v, str) or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
            return None
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None

    out = []
    for r in rows:
        p = r["payload"]
        if not p or p[0] not in "{[":
            continue
        try:
            doc = json.loads(p)
        except ValueError:
            continue
        for o in [doc] if isinstance(doc, dict) else [e for e in doc if isinstance(e, dict)] if isinstance(doc, list) else []:
            out.append((r["received_at"], r["connection_id"], text(o.get("type")), text(o.get("country")),
                        text(o.get("state_province")), text(o.get("data_source")), day(o.get("date")),
                        count(o.get("confirmed_cases")), count(o.get("deaths")), count(o.get("new_cases")),
                        count(o.get("recovered"))))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_messages_matches_rules(spark, scale):
    import brute

    rows = brute.read_rows(os.path.join(tables_dir(scale), "feed_messages.parquet"))
    expected = _brute_messages(rows)
    got = [tuple(r) for r in messages.parse_messages(tables.read_feed_messages(spark, tables_dir(scale))).collect()]
    assert sorted(got, key=_row_key) == sorted(expected, key=_row_key)


@pytest.mark.parametrize("name", ["stream_case_feeds", "stream_feed_messages", "stream_patient_latest",
                                  "stream_live_stats", "stream_snapshots", "stream_case_board",
                                  "stream_country_summary"])
def test_registered_streams_resume_without_repeating(spark, scratch_dir, name):
    """Running a stream job again on the same folder reads no file twice:
    the result is unchanged."""
    from epispark.plans import streams

    fn = getattr(streams, name)
    root = os.path.join(scratch_dir, name)
    first = _multiset(fn(spark, tables_dir(SCALE), root=root))
    again = _multiset(fn(spark, tables_dir(SCALE), root=root))
    assert first == again and len(first) > 0
