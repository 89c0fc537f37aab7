"""Tables kept current by streams: the versioned table itself, the board of the
newest figures and the country summary."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import tables_dir
from epispark import schemas
from epispark.operators import snapshots as snap_ops
from epispark.plans import snapshots as snap_plans
from epispark.plans import streams
from epispark.sources.tables import read_case_records, read_feed_messages, read_snapshot_files
from epispark.sources.versions import VersionedTable
from epispark.streaming import case_board, country_summary, messages


def greatest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def values(df):
    return {r.k: r.v for r in df.collect()}


def test_versioned_table(spark, scratch_dir):
    schema = spark.createDataFrame([], "k long, v long").schema
    table = VersionedTable(spark, scratch_dir, schema, greatest, fan_in=3, keep_versions=2)
    assert table.read().count() == 0
    expected = {}
    for version in range(12):
        rows = [(k, (7 * version + k) % 11) for k in range(version % 4, 5)]
        early = table.read()
        added = table.add(spark.createDataFrame(rows, schema), version)
        assert values(added) == dict(rows)
        # A reader that began before the batch still sees the table as it was.
        assert values(early) == expected
        expected = {k: max(v for kk, v in [*expected.items(), *rows] if kk == k) for k in {*expected, *dict(rows)}}
        assert values(table.read()) == expected
        assert len(table.live_folders()) <= 3
    # Old data is gone: what is left is named by the last two versions.
    assert len(os.listdir(f"{scratch_dir}/data")) <= 6
    # Another run goes on from there, and a repeated batch changes nothing.
    other = VersionedTable(spark, scratch_dir, schema, greatest, fan_in=3, keep_versions=2)
    for _ in range(2):
        other.add(spark.createDataFrame([(0, 99)], schema), 12)
        assert values(other.read()) == expected | {0: 99}


def newest(updates, stored):
    """The board by plain rules."""
    def names(r):
        country, state = r["country"].strip(" ").lower(), (r["state_province"] or "").strip(" ").lower()
        return r["data_source"], {"us": "united states", "usa": "united states"}.get(country, country), state or None

    def order(r, keys):
        return tuple((r[k] is not None, r[k] if r[k] is not None else 0) for k in keys)

    best = {}
    for rank, rows, keys in ((0, stored, ("updated_at", "id")), (1, updates, ("received_at", *case_board.COUNTS))):
        for r in rows:
            if None in (r["country"], r["date"], r["confirmed_cases"]):
                continue
            found = (r["date"], rank, order(r, keys))
            if names(r) not in best or found > best[names(r)][0]:
                best[names(r)] = found, (r["date"], *(r[c] for c in case_board.COUNTS), r["received_at"] if rank else None)
    return {(*key, *row) for key, (_, row) in best.items()}


def test_case_board(spark, scratch_dir):
    for scale in ("sf0.001", "odd"):
        tables = tables_dir(scale)
        parsed = messages.parse_messages(read_feed_messages(spark, tables)).where("type = 'case_update'")
        updates = [r.asDict() for r in parsed.collect()]
        stored = pq.read_table(f"{tables}/case_records.parquet").to_pylist()
        got = [tuple(r) for r in streams.stream_case_board(spark, tables).collect()]
        assert len(got) == len(set(got)) and set(got) == newest(updates, stored)


def test_case_board_in_any_order_with_restarts(spark, scratch_dir):
    # Made-up messages on two series, one of them unknown to the store.
    day = dt.date(2023, 1, 5)
    stored = [
        {"id": 1, "date": day, "country": " USA", "state_province": "", "data_source": "WHO", "confirmed_cases": 10, "recovered": 4},
        {"id": 2, "date": day, "country": "Chad", "data_source": "WHO", "confirmed_cases": 7},
    ]
    cases = spark.createDataFrame([tuple(r.get(f) for f in schemas.CASE_RECORDS_SCHEMA.fieldNames()) for r in stored], schemas.CASE_RECORDS_SCHEMA)
    sent = [("us", 5, 11, 9), ("US", 5, 12, 9), ("us ", 4, 99, 10), ("mali", 2, None, 1), ("mali", 1, 3, 1), ("Mali", 1, 3, 1)]
    rows = [
        (dt.datetime(2023, 1, 6, hour), "c", json.dumps({"type": "case_update", "country": country, "data_source": "WHO", "date": f"2023-01-0{d}", "confirmed_cases": n}))
        for country, d, n, hour in sent
    ]
    expected = {("united states", day, 12, None), ("chad", day, 7, None), ("mali", dt.date(2023, 1, 1), 3, None)}
    for seed in range(2):
        order = random.Random(seed).sample(rows, len(rows))
        source, root = f"{scratch_dir}/in{seed}", f"{scratch_dir}/out{seed}"
        for part in (order[:2], order[2:], order[:1]):
            spark.createDataFrame(part, schemas.FEED_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            got = case_board.stream_case_board(spark, source, cases, root, max_files_per_trigger=1)
        assert {(r.country, r.date, r.confirmed_cases, r.recovered) for r in got.collect()} == expected


def full_summary(snapshots):
    metrics = snap_ops.daily_metrics(snapshots, metrics=country_summary.FIGURES)
    sums = metrics.groupBy("country").agg(F.sum("new_cases").alias("total_new_cases"), F.sum("new_deaths").alias("total_new_deaths"))
    return {tuple(r) for r in snap_ops.country_summary(metrics).join(sums, "country").select(country_summary.SUMMARY_COLUMNS).collect()}


def test_country_summary_in_any_order(spark, scratch_dir):
    # Made-up downloads: figures fall, vanish, come back and have no date.
    rng = random.Random(3)
    rows = []
    for download in range(1, 7):
        body = {
            country: {"data": [
                {"date": rng.choice([f"2021-01-{d:02}", "2021-02-31"]) if rng.random() < 0.1 else f"2021-01-{d:02}",
                 **{f: rng.choice([rng.randrange(50), rng.randrange(50) + 0.5, "x"]) for f in ("total_cases", "new_cases", "total_deaths", "new_deaths") if rng.random() < 0.7}}
                for d in range(1, 2 + download)
            ]}
            for country in ("AAA", "BBB", "CCC")
        }
        rows.append((f"{download}.json", "s", dt.date(2021, 2, download), json.dumps(body)))
    expected = full_summary(spark.createDataFrame(rows, schemas.SNAPSHOT_FILES_SCHEMA))
    for seed in range(2):
        order = random.Random(seed).sample(rows, len(rows))
        handle = country_summary.batch_handler(spark, f"{scratch_dir}/{seed}")
        for batch_id, part in enumerate((order[:1], order[1:3], order[2:5], order[5:])):
            batch = spark.createDataFrame(part, schemas.SNAPSHOT_FILES_SCHEMA)
            handle(batch, batch_id)
            seen = spark.createDataFrame(order[: (1, 3, 5, 6)[batch_id]], schemas.SNAPSHOT_FILES_SCHEMA)
            assert {tuple(r) for r in country_summary.current_summary(spark, f"{scratch_dir}/{seed}").collect()} == full_summary(seen)
        # The last batch again, as after a failure.
        country_summary.batch_handler(spark, f"{scratch_dir}/{seed}")(batch, batch_id)
        assert {tuple(r) for r in country_summary.current_summary(spark, f"{scratch_dir}/{seed}").collect()} == expected


def test_country_summary_of_tables(spark):
    tables = tables_dir("odd")
    assert {tuple(r) for r in streams.stream_country_summary(spark, tables).collect()} == full_summary(read_snapshot_files(spark, tables))


def test_load_counts_of_nothing(spark):
    files = spark.createDataFrame([], schemas.SNAPSHOT_FILES_SCHEMA)
    assert [tuple(r) for r in snap_ops.load_counts(snap_ops.daily_metrics(files)).collect()] == [(None, True, 0)]


def test_quoted_numbers_are_no_numbers(spark):
    point = {"date": "2021-01-01", "total_cases": "130", "new_cases": 9.9, "total_deaths": 1.3e2, "new_deaths": "NaN", "positive_rate": "0.5", "tests_units": "7"}
    files = spark.createDataFrame([("a", "s", dt.date(2021, 1, 2), json.dumps({"AAA": {"data": [point]}, "BBB": 3, "CCC": "x"}))], schemas.SNAPSHOT_FILES_SCHEMA)
    row = snap_ops.daily_metrics(files).first()
    assert (row.confirmed_cases, row.new_cases, row.deaths, row.new_deaths, row.positive_rate, row.tests_units) == (None, 9, 130, None, None, "7")


def test_points_of_one_file_are_dealt_to_all_tasks(spark):
    body = json.dumps({f"A{chr(65 + i)}{chr(65 + j)}": {"data": [{"date": "2021-01-01"}]} for i in range(20) for j in range(20)})
    files = spark.createDataFrame([("a", "s", dt.date(2021, 1, 2), body)], schemas.SNAPSHOT_FILES_SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = snap_ops.explode_countries(files).select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(t["count"] for t in tasks) < 100


def test_ingest_counts_files(spark):
    files = {r.source: r.rows for r in snap_plans.ingest_all_feeds(spark, tables_dir("sf0.001")).collect()}
    names = {r["file_name"] for r in pq.read_table(f"{tables_dir('sf0.001')}/feed_lines.parquet", columns=["file_name"]).to_pylist()}
    assert [files[s] for s in ("WHO", "CDC", "Johns Hopkins")] == [sum(n.startswith(p) for n in names) for p in ("who/", "cdc/", "jhu/")]
