"""Tables read through the session's catalog, feed files read in blocks, and
snapshots restricted to some countries."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from conftest import tables_dir
from epispark import schemas
from epispark.operators import snapshots as snap_ops
from epispark.sources import feeds, sinks, tables


def test_scans_conform_catalog_tables(spark, scratch_dir):
    stores = {
        "t_patients": (tables.read_patient_records, tables.scan_patients),
        "t_analyses": (tables.read_mortality_analysis, tables.scan_analyses),
    }
    for name, (read, scan) in stores.items():
        stored = read(spark, tables_dir("odd"))
        # An older store that lacks a column and has one more.
        sinks.replace_table(spark, stored.drop("region").withColumn("extra", F.lit(1)), name, scratch_dir)
        found = scan(spark, name)
        assert found.schema.simpleString() == stored.schema.simpleString()
        expected = stored.withColumn("region", F.lit(None).cast("string"))
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_metrics_table_is_created_once(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/metrics")
    for _ in range(2):
        sinks.create_metrics_table(spark, "t_metrics", f"{scratch_dir}/metrics")
        found = tables.scan_metrics(spark, "t_metrics")
        assert found.columns == schemas.DAILY_METRICS_SCHEMA.fieldNames()
    assert found.count() == 0
    files = tables.read_snapshot_files(spark, tables_dir("sf0.001"))
    rows = sinks.replace_table(spark, snap_ops.daily_metrics(files), "t_metrics", scratch_dir)
    assert rows == tables.scan_metrics(spark, "t_metrics").count() > 0


def test_selected_countries(spark):
    body = json.dumps({c: {"data": [{"date": "2021-01-01"}]} for c in ("AAA", "BBB", "CCC", "ccc")})
    files = spark.createDataFrame([("a", "s", dt.date(2021, 1, 2), body)], schemas.SNAPSHOT_FILES_SCHEMA)
    for codes, expected in ((["BBB", "ccc", "ZZZ"], {"BBB"}), (None, {"AAA", "BBB", "CCC"})):
        assert {r.country for r in snap_ops.daily_metrics(files, codes=codes).collect()} == expected


def test_feed_files_are_numbered_across_blocks(spark, scratch_dir):
    # Made-up lines, some with carriage returns, blank or long.
    texts = {
        "a.csv": [f"line {i}" + "x" * (i % 50) + "\r" * (i % 3 == 0) for i in range(3000)],
        "b.csv": ["h", "", "", "last"],
        "c.csv": ["only"],
    }
    for name, lines in texts.items():
        with open(f"{scratch_dir}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n" * (name != "b.csv"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = feeds.read_feed_files(spark, f"{scratch_dir}/*.csv")
        got = read.collect()
        assert read.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    found = {(os.path.basename(r.file_name), r.line_no): r.line for r in got}
    assert len(found) == len(got)
    assert found == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}
