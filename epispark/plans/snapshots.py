"""Snapshot jobs: landing, the daily ETL and its reports.

`run_snapshot_etl` is the whole daily job: one scan of the landed JSON, one
explode of the country map and one of the data arrays, version resolution,
then the write of the daily metrics table (replaced whole; left in place
when no row results) and of its per-country summary, computed from the
written Parquet rather than from the JSON again.  Errors propagate: a run
that fails is reported as failed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epispark.operators import snapshots as ops
from epispark.operators.cases import published_reports, to_case_records
from epispark.session import new_run_dir
from epispark.sources import feeds as feed_sources
from epispark.sources import sinks
from epispark.sources import snapshots as snap_sources
from epispark.sources.tables import read_feed_lines, read_snapshot_files, scan_metrics


@dataclass
class EtlResult:
    rows_written: int
    metrics: DataFrame | None
    summary: DataFrame | None
    load_counts: DataFrame | None


def run_snapshot_etl(
    spark: SparkSession,
    snapshots: DataFrame,
    warehouse_dir: str,
    metrics_table: str = "daily_metrics",
    summary_table: str = "country_summary",
    codes: list[str] | None = None,
    dedupe: bool = True,
) -> EtlResult:
    """Flatten landed snapshots into `metrics_table` and summarise them into
    `summary_table`.  With no resulting row both tables stay as they were."""
    # Sorted within each task's output by (country, date): Parquet row-group
    # statistics then let country and date filters skip most of the table.
    metrics = ops.daily_metrics(snapshots, codes=codes, dedupe=dedupe).sortWithinPartitions("country", "date")
    rows = sinks.replace_table(spark, metrics, metrics_table, warehouse_dir)
    if rows == 0:
        return EtlResult(0, None, None, None)
    written = scan_metrics(spark, metrics_table)
    sinks.replace_table(spark, ops.country_summary(written), summary_table, warehouse_dir)
    return EtlResult(rows, written, spark.table(summary_table), ops.load_counts(written))


def snapshot_etl(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the daily ETL over every landed snapshot and return the written
    daily metrics table."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    result = run_snapshot_etl(spark, read_snapshot_files(spark, tables_dir), root)
    if result.metrics is None:
        return ops.daily_metrics(read_snapshot_files(spark, tables_dir)).limit(0)
    return result.metrics


def snapshot_country_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.discover_countries(read_snapshot_files(spark, tables_dir))


SNAPSHOT_COUNTRY_KEYS_SQL = """
SELECT DISTINCT snapshot_date, k AS country
FROM (SELECT snapshot_date, unnest(json_keys(body)) AS k FROM snapshot_files)
WHERE regexp_full_match(k, '[A-Z]{3}')
"""


def snapshot_points_all_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.points_all_versions(read_snapshot_files(spark, tables_dir))


def snapshot_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ETL's per-country summary, parsing only the fields it needs."""
    metrics = ops.daily_metrics(read_snapshot_files(spark, tables_dir), metrics=["confirmed_cases", "deaths"])
    return ops.country_summary(metrics)


def snapshot_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ETL's row counts per country and overall, parsing only dates."""
    return ops.load_counts(ops.daily_metrics(read_snapshot_files(spark, tables_dir), metrics=[]))


def continent_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases and deaths per continent from the landed snapshots."""
    return ops.continent_daily_metrics(read_snapshot_files(spark, tables_dir))


def snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that each download revised, filled in late or withdrew."""
    path = f"{new_run_dir(spark, 'snapshot-points')}/points"
    ops.dated_points(read_snapshot_files(spark, tables_dir)).write.parquet(path)
    return ops.revisions(spark.read.parquet(path))


def warehouse_case_reports(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the daily ETL and publish the dashboard's case lists from the
    metrics table that it wrote."""
    return published_reports(to_case_records(snapshot_etl(spark, tables_dir, warehouse_dir)))


def land_snapshots(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Land every snapshot file into a store partitioned by source and
    download date and return the store's contents."""
    path = store or new_run_dir(spark, "landing")
    snap_sources.land_snapshots(read_snapshot_files(spark, tables_dir), path)
    return snap_sources.read_landed(spark, path)


def ingest_all_feeds(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Land the snapshot feed and the three CSV feeds; one report row per
    feed."""
    root = store_root or new_run_dir(spark, "landing")
    feeds = [snap_sources_feed(spark, tables_dir)] + feed_sources.line_feeds(lambda: read_feed_lines(spark, tables_dir))
    return feed_sources.ingest_sources(spark, feeds, root)


def snap_sources_feed(spark: SparkSession, tables_dir: str) -> feed_sources.Feed:
    return feed_sources.snapshot_feed(lambda: read_snapshot_files(spark, tables_dir))
