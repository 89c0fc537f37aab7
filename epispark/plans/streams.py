"""Streaming jobs over a folder of tables.

Each function streams one stored table as a file source (the table's files
are the arriving files), runs until it has caught up (`availableNow`) and
returns the job's current result.  Output and checkpoint live in a fresh
folder under the session's shared folder unless `root` is given; giving
the same `root` again resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epispark.session import new_run_dir
from epispark.sources.tables import read_case_records, table_path
from epispark.streaming import case_board, country_summary, feeds, live_stats, messages, patients, snapshots
from epispark.streaming.common import single_file_glob


def _source(tables_dir: str, table: str) -> str:
    return single_file_glob(table_path(tables_dir, table))


def stream_snapshots(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return snapshots.stream_snapshots(
        spark, _source(tables_dir, "snapshot_files"), root or new_run_dir(spark, "stream_snapshots")
    )


def stream_live_stats(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return live_stats.stream_live_stats(
        spark, _source(tables_dir, "case_records"), root or new_run_dir(spark, "stream_live_stats")
    )


def stream_feed_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return messages.stream_feed_messages(
        spark, _source(tables_dir, "feed_messages"), root or new_run_dir(spark, "stream_feed_messages")
    )


def stream_case_feeds(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return feeds.stream_case_feeds(
        spark, _source(tables_dir, "feed_lines"), root or new_run_dir(spark, "stream_case_feeds")
    )


def stream_patient_latest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return patients.stream_patient_latest(
        spark, _source(tables_dir, "patient_records"), root or new_run_dir(spark, "stream_patient_latest")
    )


def stream_case_board(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return case_board.stream_case_board(
        spark,
        _source(tables_dir, "feed_messages"),
        read_case_records(spark, tables_dir),
        root or new_run_dir(spark, "stream_case_board"),
    )


def stream_country_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return country_summary.stream_country_summary(
        spark, _source(tables_dir, "snapshot_files"), root or new_run_dir(spark, "stream_country_summary")
    )
