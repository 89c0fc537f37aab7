"""CSV feed jobs: load the feeds into case rows, quarantine bad lines, and
merge parsed rows into the case store."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark import schemas
from epispark.operators import feeds as ops
from epispark.operators import upsert
from epispark.operators.stamping import with_fresh_ids
from epispark.operators.upsert import merge_resolved, resolve_incoming
from epispark.session import new_run_dir, shared_dir
from epispark.sources import sinks
from epispark.sources.tables import read_case_records, read_feed_lines

# The time stamped on merged rows when the caller gives none: a fixed
# instant keeps a rerun of the same merge from changing anything.
DEFAULT_MERGE_TIME = dt.datetime(2023, 3, 10, 0, 0, 0)


def load_case_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.load_case_feeds(read_feed_lines(spark, tables_dir))


def reject_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reject_feed_lines(read_feed_lines(spark, tables_dir))


def run_feed_load(
    spark: SparkSession,
    lines: DataFrame,
    store_path: str,
    rejects_path: str,
    now: dt.datetime,
    load_id: str | None = None,
) -> tuple[int, int]:
    """Load valid feed rows into the case store at `store_path` with new ids
    and insert stamps, and quarantine invalid lines with their reason at
    `rejects_path`.  Each load writes its own folder, named by `load_id` (by
    default from `now`), so a rerun of a failed or repeated load replaces its
    own rows instead of adding them twice.  The parse is checkpointed once and reused by both
    writes.  The store is not de-duplicated here; `upsert_case_records`
    merges instead."""
    load_id = load_id or sinks.load_id_of(now)
    shared_dir(spark)
    parsed = ops.parse_lines(lines).checkpoint(eager=True)
    base = sinks.max_id(spark, store_path, schemas.CASE_RECORDS_SCHEMA)
    now_lit = F.lit(now).cast("timestamp_ntz")
    valid = parsed.filter(F.col("reason").isNull())
    rows = with_fresh_ids(valid, ["file_name", "line_no"], base).select(
        "id",
        *[F.col(c) for c in schemas.FEED_CASE_COLUMNS],
        now_lit.alias("created_at"),
        now_lit.alias("updated_at"),
    ).select(schemas.CASE_COLUMNS)
    rejects = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    appended = sinks.write_load(rows, store_path, load_id)
    rejected = sinks.write_load(rejects, rejects_path, load_id)
    return appended, rejected


def load_case_feeds_job(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, now: dt.datetime | None = None, load_id: str | None = None
) -> DataFrame:
    """Run the feed load into a case store and a quarantine under
    `warehouse_dir` (a fresh folder by default) and return the case rows
    of this load, without the store-managed id and stamps."""
    root = warehouse_dir or new_run_dir(spark, "feed_load")
    stamp = now or dt.datetime.now().replace(microsecond=0)
    load_id = load_id or uuid.uuid4().hex
    lines = read_feed_lines(spark, tables_dir)
    run_feed_load(spark, lines, f"{root}/case_store", f"{root}/feed_rejects", stamp, load_id)
    loaded = spark.read.schema(schemas.CASE_RECORDS_SCHEMA).parquet(sinks.load_folder(f"{root}/case_store", load_id))
    return loaded.select(schemas.FEED_CASE_COLUMNS)


def upsert_case_records(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime = DEFAULT_MERGE_TIME,
    warehouse_dir: str | None = None,
    table: str = "case_records_merged",
) -> DataFrame:
    """Merge the parsed feeds into the case store and write the result as a
    new version of `table`; returns the written version.  The resolved
    incoming rows are checkpointed once, so the feed files are parsed once
    although the merge reads them twice."""
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    shared_dir(spark)
    incoming = resolve_incoming(ops.feed_rows_with_version(read_feed_lines(spark, tables_dir))).checkpoint(eager=True)
    merged = merge_resolved(read_case_records(spark, tables_dir), incoming, now)
    return sinks.replace_and_read(spark, merged.sortWithinPartitions("country", "date"), table, root)


def feed_vs_store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the parsed feeds would revise in the case store."""
    incoming = ops.feed_rows_with_version(read_feed_lines(spark, tables_dir))
    return upsert.feed_vs_store_drift(read_case_records(spark, tables_dir), incoming)
