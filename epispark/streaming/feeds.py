"""Load CSV feed files into case rows as they arrive.

The stream carries feed lines (file_name, line_no, line).  Each micro-batch
drops the lines already loaded by an earlier batch, parses the rest with the
batch parser and writes the valid rows, with ids and stamps, to the case store
and the rejected lines to the quarantine, in folders named by the batch id.  A
replayed batch overwrites its own folders and consults only what earlier batches
noted, so it produces the same output again.  A feed file's lines may arrive in
several source files and batches.

Loaded lines are noted by the day in their file's name, so that a batch reads
the notes of its own days only, and every batch notes the last id it gave out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas
from epispark.operators import feeds as ops
from epispark.operators.stamping import with_fresh_ids
from epispark.streaming.common import file_stream, read_batches, run_until_caught_up, without_batch, write_batch_folder

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
LEDGER_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("day", T.StringType())]
)
LAST_ID_SCHEMA = T.StructType([T.StructField("last_id", T.LongType())])


def _day() -> Column:
    """The day in a file's name, with a letter before it as it is never empty."""
    return F.concat(F.lit("d"), F.regexp_extract("file_name", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)).alias("day")


@dataclass(frozen=True)
class FeedStreamPaths:
    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def ledger(self) -> str:
        return f"{self.root}/lines"

    @property
    def last_ids(self) -> str:
        return f"{self.root}/last_ids"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _process_batch(spark: SparkSession, paths: FeedStreamPaths):
    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.select("loaded_at").first()
        if first is None:
            return
        loaded_at, before = F.lit(first.loaded_at), F.col("batch_id") < batch_id
        days = [row.day for row in batch.select(_day()).distinct().collect()]
        seen = read_batches(spark, paths.ledger, LEDGER_SCHEMA).filter(before & F.col("day").isin(days))
        noted = read_batches(spark, paths.last_ids, LAST_ID_SCHEMA).filter(before)
        last_id = noted.agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]
        fresh = batch.drop("loaded_at").join(seen.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        parsed = ops.parse_lines(fresh).persist()
        try:
            write_batch_folder(
                with_fresh_ids(parsed.filter(F.col("reason").isNull()), ["file_name", "line_no"], last_id)
                .withColumns({"created_at": loaded_at, "updated_at": loaded_at})
                .select(schemas.CASE_COLUMNS),
                paths.rows,
                batch_id,
            )
            write_batch_folder(
                parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                paths.rejects,
                batch_id,
            )
        finally:
            parsed.unpersist()
        loaded = read_batches(spark, paths.rows, schemas.CASE_RECORDS_SCHEMA).filter(F.col("batch_id") == batch_id)
        last = loaded.agg(F.coalesce(F.max("id"), F.lit(last_id)).alias("last_id"))
        write_batch_folder(last, paths.last_ids, batch_id)
        write_batch_folder(fresh.select("file_name", "line_no", _day()).distinct(), paths.ledger, batch_id, partition_by=["day"])

    return handle


def _stamped(lines: DataFrame) -> DataFrame:
    """Lines with the time of their micro-batch.  The stream keeps that time
    in its checkpoint, so a replayed batch stamps its rows alike."""
    return lines.withColumn("loaded_at", F.current_timestamp().cast("timestamp_ntz"))


def start_feed_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    paths = FeedStreamPaths(root.rstrip("/"))
    stream = file_stream(spark, source, schemas.FEED_LINES_SCHEMA, max_files_per_trigger)
    return (
        _stamped(stream).writeStream.foreachBatch(_process_batch(spark, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def case_store(spark: SparkSession, root: str) -> DataFrame:
    """The case store that the stream adds to, with ids and stamps."""
    return without_batch(read_batches(spark, FeedStreamPaths(root.rstrip("/")).rows, schemas.CASE_RECORDS_SCHEMA))


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The case rows loaded so far, without the store's own columns."""
    return case_store(spark, root).select(schemas.FEED_CASE_COLUMNS)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return without_batch(read_batches(spark, FeedStreamPaths(root.rstrip("/")).rejects, REJECT_SCHEMA))


def stream_case_feeds(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every feed line not yet seen; return all case rows loaded."""
    run_until_caught_up(start_feed_stream(spark, source, root, max_files_per_trigger))
    return loaded_rows(spark, root)


def start_feed_file_stream(
    spark: SparkSession, directory: str, root: str, max_files_per_trigger: int | None = None
):
    """Stream raw CSV feed files as they land under `directory` (laid out
    as <feed>/<yyyy-MM-dd>/<file>.csv).  Each file is read whole and split
    into numbered lines, so its header is known to be line 1; the batch
    handling is the same as for the table stream."""
    paths = FeedStreamPaths(root.rstrip("/"))
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = directory.rstrip("/")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"((?:who|cdc|jhu)/[^/]+/[^/]+)$", 1)
    lines = reader.text(f"{base}/*/*/*.csv", wholetext=True).select(
        name.alias("file_name"),
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)).alias("i", "line"),
    ).select("file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line")
    return (
        _stamped(lines).writeStream.foreachBatch(_process_batch(spark, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
