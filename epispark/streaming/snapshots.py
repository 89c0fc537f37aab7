"""Flatten snapshot files incrementally as they arrive.

Each micro-batch parses only the files it received and adds their points to a
versioned table, which keeps the newest download's point of every country and
day.  A download may therefore arrive in any number of batches, in any order and
more than once; the result equals the batch job over the same files.  The job
keeps no streaming state: a later download may revise any past day, so a
watermark on the data date would drop corrections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas
from epispark.functions.columns import iso_date
from epispark.operators import snapshots as ops
from epispark.sources.versions import VersionedTable
from epispark.streaming.common import file_stream, run_until_caught_up

VERSION_FIELDS = [
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("pos", T.IntegerType()),
]
POINT_SCHEMA = T.StructType([*schemas.DAILY_METRICS_SCHEMA.fields, *VERSION_FIELDS])


def points_table(spark: SparkSession, root: str, schema: T.StructType = POINT_SCHEMA) -> VersionedTable:
    """The newest download's points, with the version each comes from."""
    return VersionedTable(spark, f"{root.rstrip('/')}/points", schema, lambda rows: ops.dedupe_snapshots(rows, keep_version=True))


def batch_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """What is done with each micro-batch of snapshot files."""
    points = points_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        points.add(ops.flatten_snapshots(batch), batch_id)

    return handle


def _start(spark: SparkSession, files: DataFrame, root: str):
    return (
        files.writeStream.foreachBatch(batch_handler(spark, root))
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def start_snapshot_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    """Start the stream over the snapshot files under `source` (a folder or
    glob of Parquet files with file_name, source, snapshot_date, body)."""
    return _start(spark, file_stream(spark, source, schemas.SNAPSHOT_FILES_SCHEMA, max_files_per_trigger), root)


def current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily metrics table as of the last processed batch."""
    return points_table(spark, root).read().select(schemas.DAILY_METRICS_SCHEMA.fieldNames())


def stream_snapshots(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every snapshot file not yet seen, then return the current
    daily metrics table."""
    run_until_caught_up(start_snapshot_stream(spark, source, root, max_files_per_trigger))
    return current_metrics(spark, root)


def start_snapshot_file_stream(
    spark: SparkSession, directory: str, root: str, source: str = schemas.OWID_SOURCE,
    max_files_per_trigger: int | None = None,
):
    """Stream raw JSON snapshot files as they land under `directory`, laid
    out as <yyyy-MM-dd>/<file>.json (one file per row, read whole; the
    download date is the folder's date), with the same batch handling as
    the table stream."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.col("_metadata.file_path")
    files = reader.text(f"{directory.rstrip('/')}/*/*.json", wholetext=True).select(
        path.alias("file_name"),
        F.lit(source).alias("source"),
        iso_date(F.regexp_extract(path, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("snapshot_date"),
        F.col("value").alias("body"),
    )
    return _start(spark, files, root)
