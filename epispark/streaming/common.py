"""Shared pieces of the streaming jobs.

Every job reads a file source, keeps its progress in a checkpoint folder and
writes its output so that replaying a micro-batch (after a failure between
the write and the checkpoint commit) leaves the output unchanged: per-batch
outputs go to a folder named by the batch id and are overwritten on replay,
and partitioned outputs use dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over a folder or glob; each file is read once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file or folder, so a single table file can
    feed a file stream source (which needs a folder or a pattern)."""
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish, however long its first
    catch-up takes; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch_folder(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output to root/batch_id=<id>, replacing any
    earlier attempt at the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All per-batch outputs under root, with their batch_id; empty (with
    the schema) before the first batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def without_batch(df: DataFrame) -> DataFrame:
    return df.drop("batch_id")


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the greatest batch_id present."""
    last = df.select(F.max("batch_id")).scalar()
    return df.filter(F.col("batch_id") == last)
