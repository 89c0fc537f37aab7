"""Snapshot files: read them from storage, land them, read the landed store.

A snapshot file is one JSON object; it cannot be split, so each file is one
row read whole (`wholetext`).  Parallelism comes from many files: feeds are
sharded into files by groups of countries, and the flattening repartitions
after the first explode.  The landed store keeps every file unchanged,
partitioned by source and download date; landing a day again replaces that
day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark.functions.columns import iso_date
from epispark.sources.sinks import land_partitions

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)
LANDED_COLUMNS = ["file_name", "source", "snapshot_date", "value"]


def read_snapshot_glob(spark: SparkSession, glob: str, source: str = "our_world_in_data") -> DataFrame:
    """Read raw JSON snapshot files matching a glob, one row per file, with
    the download date taken from a yyyy-MM-dd in the path."""
    raw = spark.read.text(glob, wholetext=True)
    path = F.col("_metadata.file_path")
    return raw.select(
        path.alias("file_name"),
        F.lit(source).alias("source"),
        iso_date(F.regexp_extract(path, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("snapshot_date"),
        F.col("value").alias("body"),
    )


def land_snapshots(snapshots: DataFrame, store: str) -> None:
    """Store each file unchanged under (source, snapshot_date), replacing an
    earlier landing of the same day and leaving other days untouched."""
    landed = snapshots.select("file_name", F.col("body").alias("value"), "source", "snapshot_date")
    land_partitions(landed, store, ["source", "snapshot_date"], spread_by=["file_name"])


def read_landed(spark: SparkSession, store: str) -> DataFrame:
    """The landed store: file_name, source, snapshot_date, value."""
    return spark.read.schema(LANDED_SCHEMA).parquet(store).select(LANDED_COLUMNS)


def landed_as_snapshots(landed: DataFrame) -> DataFrame:
    """Landed rows in the shape the flattening reads."""
    return landed.select("file_name", "source", "snapshot_date", F.col("value").alias("body"))
