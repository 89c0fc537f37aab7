"""Readers of the stored tables.

Each store is a Parquet table; readers return it conformed to the schema
the operators expect, so a store written by an older job with a missing
column still reads (the column comes back null) and column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the schema's columns in order, casting each and adding
    absent ones as typed nulls."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform(df, schema) if schema is not None else df


def read_case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_records", schemas.CASE_RECORDS_SCHEMA)


def read_patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patient_records", schemas.PATIENT_RECORDS_SCHEMA)


def read_mortality_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mortality_analysis", schemas.MORTALITY_ANALYSIS_SCHEMA)


def read_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_files", schemas.SNAPSHOT_FILES_SCHEMA)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines", schemas.FEED_LINES_SCHEMA)


def read_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages", schemas.FEED_MESSAGES_SCHEMA)


def read_treatment_pauses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "treatment_pauses", schemas.TREATMENT_PAUSES_SCHEMA)


def scan_metrics(spark: SparkSession, table: str = "daily_metrics") -> DataFrame:
    """The daily metrics table from the catalog, in its 51-column shape."""
    return conform(spark.table(table), schemas.DAILY_METRICS_SCHEMA)


def scan_patients(spark: SparkSession, table: str) -> DataFrame:
    """Every stored patient row from a catalog table, in the registry shape."""
    return conform(spark.table(table), schemas.PATIENT_RECORDS_SCHEMA)


def scan_analyses(spark: SparkSession, table: str) -> DataFrame:
    """Every stored analysis row from a catalog table, in the analysis shape."""
    return conform(spark.table(table), schemas.MORTALITY_ANALYSIS_SCHEMA)
