"""Keep the conformed latest version of every patient current.

Each micro-batch normalises the extracts it received and keeps, per
patient, the greatest version within the batch (the same whole-row rule as
`prepare_patients`).  A versioned table settles the winners of several batches
with the same rule, so a late older version never replaces a newer one, and the
result equals the batch job over all rows read.  The table rewrites itself now
and then, so it grows with the patients and not with the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epispark import schemas
from epispark.operators.patients import latest_versions, prepare_patients
from epispark.sources.versions import VersionedTable
from epispark.streaming.common import file_stream, run_until_caught_up


def registry(spark: SparkSession, root: str) -> VersionedTable:
    """The latest version of every patient."""
    return VersionedTable(spark, f"{root.rstrip('/')}/patients", schemas.PATIENT_RECORDS_SCHEMA, latest_versions)


def start_patient_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    stream, patients = file_stream(spark, source, schemas.PATIENT_RECORDS_SCHEMA, max_files_per_trigger), registry(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        patients.add(prepare_patients(batch), batch_id)

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_patients(spark: SparkSession, root: str) -> DataFrame:
    return registry(spark, root).read()


def stream_patient_latest(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    run_until_caught_up(start_patient_stream(spark, source, root, max_files_per_trigger))
    return current_patients(spark, root)
