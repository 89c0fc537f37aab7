"""Keep global live totals current from the case stream.

A streaming aggregation keeps, per reporting series (data_source, country,
state_province; null equal to null), the newest row with a case count:
latest date, then later updated_at, then greater id.  Its state holds one
row per series, bounded by the number of places and sources, not by the
rows streamed.  No watermark: a late row for an old date must still be
compared, and it simply loses to the newer one.  After every batch the
series table (complete output mode) is reduced to one row of totals and
written to a folder named by the batch id; the newest folder is the
current figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas
from epispark.functions.columns import rounded_percent
from epispark.streaming.common import file_stream, latest_batch, read_batches, run_until_caught_up, without_batch, write_batch_folder

STATS_SCHEMA = T.StructType(
    [
        T.StructField("total_cases", T.LongType()),
        T.StructField("total_deaths", T.LongType()),
        T.StructField("total_recovered", T.LongType()),
        T.StructField("total_active", T.LongType()),
        T.StructField("mortality_rate", T.DoubleType()),
    ]
)


def series_latest(cases: DataFrame) -> DataFrame:
    """Per series, the counts of its newest row with a case count (works on
    a batch or a streaming DataFrame)."""
    return (
        cases.filter(F.col("confirmed_cases").isNotNull())
        .groupBy(*schemas.SERIES_KEYS)
        .agg(
            F.max_by(
                F.struct("confirmed_cases", "deaths", "recovered", "active_cases"),
                F.struct("date", "updated_at", "id"),
            ).alias("r")
        )
    )


def totals_from_series(series: DataFrame) -> DataFrame:
    """One row of totals (null counts as 0) and the mortality rate rounded
    half up to 2 decimals, 0 when there are no cases."""
    sums = series.agg(
        *[
            F.coalesce(F.sum(f"r.{c}"), F.lit(0)).cast("bigint").alias(name)
            for c, name in (
                ("confirmed_cases", "total_cases"),
                ("deaths", "total_deaths"),
                ("recovered", "total_recovered"),
                ("active_cases", "total_active"),
            )
        ]
    )
    return sums.withColumn(
        "mortality_rate",
        F.when(F.col("total_cases") == 0, F.lit(0.0)).otherwise(
            rounded_percent(F.col("total_deaths"), F.col("total_cases"))
        ),
    )


def live_totals(cases: DataFrame) -> DataFrame:
    """The same figure computed in one batch query."""
    return totals_from_series(series_latest(cases))


def start_live_stats_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    root = root.rstrip("/")
    stream = file_stream(spark, source, schemas.CASE_RECORDS_SCHEMA, max_files_per_trigger)

    def handle(series: DataFrame, batch_id: int) -> None:
        write_batch_folder(totals_from_series(series), f"{root}/stats", batch_id)

    return (
        series_latest(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_stats(spark: SparkSession, root: str) -> DataFrame:
    return without_batch(latest_batch(read_batches(spark, f"{root.rstrip('/')}/stats", STATS_SCHEMA)))


def stream_live_stats(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_live_stats_stream(spark, source, root, max_files_per_trigger))
    return current_stats(spark, root)
