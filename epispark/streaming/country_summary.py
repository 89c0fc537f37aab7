"""Keep the per-country summary current as snapshot downloads arrive.

Downloads repeat the full history and revise recent days.  Each micro-batch is
compared with the points stored so far, and only days that change are passed on:
the old figures are taken out of the country's counts and sums, and the new ones
are added.  A maximum cannot be lowered that way, so it is looked up again, and
only for countries whose greatest figure was taken out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas
from epispark.operators import snapshots as ops
from epispark.sources.versions import VersionedTable
from epispark.streaming.common import file_stream, run_until_caught_up
from epispark.streaming.snapshots import VERSION_FIELDS, points_table

SUMS = {"new_cases": "total_new_cases", "new_deaths": "total_new_deaths"}
MAXIMA = {"confirmed_cases": "max_confirmed_cases", "deaths": "max_deaths"}
FIGURES = [*MAXIMA, *SUMS]
POINT_SCHEMA = T.StructType(
    [f for f in schemas.DAILY_METRICS_SCHEMA.fields if f.name in ("date", "country", "data_source", *FIGURES)] + VERSION_FIELDS
)
SUMMARY_COLUMNS = ["country", "total_records", *MAXIMA.values(), "latest_date", *SUMS.values()]
# Beside the summary: how many figures each sum is of (none makes it null), and the batch.
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("latest_date", T.DateType())]
    + [T.StructField(n, T.LongType()) for n in ("total_records", *MAXIMA.values(), *SUMS.values(), *(f"n_{c}" for c in SUMS), "batch")]
)


def summary_table(spark: SparkSession, root: str) -> VersionedTable:
    """Each country's summary as of the last batch that changed it."""
    values = [f for f in SUMMARY_SCHEMA.fieldNames() if f != "country"]

    def last(rows: DataFrame) -> DataFrame:
        return rows.groupBy("country").agg(F.max_by(F.struct(*values), "batch").alias("r")).select("country", "r.*")

    return VersionedTable(spark, f"{root.rstrip('/')}/summary", SUMMARY_SCHEMA, last, fan_in=1)


def changed_figures(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """One row for every figure set that enters (sign 1) or leaves (sign -1) the
    table when `incoming` points meet the `stored` ones: country, date, sign and
    the figures."""
    version = F.struct(*ops.VERSION_COLUMNS)
    # A point without a date is a day of its own, known by its version.
    day = F.coalesce(F.col("date").cast("string"), F.to_json(version))
    old = stored.select("country", day.alias("day"), F.struct("date", *FIGURES).alias("old"), version.alias("old_version"))
    new = incoming.select("country", day.alias("day"), F.struct("date", *FIGURES).alias("new"), version.alias("version"))
    changed = new.join(old, ["country", "day"], "left").where(
        F.col("old").isNull() | ((F.col("version") > F.col("old_version")) & ~F.col("new").eqNullSafe(F.col("old")))
    )
    signed = [F.when(F.col(side).isNotNull(), F.struct(F.lit(sign).alias("sign"), F.col(side).alias("point"))) for side, sign in (("new", 1), ("old", -1))]
    return changed.select("country", F.inline(F.array_compact(F.array(*signed)))).select("country", "sign", "point.*")


def _summary_after(changes: DataFrame, summary: DataFrame, points: DataFrame, batch_id: int) -> DataFrame:
    """New summary rows of the countries that `changes` touch."""
    entered, left = F.col("sign") == 1, F.col("sign") == -1
    delta = changes.groupBy("country").agg(
        F.sum("sign").alias("d_records"),
        F.max("date").alias("d_date"),
        *[F.sum(F.col("sign") * F.col(c)).alias(f"d_{c}") for c in SUMS],
        *[F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))).alias(f"dn_{c}") for c in SUMS],
        *[F.max(F.when(entered, F.col(c))).alias(f"in_{c}") for c in MAXIMA],
        *[F.max(F.when(left, F.col(c))).alias(f"out_{c}") for c in MAXIMA],
    )
    both = delta.join(summary, "country", "left")
    lowered = F.lit(False)
    for c, name in MAXIMA.items():
        out_of_top = (F.col(f"out_{c}") == F.col(name)) & (F.coalesce(f"in_{c}", F.col(name) - 1) < F.col(name))
        lowered = lowered | F.coalesce(out_of_top, F.lit(False))
    both = both.withColumn("lowered", lowered)
    again = (
        points.join(both.where("lowered").select("country"), "country", "left_semi")
        .groupBy("country")
        .agg(*[F.max(c).alias(f"top_{c}") for c in MAXIMA])
    )

    def added(old: str, change: str) -> F.Column:
        return F.coalesce(old, F.lit(0)) + F.coalesce(change, F.lit(0))

    counts = {f"n_{c}": added(f"n_{c}", f"dn_{c}") for c in SUMS}
    return both.join(again, "country", "left").select(
        "country",
        F.greatest("latest_date", "d_date").alias("latest_date"),
        added("total_records", "d_records").alias("total_records"),
        *[F.when(F.col("lowered"), F.col(f"top_{c}")).otherwise(F.greatest(name, f"in_{c}")).alias(name) for c, name in MAXIMA.items()],
        *[F.when(counts[f"n_{c}"] > 0, added(name, f"d_{c}")).alias(name) for c, name in SUMS.items()],
        *[column.alias(name) for name, column in counts.items()],
        F.lit(batch_id).cast("long").alias("batch"),
    )


def batch_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """What is done with each micro-batch of snapshot files."""
    points, summary = points_table(spark, root, POINT_SCHEMA), summary_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = points.add(ops.flatten_snapshots(batch, metrics=FIGURES), batch_id)
        changes = changed_figures(incoming, points.read(below=batch_id))
        summary.add(_summary_after(changes, summary.read(below=batch_id), points.read(), batch_id), batch_id)

    return handle


def start_country_summary_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    return (
        file_stream(spark, source, schemas.SNAPSHOT_FILES_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(batch_handler(spark, root))
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per country, as of the last processed batch."""
    return summary_table(spark, root).read().select(SUMMARY_COLUMNS)


def stream_country_summary(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    run_until_caught_up(start_country_summary_stream(spark, source, root, max_files_per_trigger))
    return current_summary(spark, root)
