"""Keep every reporting series' newest figures current from live messages.

The board starts from the stored case records and takes in the update messages
of each micro-batch.  It holds one row per series, the one with the latest date,
whatever the order in which messages arrive.  A message on the date of a stored
row replaces it; of several messages for one date the later received counts.

The board is a versioned table that is rewritten with every batch: it has as
many rows as there are series, not as many as messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas
from epispark.operators.series import with_folded_names
from epispark.sources.versions import VersionedTable
from epispark.streaming.common import file_stream, run_until_caught_up
from epispark.streaming.messages import parse_messages

COUNTS = ["confirmed_cases", "deaths", "new_cases", "recovered"]
BOARD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in schemas.SERIES_KEYS]
    + [T.StructField("date", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in COUNTS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)
# What settles rows of one date: the stamp and id of a stored row, null for a message.
BOARD_ROW_SCHEMA = T.StructType(
    [*BOARD_SCHEMA.fields, T.StructField("updated_at", T.TimestampNTZType()), T.StructField("id", T.LongType())]
)


def newest_per_series(rows: DataFrame) -> DataFrame:
    """Each series' row with the latest date; on equal dates messages go
    before stored rows, then the later received and the greater counts, or the
    later updated and the greater id."""
    values = F.struct(*[c for c in rows.columns if c not in schemas.SERIES_KEYS])
    # Messages and stored rows each have an order of their own, so they are settled apart first.
    is_message = F.col("received_at").isNotNull()
    best = rows.groupBy(*schemas.SERIES_KEYS).agg(
        F.max_by(values, F.when(is_message, F.struct("date", "received_at", *COUNTS))).alias("message"),
        F.max_by(values, F.when(~is_message, F.struct("date", "updated_at", "id"))).alias("stored"),
    )
    take_stored = F.col("message").isNull() | (F.col("stored.date") > F.col("message.date"))
    row = F.when(take_stored, F.col("stored")).otherwise(F.col("message"))
    return best.select(*schemas.SERIES_KEYS, row.alias("row")).select(*schemas.SERIES_KEYS, "row.*")


def _board_rows(rows: DataFrame) -> DataFrame:
    """Rows with a country, a date and a case count, in the board's shape;
    columns that they lack are null."""
    present = set(rows.columns)
    usable = with_folded_names(rows).filter(
        F.col("country").isNotNull() & F.col("date").isNotNull() & F.col("confirmed_cases").isNotNull()
    )
    return usable.select(
        [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in BOARD_ROW_SCHEMA.fields]
    )


def board(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/board", BOARD_ROW_SCHEMA, newest_per_series, fan_in=1)


def start_case_board_stream(
    spark: SparkSession, source: str, cases: DataFrame, root: str, max_files_per_trigger: int | None = None
):
    """Start the stream over the message files under `source`.  A new board at
    `root` takes the stored `cases` as its first version; one that exists goes
    on from where it stopped."""
    table = board(spark, root)
    if not table.live_folders():
        table.add(_board_rows(cases), 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = parse_messages(batch).filter(F.col("type") == "case_update")
        table.add(_board_rows(updates), batch_id + 1)

    return (
        file_stream(spark, source, schemas.FEED_MESSAGES_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_board(spark: SparkSession, root: str) -> DataFrame:
    """One row per series, as of the last processed batch."""
    return board(spark, root).read().select(BOARD_SCHEMA.fieldNames())


def stream_case_board(
    spark: SparkSession, source: str, cases: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    run_until_caught_up(start_case_board_stream(spark, source, cases, root, max_files_per_trigger))
    return current_board(spark, root)
