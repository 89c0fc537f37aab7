"""Parse live update messages into case-update rows.

A payload is parsed only if its first character is '{' or '[' (no
trimming) and the whole text is one JSON value.  Each object, alone or in an
array, is a row: a field of the wrong type nulls only that field, a broken
payload yields no row and never stops the stream.  The job is stateless; the file
sink's commit log makes a replayed batch write nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas
from epispark.functions.columns import iso_date
from epispark.streaming.common import file_stream, run_until_caught_up

MESSAGE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("connection_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state_province", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("confirmed_cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("recovered", T.LongType()),
    ]
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages (received_at, connection_id, payload) to one row per object
    in each parseable payload."""
    payload = F.col("payload")
    # The parser ignores what follows a value.  Only a single value is valid
    # both as the one member of an object and as the one element of an array.
    member = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    value = F.when(element.isNotNull(), member)
    fields = f"struct<{', '.join(f'{name}: variant' for name in schemas.MESSAGE_SCHEMA.fieldNames())}>"
    # What is not an object becomes null.  The payload is parsed inside `explode`,
    # because filters on a column computed before it would parse it again.
    objects = F.when(payload.startswith("["), F.try_variant_get(value, "$.v", f"array<{fields}>")).otherwise(
        F.array(F.try_variant_get(value, "$.v", fields))
    )
    parsed = (
        messages.filter(payload.startswith("{") | payload.startswith("["))
        .select("received_at", "connection_id", F.explode(objects).alias("m"))
        .filter(F.col("m").isNotNull())
    )

    def text(name: str) -> F.Column:
        """A text field; numbers, objects and the like are not text."""
        return F.when(F.schema_of_variant(f"m.{name}") == "STRING", F.col(f"m.{name}").cast("string"))

    def count(name: str) -> F.Column:
        """A whole number; text is none, even if it holds digits."""
        number = F.when(F.schema_of_variant(f"m.{name}") != "STRING", F.col(f"m.{name}").cast("string"))
        return number.try_cast("bigint").alias(name)

    return parsed.select(
        "received_at",
        "connection_id",
        text("type").alias("type"),
        text("country").alias("country"),
        text("state_province").alias("state_province"),
        text("data_source").alias("data_source"),
        iso_date(text("date")).alias("date"),
        count("confirmed_cases"),
        count("deaths"),
        count("new_cases"),
        count("recovered"),
    )


def start_message_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    root = root.rstrip("/")
    stream = file_stream(spark, source, schemas.FEED_MESSAGES_SCHEMA, max_files_per_trigger)
    return (
        parse_messages(stream)
        .writeStream.format("parquet")
        .option("path", f"{root}/rows")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Rows written so far; the file sink's log lists only committed files."""
    path = f"{root.rstrip('/')}/rows"
    try:
        return spark.read.schema(MESSAGE_ROW_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], MESSAGE_ROW_SCHEMA)
        raise


def stream_feed_messages(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    run_until_caught_up(start_message_stream(spark, source, root, max_files_per_trigger))
    return parsed_messages(spark, root)
