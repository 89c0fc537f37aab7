"""Cases in which rows, digits or whole loads could get lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas
from epispark.functions.columns import number_as, rounded_percent
from epispark.operators.feeds import parse_lines
from epispark.plans import feeds
from epispark.sources import sinks
from epispark.streaming import feeds as feed_stream
from epispark.streaming.messages import parse_messages


def test_percentages_round_exact_ties_up(spark):
    df = spark.range(0, 20_001, 1).select(F.col("id").alias("n"), F.lit(20_000).cast("long").alias("whole"))
    got = {r.n: r.p for r in df.select("n", rounded_percent(F.col("n"), F.col("whole")).alias("p")).collect()}
    assert all(round(got[n] * 100) == (n + 1) // 2 for n in got)
    assert spark.range(1).select(rounded_percent(F.lit(1), F.lit(0))).first()[0] is None


def test_only_json_numbers_are_numbers(spark):
    df = spark.createDataFrame([("5d",), ("NaN",), ("9007199254740993",), ("130.0",), ("-9.9",), ("1.3e2",)], ["s"])
    got = [tuple(r) for r in df.select(number_as("s", T.LongType()), number_as("s", T.DoubleType())).collect()]
    assert got[:2] == [(None, None)] * 2
    assert [r[0] for r in got[2:]] == [9007199254740993, 130, -9, 130]


def test_a_line_of_quotes_is_set_aside_and_its_neighbours_load(spark):
    rows = [("cdc/2021-03-10/a.csv", 2, "2021-03-09,Ohio,5,1"), ("cdc/2021-03-10/a.csv", 3, '"a",' * 50_000)]
    got = {r.line_no: r.reason for r in parse_lines(spark.createDataFrame(rows, schemas.FEED_LINES_SCHEMA)).collect()}
    assert got == {2: None, 3: "field_count"}


def test_loads_within_one_second_are_both_kept(spark, scratch_dir):
    now = dt.datetime(2023, 3, 10)
    for number, name in enumerate(("Ohio", "Utah")):
        lines = spark.createDataFrame([(f"cdc/2021-03-10/{number}.csv", 2, f"2021-03-09,{name},5,1")], schemas.FEED_LINES_SCHEMA)
        feeds.run_feed_load(spark, lines, f"{scratch_dir}/store", f"{scratch_dir}/rejects", now, load_id=name)
    store = sinks.read_store(spark, f"{scratch_dir}/store", schemas.CASE_RECORDS_SCHEMA)
    assert {r.state_province for r in store.collect()} == {"Ohio", "Utah"}


def test_a_feed_file_split_over_two_source_files_loads_whole(spark, scratch_dir):
    for number in (2, 3):
        row = ("cdc/2021-03-10/a.csv", number, f"2021-03-09,Ohio,{number},1")
        spark.createDataFrame([row], schemas.FEED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        loaded = feed_stream.stream_case_feeds(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
        assert loaded.count() == number - 1


def test_a_run_returns_what_it_wrote(spark, scratch_dir):
    sinks.replace_and_read(spark, spark.range(5), "t_written_check", scratch_dir)
    assert sinks.replace_and_read(spark, spark.range(0), "t_written_check", scratch_dir).count() == 0
    assert spark.table("t_written_check").count() == 5


def test_messages_by_type_and_validity(spark):
    # Made-up messages, most of them damaged on purpose.
    payloads = [
        '{"type":"case_update","country":"Chad","deaths":3}',
        '{"country":123,"state_province":true,"data_source":{"a":1},"deaths":4}',
        '{"deaths":1},{"deaths":2}',
        '[{"deaths":1}] trailing',
        '{"deaths":1}]',
        '{"deaths":1},"w":{"deaths":2}',
        '["{\\"deaths\\":1}",{"deaths":5},7]',
        ' {"deaths":1}',
        "ping",
    ]
    rows = [(dt.datetime(2023, 1, 1), "c", p) for p in payloads]
    got = parse_messages(spark.createDataFrame(rows, schemas.FEED_MESSAGES_SCHEMA)).collect()
    assert [(r.country, r.state_province, r.data_source, r.deaths) for r in got] == [
        ("Chad", None, None, 3), (None, None, None, 4), (None, None, None, 5),
    ]


def test_counts_of_messages_are_whole_numbers(spark):
    # Made-up messages: a count in many spellings, then rows without a payload or an object, and one that comes twice.
    spellings = {
        "7": 7, "-7": -7, "12.0": 12, "12.5": None, "1e2": None, '"5"': None, "true": None, "null": None, "{}": None,
        "9223372036854775807": 2**63 - 1, "9223372036854775808": None,
    }
    payloads = [f'{{"deaths":{spelling}}}' for spelling in spellings] + [None, "", "[]", "[null,[]]"] + ['[{},{"type":"a"}]'] * 2
    rows = [(None, str(i), p) for i, p in enumerate(payloads)]
    got = parse_messages(spark.createDataFrame(rows, schemas.FEED_MESSAGES_SCHEMA).coalesce(1)).collect()
    assert [r.deaths for r in got] == [*spellings.values()] + [None] * 4
    assert [r.type for r in got][len(spellings):] == [None, "a"] * 2
