"""Feed files and the daily ingest of every registered feed.

CSV feed files become rows of (file_name, line_no, line); the line parser in
`epispark.operators.feeds` works on that shape whether the lines come from
files on storage or from a table of received lines.

The ingest lands every registered feed's files unchanged under source and
date.  A feed that fails is reported and the others go on; the run raises
only when no feed succeeds.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark.operators.feeds import LAYOUTS, file_date
from epispark.sources.sinks import land_partitions


def read_feed_files(spark: SparkSession, glob: str, root: str = "") -> DataFrame:
    """Read CSV feed files into (file_name, line_no, line); file_name is the
    path relative to `root` when given.

    Large files are read in blocks by several tasks.  A line's number is its
    place in its block plus the lines of the blocks before it, which a first
    scan counts.  Only a newline ends a line, so carriage returns stay."""
    path = F.col("_metadata.file_path")
    name = F.regexp_replace(path, "^" + root.rstrip("/") + "/", "") if root else path
    lines = spark.read.text(glob, lineSep="\n").select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        # Rises by one with every line of a block, as a task reads blocks one after the other.
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    numbered = lines.join(before, ["file_name", "block"])
    return numbered.select("file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def read_feed_csv(spark: SparkSession, glob: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Read one feed's CSV files (feed is who, cdc or jhu) into case rows
    and set-aside lines: (rows, rejects)."""
    from epispark.operators.feeds import parse_lines
    from epispark import schemas

    parsed = parse_lines(read_feed_files(spark, glob), feed)
    rows = parsed.filter(F.col("reason").isNull()).select(schemas.FEED_CASE_COLUMNS)
    rejects = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, rejects


def read_who_csv(spark: SparkSession, glob: str) -> DataFrame:
    """WHO files: date, country, newCases, cumulativeCases, newDeaths,
    cumulativeDeaths."""
    return read_feed_csv(spark, glob, "who")[0]


def read_cdc_csv(spark: SparkSession, glob: str) -> DataFrame:
    """CDC files: date, state, cases, deaths (country United States)."""
    return read_feed_csv(spark, glob, "cdc")[0]


def read_jhu_csv(spark: SparkSession, glob: str) -> DataFrame:
    """Johns Hopkins files: date, country, state, confirmed, deaths,
    recovered."""
    return read_feed_csv(spark, glob, "jhu")[0]


@dataclass(frozen=True)
class Feed:
    """A registered feed: its name and how to produce its files as rows
    with `source`, `snapshot_date`, `file_name` and the file's content
    columns."""

    name: str
    files: Callable[[], DataFrame]


def snapshot_feed(snapshots: Callable[[], DataFrame], name: str = "our_world_in_data") -> Feed:
    def files() -> DataFrame:
        return snapshots().select(
            F.lit(name).alias("source"), "snapshot_date", "file_name", F.col("body").alias("value")
        )

    return Feed(name, files)


def line_feeds(lines: Callable[[], DataFrame]) -> list[Feed]:
    """One feed per CSV layout, taking the lines of files under its
    prefix; the date is the one in the file's path."""
    feeds = []
    for lay in LAYOUTS:
        def files(lay=lay) -> DataFrame:
            return (
                lines()
                .filter(F.col("file_name").startswith(lay.prefix + "/"))
                .select(
                    F.lit(lay.source).alias("source"),
                    file_date(F.col("file_name")).alias("snapshot_date"),
                    "file_name",
                    "line_no",
                    "line",
                )
            )

        feeds.append(Feed(lay.source, files))
    return feeds


MAX_FEEDS_AT_ONCE = 8

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def ingest_sources(spark: SparkSession, feeds: list[Feed], store_root: str) -> DataFrame:
    """Land each feed under `store_root/<feed>` partitioned by source and
    date, all feeds at the same time.  Returns one report row per feed: source,
    ok, rows (distinct files landed), error."""

    def land(feed: Feed) -> tuple:
        store = f"{store_root.rstrip('/')}/{feed.name.replace(' ', '_').lower()}"
        try:
            landed = land_partitions(feed.files(), store, ["source", "snapshot_date"], spread_by=["file_name"])
        except Exception as exc:  # a failing feed must not stop the others
            return feed.name, False, None, f"{type(exc).__name__}: {exc}"
        return feed.name, True, landed, None

    with ThreadPoolExecutor(max_workers=max(1, min(len(feeds), MAX_FEEDS_AT_ONCE))) as pool:
        report = list(pool.map(land, feeds))
    if not any(ok for _, ok, _, _ in report):
        raise RuntimeError("every feed failed: " + "; ".join(f"{s}: {e}" for s, _, _, e in report))
    return spark.createDataFrame(report, REPORT_SCHEMA)
