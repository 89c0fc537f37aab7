"""Parse the daily CSV case feeds (WHO, CDC, Johns Hopkins).

Input is one row per line of a feed file: file_name, line_no, line.  The
feed is the first path part of file_name (who, cdc, jhu).  Line 1 is the
header and is skipped, as are blank lines; a trailing carriage return is
dropped.  Fields are comma-separated with double-quote quoting; spaces
around a field are ignored and an empty field is null.

A line is valid when it has exactly the header's field count, its date is
yyyy-MM-dd and every count is empty or an integer.  Invalid lines are set
aside with the first reason that applies: field_count, bad_date,
bad_number.  Parsing is a single projection of built-in expressions, so a
file of any size is split across tasks like any other table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark import schemas
from epispark.functions.columns import INTEGER_PATTERN, iso_date

# Stands for a comma between fields while a line is split; a line that holds
# this control character itself gets too many fields and is set aside.
FIELD_MARK = "\x1f"


@dataclass(frozen=True)
class FeedLayout:
    """How one feed's fields map onto case columns."""

    prefix: str
    source: str
    header: tuple[str, ...]
    targets: tuple[str, ...]
    constants: tuple[tuple[str, str], ...] = ()

    @property
    def count_targets(self) -> list[str]:
        return [t for t in self.targets if t in schemas.CASE_COUNT_COLUMNS]


# Header fields of each feed and the case column each one fills, in order.
WHO = FeedLayout(
    "who", schemas.WHO_SOURCE,
    ("date", "country", "newCases", "cumulativeCases", "newDeaths", "cumulativeDeaths"),
    ("date", "country", "new_cases", "confirmed_cases", "new_deaths", "deaths"),
)
CDC = FeedLayout(
    "cdc", schemas.CDC_SOURCE,
    ("date", "state", "cases", "deaths"),
    ("date", "state_province", "confirmed_cases", "deaths"),
    (("country", "United States"),),
)
JHU = FeedLayout(
    "jhu", schemas.JHU_SOURCE,
    ("date", "country", "state", "confirmed", "deaths", "recovered"),
    ("date", "country", "state_province", "confirmed_cases", "deaths", "recovered"),
)
LAYOUTS = (WHO, CDC, JHU)


def feed_of(file_name: Column) -> Column:
    return F.split(file_name, "/", 2)[0]


def file_date(file_name: Column) -> Column:
    """The yyyy-MM-dd date in a feed file's path, e.g. who/2021-03-10/x.csv."""
    return iso_date(F.regexp_extract(file_name, r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Repeated (file_name, line_no) rows are one line."""
    return lines.groupBy("file_name", "line_no").agg(F.min("line").alias("line"))


def _split_fields(text: Column) -> Column:
    """The line's fields, each trimmed and unquoted once.  The line is cut at
    its double quotes; commas separate fields in every other part, counted
    from the end.  The cost grows with the length of the line."""

    def marked(parts: Column) -> Column:
        def mark(part: Column, i: Column) -> Column:
            outside = F.pmod(F.size(parts) - i, F.lit(2)) == 1
            return F.when(outside, F.replace(part, F.lit(","), F.lit(FIELD_MARK))).otherwise(part)

        return F.transform(parts, mark)

    joined = F.array_join(F.transform(F.array(F.split(text, '"', -1)), marked)[0], '"')
    return F.transform(F.split(joined, FIELD_MARK, -1), _unquote)


def _unquote(field: Column) -> Column:
    """Trim a field and undo its double-quote quoting (surrounding quotes
    dropped, doubled quotes made single); an empty field is null."""
    raw = F.trim(field)
    n = F.length(raw)
    quoted = raw.startswith('"') & raw.endswith('"') & (n >= 2)
    body = F.when(quoted, F.regexp_replace(F.substr(raw, F.lit(2), n - 2), '""', '"')).otherwise(raw)
    return F.when(F.length(body) > 0, body)


def _per_feed(values: dict[str, Column | None]) -> Column:
    """A CASE over the feed: the value of the row's feed, else null."""
    expr = None
    for prefix, v in values.items():
        if v is None:
            continue
        cond = F.col("feed") == prefix
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr if expr is not None else F.lit(None)


def parse_lines(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Classify every data line.  Columns: file_name, line_no, line, feed,
    reason (null when valid) and the case columns (meaningful when valid).
    The feed comes from each file name's first path part unless `feed`
    (who, cdc or jhu) names it for all lines."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    body = (
        distinct_lines(lines)
        .withColumn("feed", F.lit(feed) if feed else feed_of(F.col("file_name")))
        .filter(F.col("feed").isin([lay.prefix for lay in LAYOUTS]))
        .filter((F.col("line_no") != 1) & (F.length(F.trim(text)) > 0))
        .withColumn("_f", _split_fields(text))
    )
    n_fields = F.size("_f")

    def field(lay: FeedLayout, target: str) -> Column:
        return F.get(F.col("_f"), lay.targets.index(target))

    expected = _per_feed({lay.prefix: F.lit(len(lay.header)) for lay in LAYOUTS})
    date_txt = F.get(F.col("_f"), 0)
    counts_ok = _per_feed(
        {
            lay.prefix: F.forall(
                F.array(*[field(lay, t) for t in lay.count_targets]),
                lambda v: v.isNull() | (v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()),
            )
            for lay in LAYOUTS
        }
    )
    reason = (
        F.when(n_fields != expected, F.lit("field_count"))
        .when(iso_date(date_txt).isNull(), F.lit("bad_date"))
        .when(~counts_ok, F.lit("bad_number"))
    )

    def value(target: str, dtype) -> Column:
        if target == "date":
            return iso_date(date_txt)
        if target == "data_source":
            return _per_feed({lay.prefix: F.lit(lay.source) for lay in LAYOUTS})
        per = {}
        for lay in LAYOUTS:
            const = dict(lay.constants).get(target)
            if target in lay.targets:
                v = field(lay, target)
                per[lay.prefix] = v if dtype.typeName() == "string" else v.try_cast(dtype)
            elif const is not None:
                per[lay.prefix] = F.lit(const)
        return _per_feed(per).cast(dtype)

    parsed = F.struct(
        reason.alias("reason"), *[value(f.name, f.dataType).alias(f.name) for f in schemas.FEED_CASE_SCHEMA.fields]
    )
    # Emitted through a generator: a later filter on `reason` cannot be
    # pushed below it, so the split fields are computed once per line
    # instead of once per use.
    return body.select("file_name", "line_no", "line", "feed", F.inline(F.array(parsed)))


def load_case_feeds(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Valid lines as case rows tagged by source; repeats across files kept."""
    return parse_lines(lines, feed).filter(F.col("reason").isNull()).select(schemas.FEED_CASE_COLUMNS)


def reject_feed_lines(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Set-aside lines with the reason each was rejected."""
    return (
        parse_lines(lines, feed)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def tag_source(rows: DataFrame, layout: FeedLayout) -> DataFrame:
    """Set data_source (and the feed's fixed columns, such as the CDC
    feed's country) on rows parsed from one feed."""
    return rows.withColumns(
        {"data_source": F.lit(layout.source), **{name: F.lit(value) for name, value in layout.constants}}
    )


def combine_feeds(who: DataFrame, cdc: DataFrame, jhu: DataFrame) -> DataFrame:
    """The three feeds' line tables parsed into one case table, each row
    tagged with its source."""
    parts = [load_case_feeds(lines, lay.prefix) for lines, lay in ((who, WHO), (cdc, CDC), (jhu, JHU))]
    return union_by_name(parts)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; a column
    missing from a frame is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def feed_rows_with_version(lines: DataFrame) -> DataFrame:
    """Valid case rows with the file, its date and the line number they came from,
    for resolving one observation reported by several files."""
    parsed = parse_lines(lines).filter(F.col("reason").isNull())
    return parsed.select(
        *schemas.FEED_CASE_COLUMNS, "feed", file_date(F.col("file_name")).alias("file_date"), "line_no", "file_name"
    )
