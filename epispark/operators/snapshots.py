"""Flatten nested JSON snapshots into the country-by-day metrics table.

A snapshot body is one JSON object keyed by country code; each value holds a
`data` array of sparse daily points.  It is parsed in two steps.  The first only
cuts the body into the texts of its countries; these are dealt out to all tasks,
so one large file does not keep a single task busy.  The second parses the
points, every metric with its own type: a country that never reports a metric
keeps its rows (the metric is null), and a value that is not a number, a quoted
one included, spoils only its own field.

Each download repeats the full history of its countries, and later downloads
revise recent days.  `dedupe_snapshots` keeps, per (country, date), the point
of the newest download; it is an aggregation with partial (map-side)
combine rather than a window, so a country holding a large share of all
points never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark import schemas
from epispark.functions.columns import iso_date

COUNTRY_CODE_PATTERN = r"^[A-Z]{3}$"


def is_country_code(c) -> F.Column:
    """Exactly three capital letters A-Z."""
    return (F.length(c) == 3) & c.rlike(COUNTRY_CODE_PATTERN)


def entry_schema(metrics: list[str] | None = None, with_place: bool = False) -> T.StructType:
    """One country's value in a body: its data points with only the raw fields
    of the requested output metrics (all when None) and the date, and the
    country's continent, location and population when `with_place`.  Counts
    are written with decimals, so they are read as doubles, which hold whole
    numbers up to 2^53 exactly."""
    wanted = None if metrics is None else set(metrics)
    fields = [T.StructField("date", T.StringType())] + [
        T.StructField(raw, T.StringType() if typ == schemas.STRING else T.DoubleType())
        for raw, out, typ in schemas.METRIC_SPEC
        if wanted is None or out in wanted
    ]
    place = [T.StructField(n, T.StringType()) for n in ("continent", "location", "population")] if with_place else []
    return T.StructType(place + [T.StructField("data", T.ArrayType(T.StructType(fields)))])


def explode_countries(snapshots: DataFrame, metrics: list[str] | None = None, with_place: bool = False) -> DataFrame:
    """One row per top-level key of each body: file_name, source,
    snapshot_date, country, entry (null for a null value)."""
    texts = snapshots.select(
        "file_name",
        "source",
        "snapshot_date",
        F.explode(F.from_json("body", T.MapType(T.StringType(), T.StringType()))).alias("country", "text"),
    ).repartition("file_name", "country")
    # Without this option the strings "NaN" and "Infinity" would be numbers.
    entry = F.from_json("text", entry_schema(metrics, with_place), {"allowNonNumericNumbers": "false"})
    return texts.select("file_name", "source", "snapshot_date", "country", entry.alias("entry"))


def discover_countries(snapshots: DataFrame) -> DataFrame:
    """Distinct (snapshot_date, country) for every key of three capital
    letters, whether or not the country carries data.  Only the keys are
    extracted; the values are never materialised."""
    return (
        snapshots.select("snapshot_date", F.explode(F.json_object_keys("body")).alias("country"))
        .filter(is_country_code(F.col("country")))
        .distinct()
    )


def select_countries(countries: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Restrict to an allow-list of country codes; None keeps every code."""
    if not codes:
        return countries
    return countries.filter(F.col("country").isin(list(codes)))


def drop_empty_countries(countries: DataFrame) -> DataFrame:
    """Countries whose value is present and carries at least one point."""
    return countries.filter(F.col("entry").isNotNull() & (F.size(F.col("entry.data")) > 0))


def explode_points(snapshots: DataFrame, codes: list[str] | None = None, metrics: list[str] | None = None) -> DataFrame:
    """One row per data point of every kept country, with its position in
    the array: file_name, snapshot_date, country, pos, p (raw point)."""
    countries = select_countries(
        explode_countries(snapshots, metrics).filter(is_country_code(F.col("country"))), codes
    )
    return countries.select(
        "file_name",
        "snapshot_date",
        "country",
        F.posexplode("entry.data").alias("pos", "p"),
    ).filter(F.col("p").isNotNull())


def metric_columns(metrics: list[str] | None = None) -> list[str]:
    """Output columns in table order: all, or the requested metrics with
    date, country and data_source."""
    names = schemas.DAILY_METRICS_SCHEMA.fieldNames()
    if metrics is None:
        return names
    return [c for c in names if c in ("date", "country", "data_source") or c in set(metrics)]


def project_metrics(points: DataFrame, keep_version: bool = False, metrics: list[str] | None = None) -> DataFrame:
    """Typed metric columns in table order.  Dates that are not valid
    yyyy-MM-dd become null; bigint metrics truncate toward zero."""
    wanted = None if metrics is None else set(metrics)
    cols = [iso_date(F.col("p.date")).alias("date"), F.col("country")]
    cols += [
        F.col(f"p.{raw}").try_cast(typ).alias(out)
        for raw, out, typ in schemas.METRIC_SPEC
        if wanted is None or out in wanted
    ]
    cols.append(F.lit(schemas.OWID_SOURCE).alias("data_source"))
    if keep_version:
        cols += [F.col("snapshot_date"), F.col("file_name"), F.col("pos")]
    return points.select(cols)


def flatten_snapshots(
    snapshots: DataFrame, codes: list[str] | None = None, metrics: list[str] | None = None
) -> DataFrame:
    """Every point of every download, typed, with its version columns
    (snapshot_date, file_name, pos) kept for later resolution."""
    return project_metrics(explode_points(snapshots, codes, metrics), keep_version=True, metrics=metrics)


VERSION_COLUMNS = ("snapshot_date", "file_name", "pos")


def dedupe_snapshots(versions: DataFrame, keep_version: bool = False) -> DataFrame:
    """Keep, per (country, date), the point of the latest snapshot_date, and
    within one download the later array position.  Points with a null date
    cannot be matched to a day, so all of them pass through: each forms a
    group of its own (keyed by its version), which keeps the whole
    resolution one aggregation over one scan of the raw files.  With
    `keep_version` the result can be resolved again together with others."""
    out_cols = [c for c in versions.columns if keep_version or c not in VERSION_COLUMNS]
    value_cols = [c for c in out_cols if c not in ("date", "country", *VERSION_COLUMNS)]
    version = F.struct(*VERSION_COLUMNS)
    own_group = F.when(F.col("date").isNull(), version)
    kept = {c: F.col(f"m.version.{c}") for c in VERSION_COLUMNS} | {c: F.col(f"m.{c}") for c in value_cols}
    return (
        versions.groupBy("country", "date", own_group.alias("_own"))
        .agg(F.max_by(F.struct(version.alias("version"), *value_cols), version).alias("m"))
        .select(*[kept.get(c, F.col(c)).alias(c) for c in out_cols])
    )


def daily_metrics(
    snapshots: DataFrame, codes: list[str] | None = None, dedupe: bool = True, metrics: list[str] | None = None
) -> DataFrame:
    """The daily metrics table from landed snapshots: all 51 columns, or
    only the requested metrics (fewer fields parsed and shuffled)."""
    versions = flatten_snapshots(snapshots, codes, metrics)
    if not dedupe:
        return versions.select(metric_columns(metrics))
    return dedupe_snapshots(versions)


def points_all_versions(snapshots: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Every point of every download labelled with its download date."""
    return flatten_snapshots(snapshots, codes).select(
        schemas.DAILY_METRICS_SCHEMA.fieldNames() + ["snapshot_date"]
    )


def country_summary(metrics: DataFrame) -> DataFrame:
    """Per country: rows, peak confirmed cases, peak deaths, latest date.
    The two peaks may come from different rows."""
    return metrics.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.max("confirmed_cases").alias("max_confirmed_cases"),
        F.max("deaths").alias("max_deaths"),
        F.max("date").alias("latest_date"),
    )


def load_counts(metrics: DataFrame) -> DataFrame:
    """Rows loaded per country plus one overall row, which is there even when
    nothing was loaded."""
    loaded = metrics.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    nothing = metrics.sparkSession.createDataFrame([(None, True, 0)], "country string, is_total boolean, rows long")
    as_total = F.struct(F.lit(None).cast("string").alias("country"), F.lit(True).alias("is_total"), "rows")
    as_country = F.struct("country", F.lit(False).alias("is_total"), "rows")
    both = loaded.select(F.inline(F.array(as_country, as_total))).union(nothing)
    return both.groupBy("country", "is_total").agg(F.sum("rows").alias("rows"))


def continent_daily_metrics(snapshots: DataFrame) -> DataFrame:
    """Per continent and day: the number of countries reporting, and their
    summed new cases and new deaths, from each country-day's newest
    download (the continent is the one that download states; a country
    without one forms the null group).  Only the date, the two metrics and
    the continent are parsed."""
    metrics = ["new_cases", "new_deaths"]
    countries = explode_countries(snapshots, metrics, with_place=True).filter(is_country_code(F.col("country")))
    points = countries.select(
        "file_name",
        "snapshot_date",
        "country",
        F.col("entry.continent").alias("continent"),
        F.posexplode("entry.data").alias("pos", "p"),
    ).filter(F.col("p").isNotNull())
    versions = points.select(
        iso_date(F.col("p.date")).alias("date"),
        "country",
        F.col("p.new_cases").try_cast("bigint").alias("new_cases"),
        F.col("p.new_deaths").try_cast("bigint").alias("new_deaths"),
        "continent",
        *VERSION_COLUMNS,
    )
    daily = dedupe_snapshots(versions).filter(F.col("date").isNotNull())
    return daily.groupBy("continent", "date").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
    )


def dated_points(snapshots: DataFrame) -> DataFrame:
    """Every download's figures per country and day.  Points without a date are
    left out; of several points of one download for a day the later array
    position counts."""
    names = [out for _, out, _ in schemas.METRIC_SPEC]
    return (
        flatten_snapshots(snapshots)
        .filter(F.col("date").isNotNull())
        .groupBy("country", "date", "snapshot_date")
        .agg(F.max_by(F.struct(*names), F.struct("file_name", "pos")).alias("m"))
    )


def revisions(points: DataFrame) -> DataFrame:
    """Days whose figures a country's download changed against its previous
    one: 'revised', 'added' within the days that the previous one covered, or
    'removed'.

    Each of the `dated_points` stands for its day twice, as the newer side of its
    own download and as the older side of the next, and one aggregation brings
    the two sides together.  The small table of downloads comes from the same
    points, so callers should store these first."""
    names = [out for _, out, _ in schemas.METRIC_SPEC]
    downloads = points.groupBy("country", "snapshot_date").agg(F.max("date").alias("last_date"))
    in_turn = Window.partitionBy("country").orderBy("snapshot_date")
    neighbours = downloads.select(
        "country",
        "snapshot_date",
        F.lag("snapshot_date").over(in_turn).alias("previous"),
        F.lag("last_date").over(in_turn).alias("previous_last"),
        F.lead("snapshot_date").over(in_turn).alias("next"),
    )
    points = points.join(neighbours, ["country", "snapshot_date"])
    as_newer = F.when(
        F.col("previous").isNotNull() & (F.col("date") <= F.col("previous_last")),
        F.struct(F.col("snapshot_date").alias("at"), F.col("previous").alias("before"), F.lit(True).alias("newer")),
    )
    as_older = F.when(
        F.col("next").isNotNull(),
        F.struct(F.col("next").alias("at"), F.col("snapshot_date").alias("before"), F.lit(False).alias("newer")),
    )
    sides = points.select("country", "date", "m", F.inline(F.array_compact(F.array(as_newer, as_older))))
    paired = sides.groupBy("country", "date", "at", "before").agg(
        F.max_by("m", F.when(F.col("newer"), 1)).alias("new"),
        F.max_by("m", F.when(~F.col("newer"), 1)).alias("old"),
    )
    differing = F.array_sort(
        F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in names]))
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.size("changed_metrics") > 0, "revised")
    )
    return (
        paired.withColumn("changed_metrics", differing)
        .select(
            "country",
            "date",
            F.col("at").alias("snapshot_date"),
            F.col("before").alias("previous_snapshot_date"),
            change.alias("change"),
            "changed_metrics",
            F.col("old.confirmed_cases").alias("previous_confirmed_cases"),
            F.col("new.confirmed_cases").alias("confirmed_cases"),
            F.col("old.deaths").alias("previous_deaths"),
            F.col("new.deaths").alias("deaths"),
        )
        .filter(F.col("change").isNotNull())
    )


def snapshot_revisions(snapshots: DataFrame) -> DataFrame:
    """`revisions` straight from landed snapshots."""
    return revisions(dated_points(snapshots))
