"""Sinks: replace tables, add loads to stores, land raw files, export JSON.

Tables are Parquet folders registered in the session catalog.  Replacing a
table writes the new version to a fresh folder and then points the catalog
entry at it, so readers never see a half-written table and an empty result
leaves the old version in place.  Row counts come from an observation
attached to the write itself, so no extra pass over the data is needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_observed(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> int:
    """Write df as Parquet and return the number of rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


def point_table(spark: SparkSession, table: str, path: str) -> None:
    """Register `table` as a Parquet table at `path`, replacing the
    location of an existing entry."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")


def write_version(spark: SparkSession, df: DataFrame, table: str, location_root: str) -> tuple[int, str]:
    """Write df as a new version of `table`.  Returns the rows written and the
    version's folder; when there are no rows the table stays as it was."""
    path = f"{location_root.rstrip('/')}/{table}/version={uuid.uuid4().hex}"
    rows = write_observed(df, path)
    if rows > 0:
        point_table(spark, table, path)
    return rows, path


def replace_table(spark: SparkSession, df: DataFrame, table: str, location_root: str) -> int:
    """Replace `table` whole with df.  Returns the rows written; when there
    are none the existing table is left as it was."""
    return write_version(spark, df, table, location_root)[0]


def replace_and_read(spark: SparkSession, df: DataFrame, table: str, location_root: str) -> DataFrame:
    """Replace `table` with df and return what this call wrote, whatever the
    table pointed to before or is pointed to later."""
    _, path = write_version(spark, df, table, location_root)
    return spark.read.schema(df.schema).parquet(path)


def load_folder(store_path: str, load_id: str) -> str:
    """The folder of one load inside an append-only store.  A rerun that passes
    the id of the load it repeats replaces that load's files."""
    return f"{store_path.rstrip('/')}/load-{load_id}"


def load_id_of(load_time) -> str:
    """The id of a load that is known by its time, to the microsecond."""
    return load_time.strftime("%Y%m%dT%H%M%S.%f")


def write_load(df: DataFrame, store_path: str, load_id: str) -> int:
    """Write one load's rows into its own folder of the store (replacing an
    earlier attempt at the same load); returns the rows written."""
    return write_observed(df, load_folder(store_path, load_id), mode="overwrite")


def max_id(spark: SparkSession, store_path: str, schema) -> int:
    """The greatest id stored under `store_path`, 0 for an empty store (one
    number, read before the new load is written)."""
    existing = read_existing(spark, store_path, schema)
    if existing is None:
        return 0
    return int(existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of an append-only store: every load folder under `path`."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The rows of the store at `path`, or None when nothing was written
    there yet."""
    try:
        return read_store(spark, path, schema)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def create_metrics_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the daily metrics table (51 columns, Parquet) at `location`
    if it does not exist yet."""
    from epispark.schemas import DAILY_METRICS_SCHEMA

    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=DAILY_METRICS_SCHEMA)


def land_partitions(df: DataFrame, store: str, partition_by: list[str], spread_by: list[str] | None = None) -> int:
    """Write df under its partition values, replacing only the partitions
    present in df (dynamic partition overwrite); other days stay.  Returns the
    number of distinct file_names, counted while they are written: exact up to
    a million, then within a fraction of a percent.

    Rows are first gathered by partition value plus `spread_by` (e.g. the
    file name), so that a folder gets few files, in as many tasks as a shuffle
    of the session has: opening folders takes longer than writing small files,
    so the bytes alone would ask for too few."""
    slots = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = Observation(f"files_{uuid.uuid4().hex}")
    (
        df.repartition(slots, *partition_by, *(spread_by or []))
        .observe(counted, F.theta_sketch_estimate(F.theta_sketch_agg("file_name", 20)).alias("files"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(store)
    )
    return int(counted.get.get("files") or 0)


CASE_JSON_FIELDS = [
    ("id", "id"),
    ("date", "date"),
    ("country", "country"),
    ("state_province", "stateProvince"),
    ("confirmed_cases", "confirmedCases"),
    ("deaths", "deaths"),
    ("recovered", "recovered"),
    ("active_cases", "activeCases"),
    ("new_cases", "newCases"),
    ("new_deaths", "newDeaths"),
    ("population", "population"),
    ("data_source", "dataSource"),
    ("created_at", "createdAt"),
    ("updated_at", "updatedAt"),
]


def cases_as_json(cases: DataFrame) -> DataFrame:
    """One JSON document per case row: camelCase names, yyyy-MM-dd dates,
    yyyy-MM-dd HH:mm:ss stamps (fraction dropped), nulls written out."""
    fields = []
    for src, name in CASE_JSON_FIELDS:
        c = F.col(src)
        if src == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif src in ("created_at", "updated_at"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        fields.append(c.alias(name))
    return cases.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def export_json(cases: DataFrame, path: str) -> None:
    """Write the documents to a folder, one JSON object per line."""
    cases_as_json(cases).write.mode("errorifexists").text(path)
