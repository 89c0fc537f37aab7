"""Shared fixtures: one local Spark session, the test tables and a DuckDB
comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = (
    "case_records", "feed_lines", "snapshot_files", "patient_records", "mortality_analysis", "feed_messages",
    "treatment_pauses",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf* table folders", returncode=2)
    return root


def tables_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd
    (a small copy with nulls, repeated rows and repeated keys)."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="epispark-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("epispark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="epispark-test-run-")


def duck_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(
    spark_df,
    tables: str,
    sql: str,
    ordered: bool = False,
    sorted_by: tuple[str, bool] | None = None,
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
):
    """Spark result equals the DuckDB result: same columns and rows, floats
    within tolerance.  `ordered` compares row order exactly; `sorted_by`
    (column, descending) only checks that the Spark rows follow that key,
    for results whose order among equal keys is free."""
    cols, expected = duck_rows(tables, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if sorted_by is not None:
        i = cols.index(sorted_by[0])
        keys = [r[i] for r in got]
        present = [k for k in keys if k is not None]
        assert present == sorted(present, reverse=sorted_by[1])
        assert keys[: len(present)] == present, "null keys must come last"
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_tol), (g, e)
