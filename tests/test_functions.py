"""Column functions against plain-Python statements."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from epispark.functions.columns import iso_date, number_as, round_half_up
from epispark.functions.stats import erfc, z_value


def test_erfc_within_published_error(spark):
    xs = [i / 100 for i in range(0, 601)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(erfc(F.col("x"))).collect()]
    assert max(abs(g - math.erfc(x)) for g, x in zip(got, xs)) < 1.5e-7


def test_z_value():
    assert z_value(0.95) == 1.959964
    assert z_value(0.99) == 2.575829


def test_round_half_up_on_exact_halves(spark):
    values = [0.125, 0.375, 2.5, 1.005, 33.335, 0.0, 99.995]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_up(F.col("v") * 100, 0) / 100).collect()]
    for v, g in zip(values, got):
        exact = float(Decimal(repr(v * 100)).quantize(Decimal("1"), rounding=ROUND_HALF_UP)) / 100
        assert abs(g - exact) < 1e-12, (v, g, exact)


def test_iso_date_accepts_only_real_days(spark):
    cases = {
        "2021-03-10": dt.date(2021, 3, 10),
        "2021-02-29": None,
        "2020-02-29": dt.date(2020, 2, 29),
        "2021/03/10": None,
        "2021-3-10": None,
        " 2021-03-10": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", iso_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_number_as_truncates_and_rejects_text(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([("130.0",), ("9.9",), ("-5.9",), ("1e3",), ("x",), (None,), ("1e30",)], "s string")
    got = [tuple(r) for r in df.select(number_as("s", T.LongType()), number_as("s", T.DoubleType())).collect()]
    assert got == [(130, 130.0), (9, 9.9), (-5, -5.9), (1000, 1000.0), (None, None), (None, None), (None, 1e30)]


def test_csv_fields_round_trip(spark):
    """Made-up field values with commas, quotes and spaces, written by the
    csv module, split back into the same fields."""
    import csv
    import io

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from epispark.operators.feeds import _split_fields

    alphabet = st.sampled_from(list('ab ,"1-/.'))
    field = st.text(alphabet, min_size=0, max_size=6)
    samples = []

    @settings(max_examples=60, database=None, derandomize=True)
    @given(st.lists(field, min_size=1, max_size=6))
    def collect(fields):
        samples.append(fields)

    collect()
    lines = []
    for fields in samples:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        lines.append((buf.getvalue(),))
    df = spark.createDataFrame(lines, "line string")
    got = [r[0] for r in df.select(_split_fields(F.col("line"))).collect()]

    def expected(f):
        # Fields with a comma or quote are written quoted: their inner
        # spaces belong to the value; other fields lose surrounding spaces.
        t = f if ("," in f or '"' in f) else f.strip()
        return t if t else None

    for fields, parsed in zip(samples, got):
        assert parsed == [expected(f) for f in fields], (fields, parsed)
