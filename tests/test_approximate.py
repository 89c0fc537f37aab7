"""Approximate summaries stay within their stated error of the exact
answers."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from conftest import duck_rows, tables_dir
from epispark.operators.patients import prepare_patients
from epispark.plans import cases, patients
from epispark.sources.tables import read_patient_records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_global_summary(spark, scale):
    tables = tables_dir(scale)
    approx = cases.approx_global_summary(spark, tables).first()
    exact = cases.global_summary(spark, tables).first()
    assert tuple(approx)[:4] == tuple(exact)[:4]
    assert abs(approx["countries_affected"] - exact["countries_affected"]) <= 0.05 * exact["countries_affected"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_patients(spark, scale):
    tables = tables_dir(scale)
    _, rows = duck_rows(
        tables, "SELECT cancer_type, COUNT(DISTINCT patient_id) FROM patient_records GROUP BY cancer_type"
    )
    exact = dict(rows)
    got = {r["cancer_type"]: r["patients"] for r in patients.approx_distinct_patients_by_type(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_age_quantiles_ranks(spark, scale):
    tables = tables_dir(scale)
    conformed = prepare_patients(read_patient_records(spark, tables)).filter(F.col("age").between(0, 120))
    ages = collections.defaultdict(list)
    for r in conformed.select("covid19_outcome", "age").collect():
        ages[r[0]].append(r[1])
    got = {r["covid19_outcome"]: r for r in patients.approx_age_quantiles_by_outcome(spark, tables).collect()}
    assert got.keys() == ages.keys()
    for outcome, values in ages.items():
        values.sort()
        n = len(values)
        assert got[outcome]["patients"] == n
        for q, col in ((0.5, "median_age"), (0.9, "p90_age")):
            v = got[outcome][col]
            lo = sum(1 for a in values if a < v)
            hi = sum(1 for a in values if a <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (outcome, col, v, lo, hi, target)
