"""Whitened embeddings against a full eigendecomposition."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from epispark.llm import queries, whitening

VECTORS = "vec_id long, vector array<double>, label string"


def expected(x, k):
    """Values on the components by falling variance, and shares of variance."""
    c = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(c.T @ c / len(c))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return c @ vectors / np.sqrt(values), values / np.trace(c.T @ c / len(c))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whole_table(spark, table):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], table)
    held = pq.read_table(f"{tables}/embeddings.parquet").to_pylist()
    held = [r for r in held if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in r["embedding"]] for r in held])
    rows = queries.whitened_embeddings(spark, tables).collect()
    assert len(rows) == 32 * len(held)
    sums = [int(s) for s in x.sum(axis=0)]
    exact = {r["vec_id"]: sum((len(x) * int(v) - s) ** 2 for v, s in zip(row, sums)) for r, row in zip(held, x)}
    white, shares = expected(x - 1_000_000.0, 32)
    place = {r["vec_id"]: i for i, r in enumerate(held)}
    got = np.zeros_like(white)
    for r in rows:
        assert (r.n, r.deviation) == (len(x), exact[r.vec_id])
        assert r.identity_error < 1e-9
        assert math.isclose(r.explained, shares[r.component - 1], rel_tol=1e-9)
        got[place[r.vec_id], r.component - 1] = r.whitened
    signs = np.sign((got * white).sum(axis=0))
    assert np.abs(got * signs - white).max() < 1e-6


def test_components_of_a_spectrum_with_close_values():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    spectrum = np.concatenate([[1e4, 900, 900], np.linspace(30, 20, 30), np.linspace(19, 1, 167)])
    matrix = (basis * spectrum) @ basis.T
    passes = []
    values, vectors = whitening.leading_components(lambda b: passes.append(1) or matrix @ b, 200, 20)
    assert np.allclose(values, spectrum[:20], rtol=1e-10)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-8
    assert 1 < len(passes) < 300


def test_odd_vectors(spark, scratch_dir):
    nan, inf = float("nan"), float("inf")
    # The third dimension is the sum of the others, so there are two components.
    good = [(i, [float(i % 7), float(i % 3), float(i % 7 + i % 3)]) for i in range(50)] + [(3, [3.0, 0.0, 3.0])]
    odd = [(100, None), (101, [1.0, None, 2.0]), (102, [1.0, nan, 2.0]), (103, [inf, 0.0, 0.0]), (104, [0.0, 0.0, -inf])]
    rows = spark.createDataFrame([(*row, "x") for row in good + odd], VECTORS)
    got = whitening.whiten(whitening.finite_vectors(rows), f"{scratch_dir}/a").collect()
    assert len(got) == 2 * len(good) and {r.component for r in got} == {1, 2}
    assert got[0].identity_error < 1e-9 and math.isclose(sum(r.explained for r in got if r.vec_id == 0), 1)
    for i, few in enumerate(([], good[:1], [good[0]] * 5)):
        same = spark.createDataFrame([(*row, "x") for row in few], VECTORS)
        assert whitening.whiten(same, f"{scratch_dir}/few{i}").count() == 0


def test_sums_of_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rows = spark.createDataFrame([(i, [float(i), 1.0], "x") for i in range(40)], VECTORS).repartition(9)
    total = whitening._sum(rows.select("vector"), lambda x: x.sum(axis=0))
    assert total.tolist() == [780.0, 40.0]
