"""Exact copies against plain grouping, within one table and over batches."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from epispark.llm import exact_dedup, queries

SCHEMA = "doc_id long, text string, kept string, n double"


def grouped(rows):
    """doc_id to (keep_id, group_size, kept, digest), for unique ids."""
    groups = defaultdict(list)
    texts = {doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for doc_id, text in rows}
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    return {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode("utf-8")).hexdigest())
        for i, t in texts.items()
    }


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_whole_table(spark, table):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], table)
    rows = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    got = queries.exact_copies(spark, tables)
    assert got.count() == len(rows)
    assert found(got) == grouped((r["doc_id"], r["text"]) for r in rows)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 8192, 60_000])
def test_filter_holds_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys, others = (rng.integers(-(2**63), 2**63 - 1, size) for size in (n, 200_000))
    built = exact_dedup.FuseFilter.build(np.concatenate([keys, keys[: n // 2]]))
    assert built.holds(keys).all()
    assert built.holds(others).mean() < 1e-3


def test_batches_in_any_order_of_ids(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_FILTER", 4)
    texts = [None, "", " ", "a b", "a\t\n b", "a b", "x" * 200_000, "é", "é", *map(str, range(30))]
    rows = [(1000 - 7 * i, texts[(i * i) % len(texts)]) for i in range(120)]
    batches = [rows[:10], rows[10:60], [], rows[60:]]
    for number, batch in enumerate(batches):
        docs = spark.createDataFrame([(*row, "x", 0.5) for row in batch], SCHEMA)
        exact_dedup.add_batch(docs, scratch_dir, number)
    assert found(exact_dedup.stored_documents(spark, scratch_dir)) == grouped(rows)
    # A snapshot that is added again after a failure counts once.
    exact_dedup.add_batch(docs, scratch_dir, 3)
    assert found(exact_dedup.stored_documents(spark, scratch_dir)) == grouped(rows)


def test_copies_come_from_the_filters(spark, scratch_dir):
    """A text that no filter lets pass is not joined with the stored texts."""
    docs = spark.createDataFrame([(1, "one", "", 0.0), (2, "two", "", 0.0)], SCHEMA)
    exact_dedup.add_batch(docs, scratch_dir, 0)
    exact_dedup.add_batch(spark.createDataFrame([(3, "two", "", 0.0), (4, "three", "", 0.0)], SCHEMA), scratch_dir, 1)
    copies = spark.read.parquet(f"{scratch_dir}/copies").collect()
    assert [(r.first_id, r.n, r.snapshot) for r in copies] == [(3, 1, 1)]
    assert {r.text for r in spark.read.parquet(f"{scratch_dir}/texts").collect()} == {"one", "two", "three"}


def test_repeated_rows_missing_ids_and_empty_tables(spark, scratch_dir):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c"), (2, "b")]
    got = exact_dedup.exact_copies(spark.createDataFrame([(*row, "", 0.0) for row in rows], SCHEMA), f"{scratch_dir}/a")

    def key(row):
        return tuple((v is None, v) for v in row)

    expected = [
        (1, 1, 3, True), (1, 1, 3, True), (1, 1, 2, True), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, True), (2, 1, 2, False),
    ]
    assert sorted((tuple(r)[:4] for r in got.collect()), key=key) == sorted(expected, key=key)
    assert exact_dedup.exact_copies(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/b").count() == 0
