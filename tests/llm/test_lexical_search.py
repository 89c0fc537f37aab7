"""Ranked word search against scoring every document."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from epispark.llm import lexical_search, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = set()
    for item_id, text in items:
        scores = []
        for doc_id, held in counts:
            m = 100 - 90 + 90 * sum(held.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * held[t] // (1000 * held[t] + 8 * m))
                for t in set(terms(text)) if t in held
            )
            if score > 0:
                scores.append((-score, doc_id))
        rows |= {(item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("segment_docs", [1 << 16, 30])
@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whole_table(spark, table, segment_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment_docs)
    tables = os.path.join(os.environ["TEST_DATA_DIR"], table)

    def rows(name, key):
        return [(r[key], r["text"]) for r in pq.read_table(f"{tables}/{name}.parquet", columns=[key, "text"]).to_pylist()]

    got = [tuple(r) for r in queries.benchmark_matches(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == ranked(rows("documents", "doc_id"), rows("benchmark", "item_id"))


def test_ties_odd_texts_and_blocks_of_queries(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", 7)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 5)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1", "7", "ımpact", "gamma", "delta"]
    texts = [" ".join(words[j] for j in range(9) if i % (j + 2) == 0) + "-alpha_" * (i % 3) for i in range(80)]
    docs = [*enumerate(texts), (100, None), (101, ""), (102, "!?"), (103, "alpha " * 50_000)]
    items = [(1, "alpha beta"), (2, "ÉTÉ été gamma"), (3, None), (4, "unknown"), (5, "ALPHA x1 7 ımpact gamma"), (6, "7 7 7"), (7, "Alpha")]
    rows = spark.createDataFrame([(*row, "z") for row in docs] + [(None, "alpha", "z")], "doc_id long, text string, score string")
    index = lexical_search.write_index(rows, f"{scratch_dir}/index")
    got = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), f"{scratch_dir}/pairs")
    assert {tuple(r) for r in got.collect()} == ranked(docs, items)


def test_empty_tables(spark, scratch_dir):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a")]))
    for name, docs, items in (("a", none, one), ("b", one, none), ("c", none, none)):
        index = lexical_search.write_index(docs, f"{scratch_dir}/{name}")
        assert lexical_search.search(index, items.withColumnRenamed("doc_id", "item_id"), f"{scratch_dir}/{name}-pairs").count() == 0
