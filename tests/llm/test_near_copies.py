"""Near copies in large groups, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from epispark.llm import ngram_join
from tests.llm import brute


def made_up_texts() -> list[tuple[int, str | None]]:
    """A long chain in which only neighbours are similar, a large group of edited
    copies, exact copies and texts that stand alone.  All words are made up."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    chain = [" ".join(words[7 * k : 7 * k + 100]) for k in range(240)]
    base = rng.choices(words, k=150)
    edited = []
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(150)] = rng.choice(words)
        edited.append(" ".join(copy))
    alone = [" ".join(rng.choices(words, k=40)) for _ in range(20)]
    texts = [*chain, *edited, *edited[:5], *alone, None, "", " "]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [4, 1024])
def test_all_links_are_counted_however_groups_are_split(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = made_up_texts()
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute.near_duplicates(rows)


def test_a_chain_is_compared_by_bands_and_a_dense_group_as_a_whole(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    # Texts 0 to 99 form a chain of pairs; texts 100 to 139 share 20 bands.
    chain = [(node, 0, 1000 + k, k, 2) for k in range(99) for node in (k, k + 1)]
    dense = [(node, 100, 5000 + band, band, 40) for band in range(20) for node in range(100, 140)]
    bands = spark.createDataFrame(chain + dense, "node long, hub long, band long, met int, size long")
    components = spark.createDataFrame([(n, 0 if n < 100 else 100) for n in range(140)], "node long, component long")
    groups = ngram_join.groups_of(bands, components).collect()
    assert len(groups) == 2 * 99 + 40
    assert {(r.cluster, r.met, r.blocks) for r in groups if r.node >= 100} == {(100, 0, 10)}
    assert {(r.cluster, r.met, r.blocks) for r in groups if r.node < 100} == {(1000 + k, k, 1) for k in range(99)}
