"""Edited copies of benchmark items, against a comparison of every window."""

from __future__ import annotations

import random
import re

from epispark.llm import decontaminate


def runs(words):
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def best_similarity(text, item):
    words, known = (re.findall(r"[^\W_]+", t.lower()) for t in (text, item))
    b, best = runs(known), 0.0
    for start in range(len(words)):
        a = runs(words[start : start + len(known)])
        best = max(best, sum(map(len, a & b)) / sum(map(len, a | b)))
    return best


def test_copies_with_other_beginnings_endings_and_words_are_found(spark):
    # Made-up words; copies are edited on purpose.
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    items = [rng.choices(vocabulary, k=rng.randint(15, 60)) for _ in range(12)]
    texts = []
    for item in items:
        for kind in range(30):
            copy, n = list(item), rng.randint(1, max(len(item) // 8, 1))
            if kind % 3 == 0:
                copy[-n:] = rng.choices(vocabulary, k=n)
            elif kind % 3 == 1:
                copy[:n] = rng.choices(vocabulary, k=n)
            else:
                copy.insert(rng.randrange(len(copy)), rng.choice(vocabulary))
            texts.append(" ".join([*rng.choices(vocabulary, k=20), *copy, *rng.choices(vocabulary, k=20)]))
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)]
    expected = {(d, i): s for d, t in enumerate(texts) for i, item in benchmark if (s := best_similarity(t, item)) >= 0.8}
    found = decontaminate.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(benchmark, "item_id long, text string"),
    )
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert len(expected) > 100
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_short_items_are_found_inside_longer_texts(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "it is said that two plus two is four, mostly"), (2, "two plus three is five or so")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Two plus two"), (2, "mostly"), (3, "two two")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word) for r in decontaminate.find_contamination(docs, items).collect()}
    assert got == {(1, 1, 4), (1, 2, 9)}


def test_a_long_text_that_repeats_an_item(spark):
    # Made-up texts: one item over and over, and one word over and over.
    item = "one two three four five six seven eight"
    texts = [(1, '"' + f"{item} " * 40_000), (2, "same " * 100_000), (3, "other words")]
    items = spark.createDataFrame([(1, item), (2, "same " * 12)], "item_id long, text string")
    found = decontaminate.find_contamination(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id, r.start_word, r.similarity) for r in found.collect()} == {(1, 1, 0, 1.0), (2, 2, 0, 1.0)}


def test_documents_that_stay(spark):
    # Made-up texts.
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    rows = [(1, f"so {item} today"), (1, f"so {item} today"), (2, None), (3, ""), (None, item), (4, "clean text"), (4, "clean text")]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, items).collect()
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept) == [(0, item), (2, ""), (3, ""), (4, "clean text"), (4, "clean text")]
