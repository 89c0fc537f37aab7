"""Benchmark items that occur in documents.

A window of a document as long as an item is a copy of it if the weighted
similarity of their word runs is high enough.  Such a window shares runs of at
least that share of the item's weight, so the places of shared runs tell which
windows can be copies; only these are cut out and compared, and none is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a run, and the similarity from which a window counts as a copy.
RUN_WORDS = 5
SIMILARITY = 0.8
#: Characters of benchmark text up to which its word runs, of five times that size, are broadcast.
BROADCAST_CHARS = 4_000_000


def _words(text: Column) -> Column:
    parts = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(parts, "")


def _run_hashes(words: str, size: int = RUN_WORDS) -> Column:
    """A hash of each run of neighbouring words; a shorter text is one run."""
    run = ", ".join(f"get({words}, i + {k})" for k in range(size))
    return F.expr(f"transform(sequence(0, greatest(size({words}) - {size}, 0)), i -> xxhash64({run}))")


def _runs(words: str) -> Column:
    """The distinct word runs themselves, for the exact comparison."""
    last = f"greatest(size({words}) - {RUN_WORDS}, 0)"
    return F.expr(f"array_distinct(transform(sequence(0, {last}), i -> array_join(slice({words}, i + 1, {RUN_WORDS}), ' ')))")


def _weight(runs: Column) -> Column:
    """A run weighs as much as it has characters: long words say more."""
    return F.aggregate(runs, F.lit(0), lambda total, run: total + F.length(run))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a copy of: doc_id,
    item_id, start_word and n_words of the best window, similarity.

    Words are runs of letters and digits in lower case.  Null or empty texts,
    of documents or items, match nothing; an item of fewer than five words is
    one run.  Repeated items are all reported; repeated rows of a document
    count once.  Only doc_id, item_id and text are read, so other columns may
    have any name.  Empty tables give no rows.  A document without doc_id is never
    reported.

    The benchmark's word runs are broadcast if its text is small enough, and
    joined by a shuffle otherwise.  Shared runs are gathered by document and item;
    only documents with enough of them are cut into windows.
    """
    items = (
        benchmark.select("item_id", _words(F.col("text")).alias("item_words"))
        .where(F.size("item_words") > 0)
        .select("item_id", F.size("item_words").alias("n_words"), "item_words", _runs("item_words").alias("item_runs"))
        .withColumn("least", SIMILARITY * _weight(F.col("item_runs")) - 1e-6)
    )
    # The words of a run, and a space between each two, are its weight.
    length = f"length(array_join(slice(item_words, place + 1, {RUN_WORDS}), ' '))"
    runs = (
        items.select("item_id", "n_words", "least", "item_words", F.posexplode(_run_hashes("item_words")).alias("place", "run"))
        .select("item_id", "n_words", "least", "run", F.expr(length).alias("weight"))
        .distinct()
    )
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    short = [row.n_words for row in items.where(F.col("n_words") < RUN_WORDS).select("n_words").distinct().collect()]
    small = F.broadcast if chars <= BROADCAST_CHARS else lambda table: table

    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    # An item shorter than a run is looked for among runs of its own length.
    found = reduce(
        DataFrame.union,
        (
            texts.select("doc_id", F.posexplode(_run_hashes("words", size)).alias("at", "run")).join(
                small(runs.where(F.least("n_words", F.lit(RUN_WORDS)) == size)), "run"
            )
            for size in [RUN_WORDS, *sorted(short)]
        ),
    )
    shared = (
        found.groupBy("doc_id", "item_id", "n_words", "least")
        .agg(F.collect_set(F.struct("at", "weight")).alias("hits"))
        .where("aggregate(hits, 0L, (total, h) -> total + h.weight) >= least")
    )
    # A hit counts for every window that starts up to `reach` words before it, so
    # what a window holds only changes where a hit enters or leaves.
    reach = f"greatest(n_words - {RUN_WORDS}, 0)"
    changes = f"flatten(transform(hits, h -> array(named_struct('start', greatest(h.at - {reach}, 0), 'weight', h.weight), named_struct('start', h.at + 1, 'weight', -h.weight))))"
    pair = Window.partitionBy("doc_id", "item_id", "n_words", "least").orderBy("start")
    places = (
        shared.select("doc_id", "item_id", "n_words", "least", F.expr(f"inline({changes})"))
        .withColumns({"held": F.sum("weight").over(pair), "until": F.lead("start").over(pair) - 1})
        .where("held >= least and until >= start")
        .select("doc_id", "item_id", "n_words", F.explode(F.sequence("start", "until")).alias("start"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("item_id", "start", "n_words")).alias("windows"))
    )
    windows = (
        texts.join(places.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "words", F.explode("windows").alias("w"))
        .select("doc_id", "w.*", F.expr("slice(words, w.start + 1, w.n_words)").alias("window"))
        .select("doc_id", "item_id", "start", "n_words", _runs("window").alias("runs"))
    )
    known = items.select("item_id", "n_words", "item_runs").distinct()
    share = _weight(F.array_intersect("runs", "item_runs")) / _weight(F.array_union("runs", "item_runs"))
    return (
        windows.join(small(known), ["item_id", "n_words"])
        .select("doc_id", "item_id", "start", "n_words", share.alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best"))
        .select(
            "doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), "best.n_words", "best.similarity"
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all columns.
    Null and empty texts stay, as do rows without doc_id; repeated rows stay or
    go together, and empty tables give no rows."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
