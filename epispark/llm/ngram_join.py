"""Near copies by the Jaccard similarity of their word runs.

Texts with equal sets of runs are one text with several copies.  MinHash bands
gather the others into groups that may hold similar pairs: the texts of one band,
or a whole component of bands that share texts where that copies fewer texts.
Within a group the MinHash values of two texts are compared a few at a time, and the pair is
dropped as soon as the posterior probability that its similarity reaches the
threshold falls below a tolerance; the pairs that remain are verified exactly.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.llm.components import connected_components
from epispark.session import new_run_dir

RUN_WORDS = 5
SIMILARITY = 0.8
#: Bands and MinHash values in each: a pair at the threshold shares no band once in 150,000.
BANDS, ROWS = 30, 5
#: MinHash values compared before each decision, and the posterior below which a pair is dropped.
STEPS = (16, 32, 64, 150)
TOLERANCE = 1e-6
#: Texts that one task compares with as many others; larger groups are split into blocks.
BLOCK = 1024

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
MIX = [np.uint64(x) for x in _random.integers(1 << 62, 1 << 63, RUN_WORDS + 2, dtype=np.uint64) | np.uint64(1)]


def run_hashes(text: str | None) -> np.ndarray:
    """The distinct runs of five words of a text, lower case, as sorted 64-bit
    hashes.  A shorter text is one run; one without words has none."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    n = max(len(codes) - RUN_WORDS + 1, 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(RUN_WORDS, len(codes))):
        total += codes[k : k + n] * MIX[k]
    total = (total ^ (total >> np.uint64(31))) * MIX[-1]
    return np.unique(total ^ (total >> np.uint64(29)))


def min_hashes(runs: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set of runs."""
    short, least = (runs >> np.uint64(32)).astype(np.uint32), np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start : start + 2048]
        least = np.minimum(least, (FACTORS[:, None] * part + OFFSETS[:, None]).min(axis=1))
    return least


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, bands = [], []
        for text in batch.column(1):
            runs = run_hashes(text.as_py())
            if len(runs):
                values = min_hashes(runs).astype(np.uint64).reshape(BANDS, ROWS)
                mixed = np.arange(BANDS, dtype=np.uint64) * MIX[-2]
                for k in range(ROWS):
                    mixed = (mixed ^ values[:, k]) * MIX[k]
                    mixed ^= mixed >> np.uint64(32)
                keys.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest())
                bands.append(mixed.view(np.int64))
            else:
                keys.append(None)
                bands.append(None)
        columns = [batch.column(0), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs_key", "bands"])


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            runs = [run_hashes(text.as_py()).tobytes() for text in part.column("text")]
            columns = [part.column(name) for name in ("node", "groups", "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(runs, pa.binary())], ["node", "groups", "copies", "runs"])


def least_matches(compared: int) -> int:
    """Equal MinHash values of `compared` that keep a pair: with a uniform prior,
    the posterior probability of the threshold is a binomial tail."""
    tail, t = 0.0, SIMILARITY
    for matches in range(compared + 1):
        tail += math.comb(compared + 1, matches) * t**matches * (1 - t) ** (compared + 1 - matches)
        if tail >= TOLERANCE:
            return matches
    return compared


LEAST_MATCHES = {step: least_matches(step) for step in STEPS}


def similar_pairs(
    runs: list[np.ndarray], left: np.ndarray, right: np.ndarray, met: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Of each text in `left` its place and the places in `right`, after its own
    where a text is on both sides, of those at least as similar as SIMILARITY.
    Pairs that share one of the first `met` bands are left out: they meet there."""
    values = np.array([min_hashes(r) for r in runs])
    sizes = np.array([len(r) for r in runs])
    ids, owners = np.concatenate([runs[i] for i in right]), np.repeat(right, sizes[right])
    order = np.argsort(ids, kind="stable")
    ids, owners = ids[order], owners[order]
    same_side = left is right
    for at, i in enumerate(left):
        rest = right[at + 1 :] if same_side else right
        before = 0
        matches = np.zeros(len(rest), np.int64)
        for step in STEPS:
            matches += (values[rest, before:step] == values[i, before:step]).sum(axis=1)
            kept = matches >= LEAST_MATCHES[step]
            rest, matches, before = rest[kept], matches[kept], step
        if met:
            equal = values[rest, : met * ROWS] == values[i, : met * ROWS]
            rest = rest[~equal.reshape(len(rest), met, ROWS).all(axis=2).any(axis=1)]
        if not len(rest):
            continue
        starts, ends = np.searchsorted(ids, runs[i]), np.searchsorted(ids, runs[i], side="right")
        held = [owners[a:b] for a, b in zip(starts.tolist(), ends.tolist()) if b > a]
        common = np.bincount(np.concatenate(held), minlength=len(runs))[rest] if held else np.zeros(len(rest))
        rest = rest[common >= SIMILARITY * (sizes[i] + sizes[rest] - common) - 1e-9]
        if len(rest):
            yield int(i), rest


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of each text in one group of rows, and the least text it is linked
    to here, directly or through others."""
    lo, hi = int(rows["lo"].iloc[0]), int(rows["hi"].iloc[0])
    results = []
    for (_, met), group in rows.groupby(["cluster", "met"], sort=False):
        if len(group) < 2:
            continue
        group = group.sort_values("node", kind="stable")
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        runs = [np.frombuffer(r, np.uint64) for r in group["runs"]]
        every, blocks = np.arange(len(group)), group["block"].to_numpy()
        left, right = (every, every) if lo == hi else (every[blocks == lo], every[blocks == hi])
        if not len(left) or not len(right):
            continue
        links, root = np.zeros(len(group), np.int64), every.copy()

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i, partners in similar_pairs(runs, left, right, int(met)):
            partners = partners[nodes[partners] != nodes[i]]
            links[i] += copies[partners].sum()
            links[partners] += copies[i]
            for j in partners[root[partners] != root[i]].tolist():
                a, b = sorted((top(i), top(j)))
                root[b] = a
        roots = np.array([top(i) for i in every])
        results.append(pd.DataFrame({"node": nodes, "linked": nodes[roots], "links": links})[links > 0])
    return pd.concat(results) if results else pd.DataFrame({"node": [], "linked": [], "links": []}).astype("int64")


def groups_of(bands: DataFrame, components: DataFrame) -> DataFrame:
    """The groups in which each text is compared: node, cluster, blocks, and met,
    the number of bands whose pairs are left to other groups.

    A text is copied once for each block of its group.  A component whose texts
    mostly share bands is one group; one that is a long chain of small bands is
    compared band by band, whichever makes fewer copies."""
    copied = F.col("size") * F.ceil(F.col("size") / BLOCK)
    texts = components.groupBy("component").agg(F.count("*").alias("size")).withColumn("whole", copied)
    placed = bands.join(components, "node")
    # Each row of a band stands for one text, so a row counts the copies of that text.
    by_band = placed.groupBy("component").agg(F.sum(F.ceil(F.col("size") / BLOCK)).alias("by_band"))
    chains = texts.join(by_band, "component").where("by_band < whole").select("component")
    whole = components.join(texts, "component").join(chains, "component", "left_anti")
    parts = placed.join(chains, "component", "left_semi")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")
    return whole.select("node", F.col("component").alias("cluster"), F.lit(0).alias("met"), blocks).unionByName(
        parts.select("node", F.col("band").alias("cluster"), "met", blocks)
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of documents joined by links of SIMILARITY or more.

    Returns one row for each row of `docs`: doc_id, class_id (the least doc_id
    of its class, its own if it is alone), n_copies (documents with the same set
    of word runs, itself included) and n_links (other documents that are at
    least as similar as the threshold, copies included).

    A null text or one without words is alone.  A row without doc_id has a null
    class and no links.  Rows that share a doc_id are one document.  Only doc_id
    and text are read.  An empty table gives no rows.

    Copies are counted, never paired.  A group of near copies of any size is
    compared in blocks of BLOCK texts, so a task's memory is bounded; each task
    returns a row for each text, not for each pair.  Common passages that chain
    unrelated texts together cost no more than the bands they share.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.mapInArrow(_sketches, "doc_id long, runs_key binary, bands array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    known = sketches.where("runs_key is not null and doc_id is not null")
    known.groupBy("runs_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")

    # Texts that share a band are linked to the least of them.
    distinct = known.join(copies, [known.runs_key == copies.runs_key, known.doc_id == copies.node]).select("node", "bands")
    bands = distinct.select("node", F.posexplode("bands").alias("met", "band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"), F.count("*").alias("size"))
    bands.join(hubs.where("hub < last").drop("last"), "band").write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    components = connected_components(bands.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    groups_of(bands, components).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    weights = copies.groupBy("node").agg(F.sum("copies").alias("copies"))
    members = groups.groupBy("node").agg(F.collect_list(F.struct("cluster", "met", "blocks")).alias("groups"))
    members = members.join(weights, "node").withColumnRenamed("node", "doc_id")
    group_type = "array<struct<cluster: long, met: int, blocks: int>>"
    runs = (
        texts.join(members.hint("shuffle_hash"), "doc_id")
        .withColumnRenamed("doc_id", "node")
        .mapInArrow(_run_rows, f"node long, groups {group_type}, copies long, runs binary")
        .select("node", "copies", "runs", F.inline("groups"))
    )
    # Small groups share a task by hash; a large one has a task for each pair of blocks.
    packs = max(groups.count() // (BLOCK // 4), 1)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.explode(F.expr("sequence(0, blocks - 1)"))
    tasks = runs.withColumn("block", block).select("*", others.alias("other")).select(
        "node", "cluster", "met", "copies", "runs", "block",
        F.least("block", "other").alias("lo"),
        F.greatest("block", "other").alias("hi"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(packs))).otherwise(-1 - F.col("cluster")).alias("pack"),
    )
    tasks.groupBy("pack", "lo", "hi").applyInPandas(_compare, "node long, linked long, links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    classes = connected_components(links.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = copies.join(classes, "node", "left").join(counts, "node", "left")
    return sketches.select("doc_id", "runs_key").join(found, "runs_key", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("class_id"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near copies, and the one with the least doc_id of
    every class; rows without doc_id stay.  All columns are kept."""
    dropped = near_duplicates(docs).where("class_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
