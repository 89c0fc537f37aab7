"""Long passages that occur more than once, within a document or across them.

A suffix array puts equal beginnings next to each other, and the previous and
next smaller positions in that order tell where a passage has occurred before:
the longest-previous-factor array.  Only factors of LENGTH bytes or more matter
here, so suffixes are ordered by a hash of their first LENGTH bytes: all with
the same beginning are neighbours, and those that are not the smallest position
among them repeat an earlier one.

No task sees the whole corpus.  Each string of LENGTH bytes is dealt out by its
anchor, the block of ANCHOR bytes in it with the least hash: equal strings have
equal anchors.  Neighbouring strings share an anchor, so a document has one
stretch of text for about every (LENGTH - ANCHOR) / 2 bytes.  Stretches whose
anchor occurs once repeat nothing, equal stretches repeat each other whole, and
only different stretches with one anchor have their suffixes ordered.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.session import new_run_dir

LENGTH, ANCHOR = 400, 64
#: Stretches whose suffixes one task orders; the strings of an anchor that has more are dealt out by their hash.
STRETCHES = 4_000
#: Starts of a text handled at once.
CHUNK = 1 << 22

_random = np.random.default_rng(9)
BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
STRETCH_FIELDS = "content long, anchor long, holder long, at long, members long, data binary"


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(
        np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x, np.uint64)]), dtype=np.uint64) for x in (BASE, inverse)
    )


class StringHashes:
    """Hashes of any substring of some bytes, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(1 << max(len(data), 1 << 16).bit_length())
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * self.up[: len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        return mixed ^ (mixed >> np.uint64(29))


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start of the strings with one anchor, one after the other,
    with the hashes of the anchor and of all the text that they cover."""
    parts = []
    for begin in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[begin : begin + CHUNK + LENGTH - 1]
        hashes, starts = StringHashes(part), np.arange(len(part) - ANCHOR + 1)
        # Hash and place in one number: the least is the leftmost of the least.
        least = (hashes.of(starts, starts + ANCHOR) & np.uint64(0xFFFFFFFFFF000000)) | starts.astype(np.uint64)
        reach, width = 1, LENGTH - ANCHOR + 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        place = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.concatenate([first[1:], [len(place)]]) - 1
        anchor = hashes.of(place[first], place[first] + ANCHOR)
        content = hashes.of(first, last + LENGTH) ^ (last - first).astype(np.uint64) * MIX
        parts.append((first + begin, last + begin, anchor.view(np.int64), content.view(np.int64)))
    if not parts:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different stretches of each text, and how often each occurs in it."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for key, text in zip(batch.column(0).slice(start, 500).to_pylist(), batch.column(1).slice(start, 500)):
                _, _, anchor, content = stretches(_bytes(text.as_py()))
                content, where, times = np.unique(content, return_index=True, return_counts=True)
                for column, values in zip(columns, (np.full(len(content), key), anchor[where], content, times)):
                    column.append(values)
            arrays = [pa.array(np.concatenate(column).astype(np.int64)) for column in columns]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "anchor", "content", "times"])


def _stretch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches asked for in `wanted`, an array of (content, members)."""
    names = [field.split()[0] for field in STRETCH_FIELDS.split(", ")]
    for batch in batches:
        for key, text, wanted in zip(*(batch.column(i) for i in range(3))):
            data, members = _bytes(text.as_py()), {w["content"]: w["members"] for w in wanted.as_py()}
            rows = []
            for first, last, anchor, content in zip(*(x.tolist() for x in stretches(data))):
                if content in members:
                    rows.append((content, anchor, key.as_py(), first, members.pop(content), data[first : last + LENGTH].tobytes()))
            if rows:
                types = [*[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repeated_starts(suffixes: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes given by the hash of their beginning, whether it occurs
    elsewhere, and whether it occurs at a smaller position: a longest previous
    factor of LENGTH or more."""
    order = np.lexsort((positions, suffixes))
    same = suffixes[order][1:] == suffixes[order][:-1]
    elsewhere, earlier = np.zeros((2, len(order)), bool)
    earlier[order[1:]] = same
    elsewhere[order[1:]] = same
    elsewhere[order[:-1]] |= same
    return elsewhere, earlier


def _suffixes(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all strings in some stretches, with the number of the stretch
    and the start in it."""
    data, sizes = np.frombuffer(b"".join(rows["data"]), np.uint8), rows["data"].map(len).to_numpy()
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = inside + np.repeat(np.cumsum(sizes) - sizes, counts)
    return StringHashes(data).of(start, start + LENGTH), owner, inside


def _spans(flags: np.ndarray) -> bytes:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return np.column_stack([edges[::2], edges[1::2] - 1]).astype("<i4").tobytes()


def _ordered(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated starts of each stretch, from all stretches with its anchor."""
    rows = rows.sort_values(["holder", "at"], kind="stable").reset_index(drop=True)
    suffixes, owner, inside = _suffixes(rows)
    # Positions grow with the document, then with the place in it.
    place = np.lexsort((rows["at"].to_numpy()[owner] + inside, rows["holder"].to_numpy()[owner]))
    positions = np.empty(len(place), np.int64)
    positions[place] = np.arange(len(place))
    flags = repeated_starts(suffixes, positions)
    ends = np.flatnonzero(np.diff(owner)) + 1
    return pd.DataFrame(
        {
            "content": rows["content"],
            "elsewhere": [_spans(part) for part in np.split(flags[0], ends)],
            "earlier": [_spans(part) for part in np.split(flags[1], ends)],
        }
    )


def _dealt(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """The strings of stretches in `blocks` parts by their hash, packed."""
    for batch in batches:
        rows = batch.to_pandas()
        suffixes, owner, inside = _suffixes(rows)
        packed = np.column_stack(
            [suffixes.view(np.int64), rows["holder"].to_numpy()[owner], rows["at"].to_numpy()[owner] + inside, rows["content"].to_numpy()[owner], inside]
        )
        block = (suffixes % np.uint64(blocks)).astype(np.int64)
        packed = packed[np.argsort(block, kind="stable")]
        found, counts = np.unique(block, return_counts=True)
        parts = np.split(packed, np.cumsum(counts)[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "strings"])


def _ordered_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated starts among the strings of one part, by stretch."""
    packed = np.frombuffer(b"".join(rows["strings"]), np.int64).reshape(-1, 5)
    packed = packed[np.lexsort((packed[:, 2], packed[:, 1]))]
    elsewhere, earlier = repeated_starts(packed[:, 0], np.arange(len(packed)))
    found = pd.DataFrame({"content": packed[:, 3], "start": packed[:, 4], "earlier": earlier})[elsewhere]
    grouped = found.sort_values(["content", "start"]).groupby("content")
    return pd.DataFrame(
        [(content, g["start"].to_numpy("<i4").tobytes(), g["start"][g["earlier"]].to_numpy("<i4").tobytes()) for content, g in grouped],
        columns=["content", "elsewhere", "earlier"],
    ).astype({"content": "int64"})


def _joined_starts(rows: pd.DataFrame) -> pd.DataFrame:
    """Single starts of one stretch from all parts, as spans."""
    spans = []
    for name in ("elsewhere", "earlier"):
        starts = np.frombuffer(b"".join(rows[name]), "<i4")
        flags = np.zeros(starts.max() + 1 if len(starts) else 0, bool)
        flags[starts] = True
        spans.append(_spans(flags))
    return pd.DataFrame({"content": rows["content"].iloc[:1], "elsewhere": spans[:1], "earlier": spans[1:]})


def _cut(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, key, text, known in zip(*(batch.column(i) for i in range(4))):
            data = _bytes(text.as_py())
            edges = np.zeros(len(data) + 1, np.int64)
            found = {k["content"]: k for k in known.as_py() or ()}
            for first, last, _, content in zip(*(x.tolist() for x in stretches(data))) if found else ():
                repeat = found.get(content)
                if repeat is None:
                    continue
                spans = repeat["elsewhere"]
                if keep_first and repeat["holder"] == key.as_py():
                    spans, repeat["holder"] = repeat["earlier"], None
                elif repeat["times"] > 1:
                    spans = None
                pairs = np.array([[0, last - first]]) if spans is None else np.frombuffer(spans, "<i4").reshape(-1, 2)
                np.add.at(edges, first + pairs[:, 0], 1)
                np.add.at(edges, first + pairs[:, 1] + LENGTH, -1)
            removed = np.cumsum(edges[:-1]) > 0
            n_spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            rows.append((doc_id.as_py(), len(data), int(removed.sum()), n_spans, data[~removed].tobytes()))
        types, names = [*[pa.int64()] * 4, pa.binary()], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)


def cut_repeated_passages(docs: DataFrame, keep_first: bool = True, stretches_per_task: int = STRETCHES) -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts
    elsewhere: at an earlier place with `keep_first` (by doc_id, then by place),
    at any other place without it.

    Returns one row for each row of `docs`: doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept, the remaining UTF-8 bytes.  Strings are
    judged on the input, not on what is left, and never cross documents.

    A null or empty text has no bytes.  Rows without doc_id are compared as well;
    repeated rows are copies of each other and share a doc_id, so `keep_first`
    keeps the first passage in each of them.  Only doc_id and text are read.  An
    empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeated-passages")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("key"), text.alias("text"))
    long_texts = texts.where(F.octet_length("text") >= LENGTH).select("key", "text")
    long_texts.mapInArrow(_stretch_rows, "key long, anchor long, content long, times long").write.parquet(f"{folder}/stretches")
    rows = spark.read.parquet(f"{folder}/stretches")

    contents = rows.groupBy("anchor", "content").agg(F.sum("times").alias("times"), F.min("key").alias("holder"))
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("members"), F.sum("times").alias("all")).where("all > 1")
    contents.join(anchors.drop("all"), "anchor").write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")

    wanted = contents.where("members > 1").groupBy("holder").agg(F.collect_list(F.struct("content", "members")).alias("wanted"))
    wanted = wanted.withColumnRenamed("holder", "key").hint("shuffle_hash")
    long_texts.join(wanted, "key").select("key", "text", "wanted").mapInArrow(_stretch_texts, STRETCH_FIELDS).write.parquet(f"{folder}/texts")
    # A key that several rows share may give a stretch twice.
    different = spark.read.parquet(f"{folder}/texts").dropDuplicates(["content"])
    total = contents.where("members > 1").count()
    usual, large = (different.where(f"members {sign} {stretches_per_task}") for sign in ("<=", ">"))
    fields = "content long, elsewhere binary, earlier binary"
    packs = max(total // stretches_per_task, 1)
    ordered = usual.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(packs))).applyInPandas(_ordered, fields)
    dealt = large.drop("anchor", "members").mapInArrow(lambda batches: _dealt(batches, packs), "block long, strings binary")
    starts = dealt.groupBy("block").applyInPandas(_ordered_block, fields)
    ordered.union(starts.groupBy("content").applyInPandas(_joined_starts, fields)).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")

    repeats = contents.join(ordered, "content", "left").where("times > 1 or length(elsewhere) > 0")
    known = rows.select("key", "content").join(repeats.drop("anchor", "members"), "content")
    known = known.groupBy("key").agg(
        F.collect_list(F.struct("content", "times", "holder", "elsewhere", F.coalesce("earlier", F.lit(b"")).alias("earlier"))).alias("known")
    )
    return (
        texts.join(known.hint("shuffle_hash"), "key", "left")
        .select("doc_id", "key", "text", "known")
        .mapInArrow(lambda batches: _cut(batches, keep_first), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
