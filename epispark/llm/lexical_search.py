"""Ranked search for words, with bounds for pairs of words.

Documents are indexed in segments, each a small inverted index of its own: for
every term the documents that hold it and how often.  For the pairs of terms
that queries hold together, a second table stores per segment the greatest joint
impacts of documents that hold both.

A query reads the lists of its rarest pairs first.  What the pairs still to come
can add is bounded by their joint maxima, which two terms that seldom meet keep
far below the sum of their own maxima.  Once that bound is below the tenth best
score known, no new document can enter the result, and only the documents that
are still in the race are looked up in the remaining lists.  The pairs' tenth greatest joint
impacts give every segment such a score to start from.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A to Z are lower-cased.  A missing text has no terms.  Rows without doc_id
are left out.  Rows that repeat a document are ranked like different ones;
queries without a known term return nothing.  Columns other than the id and the text are not read.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bounds of a segment: bytes of text and documents.
SEGMENT_BYTES, SEGMENT_DOCS = 32 << 20, 1 << 16
#: Terms of queries that are held at once; more queries run in more blocks.
BLOCK_TERMS = 50_000

#: Terms end at every ASCII character but letters and digits; A to Z become a to z.
TERM_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)

INDEX = "segment long, term binary, n_docs long, n_found long, docs array<int>, counts array<int>, ids array<long>"
PAIRS = "segment long, a binary, b binary, n_docs long, bound long, kth long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class _Segment:
    """Documents gathered for one segment."""

    def __init__(self) -> None:
        self.known: defaultdict[bytes, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.ids: list[int] = []
        self.terms: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, text: bytes) -> None:
        found = terms_of(text)
        if found:
            self.ids.append(doc_id)
            self.terms.append(np.fromiter(map(self.known.__getitem__, found), np.int32, len(found)))
            self.size += len(text)

    def lists(self, number: int) -> pa.RecordBatch:
        """Every term's documents and its occurrences in them; the row of the
        empty term lists all documents and their numbers of terms."""
        n = len(self.ids)
        lengths = np.array([len(t) for t in self.terms], np.int64)
        places, counts = np.unique(
            np.concatenate(self.terms).astype(np.int64) * n + np.repeat(np.arange(n), lengths), return_counts=True
        )
        starts = np.searchsorted(places, np.arange(len(self.known) + 1) * n)
        offsets = np.concatenate([[0], n + starts])
        docs, counts = np.concatenate([np.arange(n), places % n]), np.concatenate([lengths, counts])
        columns = {
            "segment": pa.array(np.full(len(offsets) - 1, number)),
            "term": pa.array([b"", *self.known], pa.binary()),
            "n_docs": pa.array(np.diff(offsets)),
            "n_found": pa.array(np.add.reduceat(counts, offsets[:-1])),
            "docs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(docs, pa.int32())),
            "counts": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts, pa.int32())),
            "ids": pa.array([self.ids] + [None] * len(self.known), pa.list_(pa.int64())),
        }
        return pa.RecordBatch.from_pydict(columns)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, segment = TaskContext.get().partitionId() << 32, _Segment()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            segment.add(doc_id, text.as_py() or b"")
            if segment.size >= SEGMENT_BYTES or len(segment.ids) >= SEGMENT_DOCS:
                yield segment.lists(number)
                number, segment = number + 1, _Segment()
    if segment.ids:
        yield segment.lists(number)


def write_index(docs: DataFrame, folder: str) -> DataFrame:
    """Index all documents (doc_id, text) in a new folder and return the index."""
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    rows.mapInArrow(_segments, INDEX).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX).parquet(folder)


@dataclass(frozen=True)
class Query:
    """Terms of one query in pairs, those of greatest weight first; the last
    pair may hold one term only."""

    item_id: int
    pairs: list[tuple[bytes, ...]]


@dataclass(frozen=True)
class Ranking:
    """What scores depend on beside a document: N documents with L terms in all,
    and every query term's weight."""

    n_docs: int
    n_terms: int
    weights: dict[bytes, int]

    def impacts(self, term: bytes, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to the scores of documents that hold it so often."""
        m = 10 + 90 * lengths * self.n_docs // self.n_terms
        return self.weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * m))


class _Lists:
    """The lists of one segment: a term's documents and what it adds to them."""

    def __init__(self, rows: pa.Table, ranking: Ranking):
        self.rows, self.ranking, self.known = rows, ranking, {}
        self.place = {term: i for i, term in enumerate(rows["term"].to_pylist())}
        self.segment = rows["segment"][0].as_py()
        self.ids = rows["ids"][self.place[b""]].values.to_numpy(zero_copy_only=False)
        self.lengths = self._values("counts", b"")

    def _values(self, column: str, term: bytes) -> np.ndarray:
        return self.rows[column][self.place[term]].values.to_numpy().astype(np.int64)

    def __contains__(self, term: bytes) -> bool:
        return term in self.place

    def __getitem__(self, term: bytes) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.known:
            docs = self._values("docs", term)
            self.known[term] = docs, self.ranking.impacts(term, self._values("counts", term), self.lengths[docs])
        return self.known[term]


def _pair_rows(pairs: list[tuple[bytes, ...]], ranking: Ranking, k: int) -> Callable[[pa.Table], pa.Table]:
    """Per segment and pair: the number of documents that hold both terms, the
    most that the pair can add to a score, and the k-th greatest joint impact
    (null with fewer documents)."""

    def listed(rows: pa.Table) -> pa.Table:
        lists, found = _Lists(rows, ranking), []
        for pair in pairs:
            held = [lists[term] for term in pair if term in lists]
            if not held:
                continue
            joint = held[0][1] if len(pair) == 1 else np.zeros(0, np.int64)
            if len(held) == 2:
                _, left, right = np.intersect1d(held[0][0], held[1][0], assume_unique=True, return_indices=True)
                joint = held[0][1][left] + held[1][1][right]
            bound = max(int(impacts.max()) for impacts in (joint, *(one for _, one in held)) if len(impacts))
            kth = int(np.partition(joint, -k)[-k]) if len(joint) >= k else None
            found.append((lists.segment, pair[0], pair[-1], len(joint), bound, kth))
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array([row[i] for row in found], t) for i, t in enumerate(types)]
        return pa.table(columns, ["segment", "a", "b", "n_docs", "bound", "kth"])

    return listed


def _best(queries: list[Query], ranking: Ranking, start: dict[tuple[bytes, bytes], int], k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each query's k best documents of one segment."""

    def searched(rows: pa.Table, pair_rows: pa.Table) -> pa.Table:
        lists = _Lists(rows, ranking)
        bound = {(row["a"], row["b"]): row["bound"] for row in pair_rows.select(["a", "b", "bound"]).to_pylist()}
        found = [(query.item_id, *hit) for query in queries for hit in _search(query, lists, bound, start, k)]
        columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(3)]
        return pa.table(columns, ["item_id", "doc_id", "score"])

    return searched


def _search(
    query: Query, lists: _Lists, bound: dict[tuple[bytes, bytes], int], start: dict[tuple[bytes, bytes], int], k: int
) -> Iterator[tuple[int, int]]:
    """Documents of the segment that can be among the query's k best, and their
    scores."""
    pairs = [pair for pair in query.pairs if (pair[0], pair[-1]) in bound]
    left = np.cumsum([0, *(bound[pair[0], pair[-1]] for pair in reversed(pairs))])[::-1]
    least = max([1, *(start.get((pair[0], pair[-1]), 1) for pair in query.pairs)])
    scores = np.zeros(len(lists.ids), np.int64)
    racing = None
    for pair, rest in zip(pairs, left[1:]):
        if racing is None and rest + bound[pair[0], pair[-1]] < least:
            racing = np.flatnonzero(scores)
        if racing is not None:
            # No other document can reach the k best any more.
            racing = racing[scores[racing] + rest + bound[pair[0], pair[-1]] >= least]
            if not len(racing):
                return
        for term in pair:
            if term not in lists:
                continue
            docs, impacts = lists[term]
            if racing is None:
                scores[docs] += impacts
            else:
                at = np.minimum(np.searchsorted(docs, racing), len(docs) - 1)
                scores[racing] += np.where(docs[at] == racing, impacts[at], 0)
        if racing is None and len(scores) > k:
            least = max(least, int(np.partition(scores, -k)[-k]))
    racing = np.flatnonzero(scores) if racing is None else racing
    racing = racing[scores[racing] >= least]
    order = np.lexsort((lists.ids[racing], -scores[racing]))[:k]
    yield from zip(lists.ids[racing[order]].tolist(), scores[racing[order]].tolist())


def _highest(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: DataFrame, items: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of every item (item_id, text), equal
    scores by ascending doc_id: item_id, rank, doc_id, score.  Pair lists are
    written to `folder`.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))); it adds its weight times
    1e9 tf div (1000 tf + 8 m) to a document's score, where m is 10 + 90 n N div L
    for a document of n terms."""
    whole = index.where(F.col("term") == F.lit(b""))
    totals = tuple(whole.agg(*(F.coalesce(F.sum(n), F.lit(0)) for n in ("n_docs", "n_found"))).first())
    words = items.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(_item_terms, "item_id long, terms array<binary>")
    total = words.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_TERMS
    found = None
    for block in range(blocks):
        part = words.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == block)
        rows = _search_block(index, part.collect(), totals, f"{folder}/{block}", k)
        found = rows if found is None else found.union(rows)
    # Best of a part of the segments first, so that no query's rows meet in one task.
    parts = _highest(found.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(64))), k, "item_id", "part")
    return _highest(parts.drop("rank"), k, "item_id").select("item_id", "rank", "doc_id", "score")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(terms_of(text.as_py() or b""))) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])


def _search_block(index: DataFrame, items: list, totals: tuple[int, int], folder: str, k: int) -> DataFrame:
    spark = index.sparkSession
    wanted = spark.createDataFrame([(t,) for t in {t for item in items for t in item.terms} | {b""}], "term binary")
    lists = index.join(F.broadcast(wanted), "term", "left_semi")
    held = dict(lists.where(F.col("term") != F.lit(b"")).groupBy("term").agg(F.sum("n_docs")).collect())
    held = {bytes(term): df for term, df in held.items()}
    ranking = Ranking(*totals, {t: math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1))) for t, df in held.items()})
    queries = []
    for item in items:
        terms = sorted((t for t in map(bytes, item.terms) if t in held), key=lambda t: (-ranking.weights[t], t))
        queries.append(Query(item.item_id, [tuple(terms[i:i + 2]) for i in range(0, len(terms), 2)]))
    pairs = sorted({pair for query in queries for pair in query.pairs})
    segments = lists.groupBy("segment")
    segments.applyInArrow(_pair_rows(pairs, ranking, k), PAIRS).write.parquet(folder)
    stored = spark.read.schema(PAIRS).parquet(folder)
    reached = stored.where(F.col("kth").isNotNull()).groupBy("a", "b").agg(F.max("kth")).collect()
    start = {(bytes(a), bytes(b)): kth for a, b, kth in reached}
    return segments.cogroup(stored.groupBy("segment")).applyInArrow(
        _best(queries, ranking, start, k), "item_id long, doc_id long, score long"
    )
