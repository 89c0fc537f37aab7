"""Toxicity from confirmed examples and unlabelled text.

Only some toxic documents are marked, and unmarked text is not known to be
clean.  The classifier is a logistic model that minimises the non-negative
positive-unlabelled risk: unlabelled text counts as clean, less the share of
toxic text in it (the class prior), and never below zero, which keeps the model
from fitting the unlabelled part too well.

Features are the distinct words of a text and their beginnings, so that a form
of a word that no example has is still known by its stem.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.session import new_run_dir

#: Bounds of the rows that a model is fitted on, each chosen by a hash of doc_id.
TOXIC_ROWS, UNLABELLED_ROWS = 4_000, 12_000
#: Features that a model keeps at most, and how much likelier each must be in toxic text.
FEATURES, LIFT = 4_000, 3.0
#: Standard errors by which a feature's share in toxic text must exceed that in other text.
ERRORS = 4
STEMS = range(4, 10)
BUCKETS = 1 << 22
#: Words whose weight a worker remembers; when it is full it starts afresh.
CACHE_WORDS = 100_000

WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashed features of one word: itself and its beginnings."""
    names = [f"{word}$", *(word[:n] for n in STEMS if n <= len(word))]
    return [zlib.crc32(name.encode("utf-8", "surrogatepass")) % BUCKETS for name in names]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hashed feature; a text's score is the sigmoid of the bias and
    the weights of its distinct words."""

    bias: float
    weights: dict[int, float] = field(default_factory=dict)

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def scores(self, texts: Iterable[pa.StringScalar], known: dict[str, float]) -> np.ndarray:
        """Scores of some texts; `known` remembers the weights of words."""
        sums = []
        for text in texts:
            if len(known) > CACHE_WORDS:
                known.clear()
            total = self.bias
            for word in set(WORD.findall((text.as_py() or "").lower())):
                weight = known.get(word)
                if weight is None:
                    weight = known[word] = self.word_weight(word)
                total += weight
            sums.append(total)
        return 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            np.array([f for word in sorted(set(WORD.findall((text.as_py() or "").lower()))) for f in word_features(word)], "<u4").tobytes()
            for text in batch.column(1)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["toxic", "features"])


def non_negative_pu(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.05, decay: float = 1e-3
) -> ToxicityModel:
    """Fit the model on feature lists of toxic and of unlabelled texts."""
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel(base)
    held = []
    for rows in (toxic, unlabelled):
        held.append(np.zeros(BUCKETS, np.float32))
        for row in rows:
            held[-1][np.unique(row)] += 1
    # Only features of some toxic texts can be chosen; the rest of the long arrays is let go.
    some = np.flatnonzero(held[0] >= 3)
    shares = [counts[some] / np.float32(len(rows)) for counts, rows in zip(held, (toxic, unlabelled))]
    del held
    lift = shares[0] / np.maximum(shares[1], 0.5 / len(unlabelled))
    error = np.sqrt(np.maximum(shares[1], 1 / len(unlabelled)) * (1 / len(toxic) + 1 / len(unlabelled)))
    chosen = np.flatnonzero((lift >= LIFT) & (shares[0] - shares[1] >= ERRORS * error))
    chosen = some[chosen[np.argsort(-shares[0][chosen] * np.log(lift[chosen]), kind="stable")][:FEATURES]]
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    sides = []
    for rows in (toxic, unlabelled):
        columns = [found[found >= 0] for found in (place[row] for row in rows)]
        sides.append((np.repeat(np.arange(len(rows)), [len(c) for c in columns]), np.concatenate(columns), len(rows)))
    weights, bias = np.zeros(len(chosen)), base
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for step in range(1, steps + 1):
        z = [np.bincount(row, weights[column], n) + bias for row, column, n in sides]
        p = [sigmoid(x) for x in z]
        # Risk of calling clean text toxic: unlabelled text, less the toxic text in it.
        clean_risk = np.logaddexp(0, z[1]).mean() - prior * np.logaddexp(0, z[0]).mean()
        toxic_pull = prior * (p[0] - 1) / len(toxic)
        clean_pull = [-prior * p[0] / len(toxic), p[1] / len(unlabelled)]
        if clean_risk >= 0:
            pulls = [toxic_pull + clean_pull[0], clean_pull[1]]
        else:
            pulls = [-clean_pull[0], -clean_pull[1]]
        slope = np.zeros(len(chosen) + 1)
        for (row, column, _), pull in zip(sides, pulls):
            slope[:-1] += np.bincount(column, pull[row], len(chosen))
            slope[-1] += pull.sum()
        slope[:-1] += decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(float(bias), dict(zip(chosen.tolist(), weights.tolist())))


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic) and the texts of `docs`.

    Toxic examples are up to TOXIC_ROWS documents labelled 1, unlabelled text up
    to UNLABELLED_ROWS of all documents, whatever their label, as the risk expects;
    both are chosen by a hash of doc_id.  `prior`
    is the share of toxic documents; by default it is taken from the labels.
    Without toxic examples every text scores the prior.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    toxic = marked.where("toxic = 1").select("doc_id").distinct()
    if prior is None:
        share = marked.agg(F.avg("toxic")).first()[0]
        prior = 0.01 if share is None else share
    prior = min(max(float(prior), 0.001), 0.9)
    mixed = F.xxhash64("doc_id")
    every = docs.select("doc_id").where("doc_id is not null")
    chosen = (
        toxic.orderBy(mixed, "doc_id").limit(TOXIC_ROWS).withColumn("toxic", F.lit(1))
        .union(every.orderBy(mixed, "doc_id").limit(UNLABELLED_ROWS).withColumn("toxic", F.lit(0)))
    )
    folder = new_run_dir(docs.sparkSession, "toxicity-features")
    (
        docs.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .select("toxic", "text")
        .mapInArrow(_feature_rows, "toxic int, features binary")
        .write.parquet(folder)
    )
    # Read a part at a time, so that the driver holds the features once.
    sides = ([], [])
    for row in docs.sparkSession.read.parquet(folder).toLocalIterator():
        if row.features:
            sides[1 - row.toxic].append(np.frombuffer(row.features, "<u4"))
    return non_negative_pu(*sides, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every whole text.  A
    null or empty text scores the model's bias.  Repeated rows are all scored;
    only doc_id and text are read; an empty table gives no rows."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = pa.array(model.scores(batch.column(1), known))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {key}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float) -> DataFrame:
    """The documents that score below `least`, with all columns and no shuffle."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(place), known) < least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
