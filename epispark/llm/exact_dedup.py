"""Exact copies among documents that arrive in batches.

A store keeps one immutable snapshot for every batch: its members, the texts it
was the first to bring, and static binary-fuse filters over the digests of
those texts.  The digests of a new batch are screened by the filters of all
snapshots.  Only digests that pass are joined with the stored texts, where the
bytes are compared; copies within the new batch are grouped on their own.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space; a missing text is empty.  Of equal texts the row with the
smallest doc_id stays.  A row without doc_id counts as a copy, and stays only if
no equal text has a doc_id.  Rows that repeat a doc_id and its text are one
document: all of them are marked alike.  Other columns are not read.

Layout of a store, each table partitioned by snapshot:

    members   doc_id, text_sha256       every row
    texts     text_sha256, first_id, n, text   texts new in this snapshot
    copies    text_sha256, first_id, n  texts that an earlier snapshot brought
    filters   bucket, buckets, seed, window, slots
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digests per filter, and per task that screens a large batch, on average.
KEYS_PER_FILTER = 1 << 13
#: A text that makes up more than one in so many rows is joined by broadcast.
HOT_SHARE = 1000

SCHEMAS = {
    "members": "doc_id long, text_sha256 string, snapshot long",
    "texts": "text_sha256 string, first_id long, n long, text string, snapshot long",
    "copies": "text_sha256 string, first_id long, n long, snapshot long",
    "filters": "bucket long, buckets long, seed long, window long, slots binary, snapshot long",
}


@dataclass(frozen=True)
class FuseFilter:
    """A static set of 64-bit keys: a key is held if the fingerprints at its
    three places combine to its own.  No key of the set is ever missed; another
    key passes once in 65,536 times."""

    seed: int
    window: int
    slots: np.ndarray

    @staticmethod
    def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
        # The finaliser of MurmurHash3.
        h = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return h ^ (h >> np.uint64(33))

    @classmethod
    def _places(cls, keys: np.ndarray, seed: int, window: int, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Three places of every key, one in each of three adjoining windows,
        and its fingerprint."""
        h, offsets = cls._mixed(keys, 2 * seed), cls._mixed(keys, 2 * seed + 1)
        first = ((h >> np.uint64(32)) * np.uint64(n_slots // window - 2)) >> np.uint64(32)
        places = [
            (first + np.uint64(i)) * np.uint64(window) + ((offsets >> np.uint64(20 * i)) & np.uint64(window - 1))
            for i in range(3)
        ]
        return np.stack(places).astype(np.int64), (h & np.uint64(0xFFFF)).astype(np.uint16)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        # Window and number of slots that let nearly every set be peeled (Graf and Lemire, 2022).
        window = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
        factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        windows = max(3, int(np.ceil(n * factor / window)) + 1)
        seed = 0
        while True:
            slots = cls._assigned(keys, seed, window, windows * window)
            if slots is not None:
                return cls(seed, window, slots)
            seed += 1
            windows += seed % 4 == 0

    @classmethod
    def _assigned(cls, keys: np.ndarray, seed: int, window: int, n_slots: int) -> np.ndarray | None:
        """Fingerprints of all slots, or None if the keys cannot be peeled."""
        places, prints = cls._places(keys, seed, window, n_slots)
        count = np.bincount(places.ravel(), minlength=n_slots)
        held = np.zeros(n_slots, np.int64)
        for row in places:
            np.bitwise_xor.at(held, row, np.arange(len(keys)))
        order, alone = [], np.flatnonzero(count == 1)
        # A key that is alone in a slot is taken out, which leaves others alone in theirs.
        while len(alone):
            taken, where = np.unique(held[alone], return_index=True)
            order.append((taken, alone[where]))
            touched = places[:, taken]
            np.subtract.at(count, touched.ravel(), 1)
            np.bitwise_xor.at(held, touched.ravel(), np.tile(taken, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(taken) for taken, _ in order) < len(keys):
            return None
        slots = np.zeros(n_slots, np.uint16)
        for taken, own in reversed(order):
            slots[own] = prints[taken] ^ np.bitwise_xor.reduce(slots[places[:, taken]], axis=0)
        return slots

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.window, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[places], axis=0) == prints


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _read(spark: SparkSession, store: str, table: str, below: int | None = None) -> DataFrame:
    """A table of the store, or of its snapshots below a number."""
    if below == 0:
        return spark.createDataFrame([], SCHEMAS[table])
    rows = spark.read.schema(SCHEMAS[table]).parquet(f"{store}/{table}")
    return rows if below is None else rows.where(F.col("snapshot") < below)


def _key() -> Column:
    return F.xxhash64("text_sha256")


def _row(doc_id: str) -> Column:
    """What a row is joined by beside its digest: its doc_id, if it has one."""
    return F.coalesce(F.col(doc_id), F.xxhash64("text_sha256"))


def _texts(docs: DataFrame) -> DataFrame:
    """Every row's normalised text with its digest: text, text_sha256, row."""
    text = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    return text.withColumn("text_sha256", F.sha2("text", 256)).select("text", "text_sha256", _row("doc_id").alias("row"))


def _filter_of(group: pa.Table) -> pa.Table:
    built = FuseFilter.build(group["key"].to_numpy())
    columns = [group["bucket"][:1], group["buckets"][:1], [built.seed], [built.window], [built.slots.tobytes()]]
    return pa.table(dict(zip(("bucket", "buckets", "seed", "window", "slots"), columns)))


def _screened(digests: pa.Table, filters: pa.Table) -> pa.Table:
    """Digests that some filter of their bucket holds."""
    keys = digests["key"].to_numpy()
    passed = np.zeros(len(keys), bool)
    for row in filters.to_pylist() if len(keys) else ():
        passed |= FuseFilter(row["seed"], row["window"], np.frombuffer(row["slots"], np.uint16)).holds(keys)
    return digests.select(["text_sha256", "first_id", "n"]).filter(pa.array(passed))


def _known(groups: DataFrame, n_rows: int, docs: DataFrame, store: str, snapshot: int) -> DataFrame:
    """Texts of a batch that an earlier snapshot holds, byte for byte."""
    spark = docs.sparkSession
    filters = _read(spark, store, "filters", snapshot)
    passed = None
    # Snapshots of one size share their number of buckets and are screened together.
    for (buckets,) in filters.select("buckets").distinct().collect():
        parts = -(-n_rows // (buckets * KEYS_PER_FILTER))
        bucket = F.pmod(_key(), F.lit(buckets)).alias("bucket")
        part = F.pmod(F.hash("text_sha256"), F.lit(parts)).alias("part")
        dealt = groups.select("*", _key().alias("key"), bucket, part)
        copied = filters.where(F.col("buckets") == buckets).select(
            "bucket", "seed", "window", "slots", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
        )
        held = dealt.groupBy("bucket", "part").cogroup(copied.groupBy("bucket", "part")).applyInArrow(
            _screened, "text_sha256 string, first_id long, n long"
        )
        passed = held if passed is None else passed.union(held)
    if passed is None:
        return groups.limit(0)
    stored = _read(spark, store, "texts", snapshot)
    matched = passed.distinct().join(stored.select("text_sha256"), "text_sha256")
    new = matched.withColumn("row", _row("first_id")).join(_texts(docs), ["row", "text_sha256"]).withColumnRenamed("text", "new_text")
    equal = new.join(stored.select("text_sha256", "text"), "text_sha256").where(F.col("new_text") == F.col("text"))
    return equal.select("text_sha256", "first_id", "n").distinct()


def add_batch(docs: DataFrame, store: str, snapshot: int) -> None:
    """Add documents to the store as the snapshot of this number, which must be
    one above the last (0 in a new store).  Adding a snapshot again after a
    failure replaces its files."""
    spark = docs.sparkSession

    def write(rows: DataFrame, table: str) -> DataFrame:
        path = f"{store}/{table}/snapshot={snapshot}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    digest = F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    members = write(docs.select(F.col("doc_id").cast("long"), digest), "members")
    groups = members.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    copies = write(_known(groups, members.count(), docs, store, snapshot), "copies")
    new = groups.join(copies.select("text_sha256"), "text_sha256", "left_anti")
    # The texts themselves are dealt by doc_id, which no group of copies makes hot.
    found = new.withColumn("row", _row("first_id")).join(_texts(docs), ["row", "text_sha256"])
    texts = write(found.dropDuplicates(["row", "text_sha256"]).select("text_sha256", "first_id", "n", "text"), "texts")
    buckets = 1 << max(0, (texts.count() - 1) // KEYS_PER_FILTER).bit_length()
    keyed = texts.select(F.pmod(_key(), F.lit(buckets)).alias("bucket"), F.lit(buckets).cast("long").alias("buckets"), _key().alias("key"))
    write(keyed.groupBy("bucket").applyInArrow(_filter_of, SCHEMAS["filters"].removesuffix(", snapshot long")), "filters")


def stored_documents(spark: SparkSession, store: str) -> DataFrame:
    """Every row ever added: doc_id, keep_id (of the row that stays),
    group_size, kept, text_sha256."""
    later = _read(spark, store, "copies").groupBy("text_sha256").agg(F.min("first_id").alias("later_id"), F.sum("n").alias("more"))
    classes = (
        _read(spark, store, "texts").select("text_sha256", "first_id", "n").join(later, "text_sha256", "left")
        .select("text_sha256", F.least("first_id", "later_id").alias("keep_id"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("group_size"))
    )
    members = _read(spark, store, "members").select("doc_id", "text_sha256")
    # At most HOT_SHARE texts can be this frequent.
    hot = F.col("group_size") > members.count() / HOT_SHARE
    frequent = F.broadcast(classes.where(hot).withColumnsRenamed({"keep_id": "hot_id", "group_size": "hot_size"}))
    marked = members.join(frequent, "text_sha256", "left")
    # Rows of frequent texts are done: their own ids spread them over the tasks of the second join.
    key = F.when(F.col("hot_size").isNull(), F.col("text_sha256")).otherwise(F.col("doc_id").cast("string"))
    others = classes.where(~hot).withColumnRenamed("text_sha256", "key")
    keep_id = F.when(F.col("hot_size").isNull(), F.col("keep_id")).otherwise(F.col("hot_id"))
    return marked.withColumn("key", key).join(others, "key", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("hot_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def exact_copies(docs: DataFrame, store: str) -> DataFrame:
    """Find the exact copies in one table through a new store at `store`: the
    half with the smaller ids becomes the first snapshot, the other half
    arrives after it."""
    middle = docs.select(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    add_batch(docs.where(early), store, 0)
    add_batch(docs.where(~early), store, 1)
    return stored_documents(docs.sparkSession, store)
