"""Token ids as length-delimited binary records, with an offset index.

A record file is a sequence of frames, one for each document, in ascending
doc_id order within and across files:

    length      unsigned 64-bit, bytes of the payload
    checksum    unsigned 32-bit, masked CRC-32 of the length
    payload     form (1 byte), doc_id (signed 64-bit), ids
    checksum    unsigned 32-bit, masked CRC-32 of the payload
    line feed   1 byte

All numbers are little-endian.  `form` is the width of an id in bytes, 2 or 4,
plus 16 where the document has no doc_id.  Frames are written through Spark's
own file committer, so they reach any store Spark can write to and a task that
runs twice leaves one copy.  The index has one row for each frame: a trainer
shuffles the rows and reads each frame at its offset with `read_frame`.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epispark.llm.bpe import ASCII_WORDS, read_vocabulary, splits_as_expected

#: Entries of a worker's cache of encoded pieces; when it is full it starts afresh.
CACHE_PIECES = 700_000
#: Texts encoded together.
BATCH = 256
#: Bytes after which a record file ends; a longer record has a file of its own.
FILE_BYTES = 32 << 20
#: Bytes of a frame around its payload, and of the payload before the ids.
HEAD, TAIL, KEY = 12, 5, 9
NO_DOC_ID = 16

INDEX_FIELDS = "file string, doc_id long, offset long, length long, start_in_file long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and shifted by a constant, so that a checksum stored in
    checksummed data does not weaken it."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, wide: bool) -> bytes:
    """One record: see the module's layout."""
    form = (4 if wide else 2) + (NO_DOC_ID if doc_id is None else 0)
    payload = struct.pack("<Bq", form, doc_id or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload)), b"\n")
    )


def parse_frame(data: bytes, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """doc_id, ids and the offset after the frame at `offset`; ValueError where
    a checksum or the length is wrong."""
    length, crc = struct.unpack_from("<QI", data, offset)
    if masked_crc(data[offset : offset + 8]) != crc:
        raise ValueError(f"damaged length at byte {offset}")
    body, end = offset + HEAD, offset + HEAD + length
    payload = data[body:end]
    if len(data) < end + TAIL or struct.unpack_from("<I", data, end)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {offset}")
    form, doc_id = struct.unpack_from("<Bq", payload)
    ids = np.frombuffer(payload, f"<u{form & ~NO_DOC_ID}", offset=KEY)
    return None if form & NO_DOC_ID else doc_id, ids, end + TAIL


def read_frame(file: BinaryIO, offset: int, length: int) -> tuple[int | None, np.ndarray]:
    """The document whose index row has this offset and length."""
    file.seek(offset)
    return parse_frame(file.read(length))[:2]


class PieceEncoder:
    """The `tokenizers` library behind a cache of the pieces between spaces and
    line feeds, which always end a word, so that a repeated word is encoded
    once."""

    def __init__(self, vocabulary_json: str):
        self.library = Tokenizer.from_str(vocabulary_json)
        self.library.no_padding()
        self.library.no_truncation()
        self.wide = self.library.get_vocab_size() > 0xFFFF
        # Printable ASCII without a special token.
        special = "|".join(re.escape(token.content) for token in self.library.get_added_tokens_decoder().values())
        plain = f"(?!.*(?:{special}))[ -~]*" if special else "[ -~]*"
        self._is_plain = re.compile(plain if splits_as_expected(self.library) else "(?!)").fullmatch
        self._pieces: dict[str, bytes] = {}

    def _encode_missing(self, pieces: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Ids of each piece.  Plain ASCII needs only the library's merging;
        anything else goes through all of its steps."""
        tokenize, is_plain, rest = self.library.model.tokenize, self._is_plain, []
        for piece in pieces:
            if is_plain(piece):
                yield piece, [token.id for word in ASCII_WORDS.findall(piece.lower()) for token in tokenize(word)]
            else:
                rest.append(piece)
        for start in range(0, len(rest), 10_000):
            block = rest[start : start + 10_000]
            for piece, encoded in zip(block, self.library.encode_batch_fast(block, add_special_tokens=False)):
                yield piece, encoded.ids

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self._pieces) >= CACHE_PIECES:
            self._pieces = {}
        known = self._pieces
        split = [text.replace("\n", " ").split(" ") for text in texts]
        for piece, ids in self._encode_missing(list(set().union(*split).difference(known))):
            known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        for pieces in split:
            yield np.frombuffer(b"".join([known[piece] for piece in pieces]), "<u4")


@functools.lru_cache(maxsize=2)
def piece_encoder(vocabulary_json: str) -> PieceEncoder:
    """The encoder of a vocabulary, built once in each Python process."""
    return PieceEncoder(vocabulary_json)


def _files(
    batches: Iterator[pa.RecordBatch], vocabulary_json: str, end_id: int, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The contents of each record file, without its last line feed, which the writer adds."""
    encoder = piece_encoder(vocabulary_json)
    wide = encoder.wide or end_id > 0xFFFF
    frames, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            encoded = encoder.encode_batch([text or "" for text in part.column(1).to_pylist()])
            for key, ids in zip(part.column(0).to_pylist(), encoded):
                record = frame(key, np.append(ids, end_id), wide)
                if frames and size + len(record) > file_bytes:
                    yield _file(frames)
                    frames, size = [], 0
                frames.append(record)
                size += len(record)
    if frames:
        yield _file(frames)


def _file(frames: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([b"".join(frames)[:-1]], pa.binary())], ["file"])


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in INDEX_FIELDS.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data, offset, start, rows = memoryview(content.as_buffer()), 0, 0, []
            while offset < len(data):
                doc_id, ids, after = parse_frame(data, offset)
                crc = zlib.crc32(ids.astype("<u4").tobytes())
                rows.append((path.as_py(), doc_id, offset, after - offset, start, len(ids), crc))
                offset, start = after, start + len(ids)
            if rows:
                types = [pa.string(), *[pa.int64()] * 6]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def write_token_records(
    docs: DataFrame, vocabulary_path: str, folder: str, end_id: int, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Encode every whole text, append `end_id`, and write records to
    `folder`/records and their index to `folder`/index.  Returns the index.

    The index is made from the written files, whose checksums are checked on
    the way: file, doc_id, offset and length in bytes, start (ids of all
    documents before it), start_in_file, n_tokens and ids_crc32 (CRC-32 of the
    ids as unsigned 32-bit integers).

    A null or empty text is a record of the end id alone; rows without doc_id
    come first; repeated rows are all written, those of one doc_id next to each
    other.  Only doc_id and text are read, so other columns may have any name.
    An empty table gives an empty index.  Texts are dealt out by ranges of
    doc_id; a task holds a few hundred of them and one record file, which ends
    before it passes `file_bytes` unless it has a single record.
    """
    spark, vocabulary = docs.sparkSession, read_vocabulary(vocabulary_path)
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(lambda batches: _files(batches, vocabulary, end_id, file_bytes), "file binary")
        .select(F.col("file").cast("string"))
        .write.option("lineSep", "\n")
        .option("maxRecordsPerFile", 1)
        .text(f"{folder}/records")
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    rows = files.select("path", "content").mapInArrow(_index_rows, INDEX_FIELDS)
    rows.write.parquet(f"{folder}/frames")
    rows = spark.read.parquet(f"{folder}/frames")
    # One row for each file: its ids follow those of the files before it.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids"), F.min_by("doc_id", "offset").alias("first_id"))
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    index = rows.join(starts, "file").withColumn("start", F.col("ids_before") + F.col("start_in_file"))
    index.drop("ids_before").write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index of the records in `folder`."""
    return spark.read.parquet(f"{folder}/index")
