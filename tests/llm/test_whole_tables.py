"""The operators over whole small tables, against plain Python."""

from __future__ import annotations

import importlib.util
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from epispark.llm import queries

_spec = importlib.util.spec_from_file_location("text_brute", os.path.join(os.path.dirname(__file__), "brute.py"))
brute = importlib.util.module_from_spec(_spec)
_spec.loader.exec_module(brute)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(tables):
    rows = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return [(r["doc_id"], r["text"]) for r in rows]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_near_duplicates(spark, tables, texts):
    got = {r.doc_id: (r.class_id, r.n_links) for r in queries.near_duplicate_classes(spark, tables).collect()}
    assert got == brute.near_duplicates(texts)


def test_token_records(spark, tables, texts, library):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_record_index(spark, tables).collect()}
    start, expected = 0, {}
    for doc_id, text in sorted(texts, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, queries.END_ID]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == expected


def test_encoding(spark, tables, texts, library):
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.encoded_documents(spark, tables).collect()}
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[doc_id] == (len(ids), brute.sha(np.array(ids, "<u4").tobytes()), brute.sha(decoded)), doc_id


def test_secrets(spark, tables, texts):
    got = {r.doc_id: r for r in queries.document_secrets(spark, tables).collect()}
    for doc_id, text in texts:
        found = brute.secrets(text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        row = got[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(f[1] == k for f in found) for k in range(3))
        assert row.base_sha256 == brute.sha(listed)
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_quality_statistics(spark, tables, texts):
    got = {r.doc_id: r for r in queries.document_quality(spark, tables).collect()}
    for doc_id, text in texts:
        row, expected = got[doc_id], brute.statistics(text)
        assert tuple(row[1:6]) == expected, doc_id
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row.kept and row.base_failed)


def test_repeated_passages(spark, tables, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in queries.documents_without_repeats(spark, tables).collect()}
    expected = brute.repeated_bytes(texts, keep_first=False)
    assert got == {i: (*row[:3], brute.sha(row[3])) for i, row in expected.items()}
