"""Record files end by their bytes."""

from __future__ import annotations

import collections
import os
from urllib.parse import unquote, urlparse

import pytest
from tokenizers import Tokenizer

from epispark.llm import token_records

END_ID = 2


@pytest.mark.parametrize("file_bytes", [1, 3000])
def test_files_end_before_they_pass_their_size(spark, scratch_dir, file_bytes):
    # Made-up texts; two of them are longer than a file may be.
    texts = {i: f"word{i} and more words " * (400 if i in (7, 50) else i % 9) for i in range(120)}
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = token_records.write_token_records(docs, vocabulary, scratch_dir, END_ID, file_bytes).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(texts)

    library, start = Tokenizer.from_file(vocabulary), 0
    records = collections.Counter(r.file for r in rows)
    for row in rows:
        path = unquote(urlparse(row.file).path)
        assert os.path.getsize(path) <= file_bytes or records[row.file] == 1
        with open(path, "rb") as file:
            doc_id, ids = token_records.read_frame(file, row.offset, row.length)
        assert doc_id == row.doc_id
        assert ids.tolist() == [*library.encode(texts[doc_id], add_special_tokens=False).ids, END_ID]
        assert row.start == start
        start += len(ids)
    if file_bytes > 1:
        assert max(records.values()) > 1
