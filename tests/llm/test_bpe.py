"""Byte-pair encoding against the `tokenizers` library, and how often a word is merged."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from epispark.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def encoder():
    return bpe.ForcedBoundaryBpe(bpe.read_vocabulary(VOCABULARY))


def test_ids_and_decoded_text_equal_the_library(encoder):
    # Made-up texts: runs without a space, several scripts, special tokens inside words.
    special = list(encoder.special)
    texts = [
        "", " ", "\n\n", "The the THE, (the) the's", "acgt" * 300, "a" * 60 + "人工智能模型" * 20 + "b", "Übergrößen, été À",
        "x".join(special), special[0].upper(), "tab\there\r\nthere", "😀 4,200.5%%% 'tis", "the the",
    ]
    library = Tokenizer.from_file(VOCABULARY)
    for text, ids in zip(texts, encoder.encode_batch(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_a_word_is_merged_once_whatever_surrounds_it(encoder, monkeypatch):
    merged, merge = [], encoder._merge_short

    def counted(*args):
        merged.append(int(args[-1].sum()))  # the number of words that end among the fragments
        return merge(*args)

    monkeypatch.setattr(encoder, "_merge_short", counted)
    list(encoder.encode_batch(["patients Patients PATIENTS, (patients)", "patients."]))
    list(encoder.encode_batch(["Patients, patients)."]))
    assert sum(merged) == len({"patients", ",", "(", ")", ".", ")."})


def test_full_caches_start_afresh(encoder, monkeypatch):
    texts = ["one two, Three", "three four; one", "five one two,"]
    expected = list(encoder.encode_batch(texts))
    monkeypatch.setattr(bpe, "CACHE_PIECES", 2)
    monkeypatch.setattr(bpe, "CACHE_WORDS", 2)
    assert [ids for text in texts for ids in encoder.encode_batch([text])] == expected
