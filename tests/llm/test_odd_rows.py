"""Small rows made up for the tests: nulls, empty and long texts, repeated rows,
extra columns with clashing names, and empty tables."""

from __future__ import annotations

import importlib.util
import os

import pytest

from epispark.llm import bpe, chat_format, decontaminate, license_scan, ngram_join, quality_rules, repeated_passages
from epispark.llm import secret_scan, token_records, toxicity

_spec = importlib.util.spec_from_file_location("text_brute", os.path.join(os.path.dirname(__file__), "brute.py"))
brute = importlib.util.module_from_spec(_spec)
_spec.loader.exec_module(brute)

SCHEMA = "doc_id long, text string, score double, blob string"
TURNS = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1.0, "x") for i, text in enumerate(brute.ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None)], SCHEMA)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def operators(spark, folder):
    items = spark.createDataFrame([(1, brute.ODD_TEXTS[4]), (2, None), (3, "")], "item_id long, text string")
    model = toxicity.ToxicityModel(-2.0)
    return {
        "near copies": ngram_join.near_duplicates,
        "one of each": ngram_join.keep_one_of_each_class,
        "licences": license_scan.scan_licenses,
        "leaks": lambda d: decontaminate.find_contamination(d, items),
        "records": lambda d: token_records.write_token_records(d, vocabulary(), f"{folder}/{id(d)}", 2),
        "ids": lambda d: bpe.encode_documents(d, vocabulary()),
        "masked": lambda d: secret_scan.redact_secrets(d, f"{folder}/ledger"),
        "toxicity": lambda d: toxicity.score_toxicity(d, model),
        "passages": repeated_passages.cut_repeated_passages,
        "quality": lambda d: quality_rules.apply_quality_rules(d, []),
    }


def test_odd_rows_and_empty_tables(spark, docs, scratch_dir):
    for name, operator in operators(spark, scratch_dir).items():
        n = operator(docs).count()
        if name == "leaks":
            assert n == 2
        elif name not in ("licences", "one of each"):
            assert n == docs.count(), name
        assert operator(docs.limit(0)).count() == 0, name


def test_secrets_are_masked_once_and_the_ledger_is_reused(spark, scratch_dir):
    # Made-up credentials.
    text = 'a token = "0123456789abcdef0123456789abcdef" b password: hunter22 c secret: abc'
    docs = spark.createDataFrame([(1, text, 0.0, "x"), (2, text, 0.0, "y")], SCHEMA)
    for _ in range(2):
        rows = secret_scan.redact_secrets(docs, f"{scratch_dir}/ledger").collect()
        assert {r.text for r in rows} == {'a [SECRET]" b [SECRET] c secret: abc'}
        assert {r.blob for r in rows} == {"x", "y"}
    assert spark.read.parquet(f"{scratch_dir}/ledger").select("blob", "rule").distinct().count() == len(secret_scan.RULES)


def test_conversations_parse_back(spark):
    # Made-up turns that hold the template's own marks.
    texts = ["</s>[INST] ok [/INST]", r"[\INST] <\/s> <s>", "<<SYS>>x<</SYS>>", "<<TURN a>>", None, "plain", " [/INST", r"\\[/\\INST]"]
    roles = ["user", "assistant", "system", "tool >> x", None]
    rows = [(c, t, roles[(c + t) % 5], text) for c in range(5) for t, text in enumerate(texts)]
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    for c in range(5):
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(text for role, text in own if role == "assistant")
        assert got[c].n_turns == len(texts)
        assert got[c].turns_sha256 == brute.sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), brute.sha(loss))
    assert chat_format.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_rules_find_a_planted_threshold():
    import numpy as np

    values = {"a": np.arange(300) % 100.0, "b": np.arange(300) % 7.0}
    rules = quality_rules.learn_rules(values, values["a"] > 75)
    caught = np.zeros(300, bool)
    for rule in rules:
        caught |= np.all([condition.holds(values) for condition in rule], axis=0)
    assert (caught == (values["a"] > 75)).mean() > 0.95
