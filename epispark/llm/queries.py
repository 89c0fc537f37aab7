"""The operators applied to whole tables of documents and conversations.

Each function takes (spark, tables_dir), the folder of <table>.parquet, and
returns a DataFrame.  Vocabularies come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm import bpe, decontaminate, exact_dedup, lexical_search, license_scan, ngram_join, quality_rules
from epispark.llm import repeated_passages, secret_scan, token_records, toxicity, whitening
from epispark.session import new_run_dir

#: Id that ends a document in token records.
END_ID = 2
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, with their places."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item."""
    return decontaminate.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_record_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids in binary records, read back: its place in
    the stream of all ids, and their checksum."""
    index = token_records.write_token_records(
        _table(spark, tables_dir, "documents"), _vocabulary(), new_run_dir(spark, "token-records"), END_ID
    )
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_documents(_table(spark, tables_dir, "documents"), _vocabulary(), digests=True)


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts and places of each kind.  Texts that
    the `ledger` folder of earlier runs knows are not scanned again; without
    one, a new ledger is begun."""
    found = secret_scan.scan_versions(
        _table(spark, tables_dir, "documents"), ledger or new_run_dir(spark, "secret-ledger"), ["doc_id"]
    )
    base = F.filter("secrets", lambda s: s["order"] < len(secret_scan.BASE_RULES))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(rule.kind) for rule in secret_scan.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of
    the documents marked held_out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    test = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs.where(~test), labels.where(~test))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", test.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occur more than once."""
    cut = repeated_passages.cut_repeated_passages(_table(spark, tables_dir, "documents"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, and whether the fixed and the learned
    quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality_rules.fit_quality_rules(docs, _table(spark, tables_dir, "labels"))
    judged = quality_rules.apply_quality_rules(docs, rules)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the first of its exact copies."""
    return exact_dedup.exact_copies(_table(spark, tables_dir, "documents"), new_run_dir(spark, "exact-copies"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's 32 leading components, each with variance one.

    Entries are taken as steps of 1/64, which makes sums of them exact."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    steps = F.transform("vector", lambda c: F.floor(F.lit(64.0) * c.cast("double")) + 1_000_000)
    whole = whitening.finite_vectors(vectors).withColumn("vector", steps)
    return whitening.whiten(whole, new_run_dir(spark, "whitening"), 32).withColumn("deviation", F.col("deviation").cast("long"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by its words."""
    folder = new_run_dir(spark, "lexical-search")
    index = lexical_search.write_index(_table(spark, tables_dir, "documents"), f"{folder}/index")
    return lexical_search.search(index, _table(spark, tables_dir, "benchmark"), f"{folder}/pairs")
