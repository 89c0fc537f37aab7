"""Preparing text for language-model training: near-copy and repeated-text
removal, benchmark decontamination, licence, secret and toxicity scans, quality
rules, tokenization and chat formatting, each a Spark job over a table of
documents or conversations."""
