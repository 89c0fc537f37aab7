"""Quality rules learned from labelled documents.

Sequential covering learns an ordered list of rules that each reject low-quality
text: a rule grows one threshold at a time on two thirds of the rows, is pruned
on the rest, and the rows that it covers are left out for the next rule.  The
list is emitted as one ordered conditional expression over text statistics, so
Spark applies it like any other column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that rules are learned from, chosen by a hash of doc_id.
LABELLED_ROWS = 10_000
#: Thresholds tried for each statistic, conditions of a rule, rules of a list.
THRESHOLDS, CONDITIONS, RULES = 24, 4, 12
#: Share of low-quality rows that a rule must reach on the rows held back for pruning.
PRECISION = 0.9

BLANKS = " \t\n\x0b\f\r"
WORD_CHAR = r"[^\x20\x09-\x0D]"

FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines",
    "capital_share": "n_capital_words / greatest(n_words, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature]).cast("double")
        return value > self.threshold if self.above else value <= self.threshold


def _bound(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.  A plain column could be
    copied into every place that uses it, inside loops over arrays too."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text, by words between white space: n_words,
    word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier
    one), n_repeat_words (words in runs of three that occur again), n_capital_words
    and n_shouts (exclamation marks).

    A null or empty text has zeros.  Runs are compared by a 64-bit hash.  Only
    doc_id and text are read; repeated rows are all returned.  Everything is
    computed within a row, without a shuffle.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = _bound(texts, "words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    lines = _bound(words, "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHAR)))
    counted = lines.select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_words"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_shouts"),
    )
    run_hashes = F.expr(
        "if(n_words < 3, cast(array() as array<bigint>), transform(sequence(0, size(words) - 3), "
        "i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))"
    )
    runs = _bound(counted, "runs", run_hashes).drop("words")
    # Sorted with their places, equal runs are neighbours; each covers its own
    # three words, less those that the next repeated run covers too.
    repeated = F.expr(
        """
        if(size(array_distinct(runs)) = size(runs), 0,
           aggregate(
             transform(array(sort_array(transform(runs, (run, i) -> struct(run, i)))), s ->
               sort_array(transform(
                 filter(transform(s, (x, k) -> struct(x.i as i, x.run = get(s, k - 1).run or x.run = get(s, k + 1).run as again)), x -> x.again),
                 x -> x.i)))[0],
             struct(0 as n, -3 as last),
             (done, i) -> struct(done.n + least(3, i - done.last) as n, i as last),
             done -> done.n))
        """
    )
    return _bound(runs, "n_repeat_words", repeated.cast("long")).drop("runs")


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def _gain(before: np.ndarray, after: np.ndarray, low: np.ndarray) -> float:
    """What a condition adds: low-quality rows kept, times the bits by which
    their share rises."""
    kept = (after & low).sum()
    if not kept:
        return 0.0
    return float(kept * (np.log2(kept / after.sum()) - np.log2((before & low).sum() / before.sum())))


def learn_rules(values: dict[str, np.ndarray], low: np.ndarray) -> list[tuple[Condition, ...]]:
    """An ordered list of rules, each a conjunction of thresholds, for the rows
    marked `low`."""
    options = []
    for name, column in values.items():
        for cut in np.unique(np.quantile(column, np.linspace(0, 1, THRESHOLDS + 1)[1:-1])) if len(column) else ():
            options += [Condition(name, above, float(cut)) for above in (True, False)]
    held = {option: option.holds(values) for option in options}
    grow, left, rules = np.arange(len(low)) % 3 != 0, np.ones(len(low), bool), []
    while len(rules) < RULES and (left & grow & low).any():
        rule: list[Condition] = []
        inside = left & grow
        while len(rule) < CONDITIONS and (inside & ~low).any():
            best = max(options, key=lambda o: _gain(inside, inside & held[o], low), default=None)
            if best is None or _gain(inside, inside & held[best], low) <= 0:
                break
            rule.append(best)
            inside = inside & held[best]

        def worth(conditions: list[Condition]) -> tuple[float, float]:
            """Low-quality less other rows covered, and the share, where not grown."""
            covered = left & ~grow
            for condition in conditions:
                covered = covered & held[condition]
            hits, size = (covered & low).sum(), covered.sum()
            return (2 * hits - size) / max(size, 1), hits / max(size, 1)

        while len(rule) > 1 and worth(rule[:-1])[0] >= worth(rule)[0]:
            rule.pop()
        if not rule or worth(rule)[1] < PRECISION:
            break
        covered = left.copy()
        for condition in rule:
            covered = covered & held[condition]
        rules.append(tuple(rule))
        left = left & ~covered
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame) -> list[tuple[Condition, ...]]:
    """Learn rules from up to LABELLED_ROWS documents with a quality label (1
    good, 0 low).  Without labels the list is empty and keeps every text."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )
    rows = (
        text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
        .where(~base_failed())
        .join(F.broadcast(chosen), "doc_id")
        .select((F.col("quality") == 0).alias("low"), *(F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()))
        .collect()
    )
    values = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    return learn_rules(values, np.array([row.low for row in rows], bool))


def verdict(rules: list[tuple[Condition, ...]]) -> Column:
    """The rules as one ordered conditional expression: the number of the first
    rule that rejects the text, or null."""
    chosen = F
    for number, rule in enumerate(rules, 1):
        every = F.lit(True)
        for condition in rule:
            every = every & condition.column()
        chosen = chosen.when(every, number)
    return chosen.otherwise(F.lit(None).cast("int")) if rules else F.lit(None).cast("int")


def apply_quality_rules(docs: DataFrame, rules: list[tuple[Condition, ...]]) -> DataFrame:
    """Statistics of every text with base_failed, rule (the first learned rule
    that rejects it, or null) and kept."""
    judged = text_statistics(docs).withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
