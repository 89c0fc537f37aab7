"""Secrets in every version of every text, with a ledger of what was scanned.

A text is addressed by its content: versions that hold the same text are one
blob.  The ledger records which rule, at which version, has seen which blob, so
a new run scans only unseen pairs of the two, and findings are joined back to
every path that ever held the blob.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.sources.sinks import read_existing


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern`, leftmost and non-overlapping; those whose `group`
    has fewer than `least` characters are dropped after matching."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


#: Assignments to a telling name, cloud access keys, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Well-known forms that need no name beside them: private keys, code-host tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


def content_address(text: Column) -> Column:
    """SHA-256 of the text; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule, wanted: Column) -> Column:
    """The rule's matches as gap (characters since the match before), size and
    measured (length of the rule's group)."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x))
    measure = (lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group))) if rule.group else F.length
    sized = F.zip_with(
        F.transform(found, lambda m: F.struct(F.length(m).alias("size"), measure(m).alias("measured"))),
        F.slice(gaps, F.lit(1), F.size(found)),
        lambda m, gap: F.struct(gap.alias("gap"), m["size"].alias("size"), m["measured"].alias("measured")),
    )
    return F.struct(
        F.lit(rule.version).alias("rule"),
        wanted.alias("wanted"),
        F.when(wanted & text.rlike(rule.pattern), sized).alias("matches"),
    )


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan blobs (blob, text, seen: rule versions to leave out).  Returns blob,
    rule, start, end in code points, end exclusive; a pair in which nothing was
    found has one row with null start."""
    each = F.array(*(_matches(F.col("text"), rule, ~F.array_contains("seen", rule.version)) for rule in rules))
    pairs = blobs.select("blob", F.explode(each).alias("pair")).where("pair.wanted")
    rows = pairs.select("blob", "pair.rule", F.posexplode_outer("pair.matches").alias("at", "match"))
    upto = Window.partitionBy("blob", "rule").orderBy("at")
    ends = F.sum(F.col("match.gap") + F.col("match.size")).over(upto).cast("long")
    least = F.create_map(*(x for rule in rules for x in (F.lit(rule.version), F.lit(rule.least))))
    placed = rows.select(
        "blob", "rule", "at", (ends - F.col("match.size")).alias("start"), ends.alias("end"),
        (F.col("match.measured") >= least[F.col("rule")]).alias("kept"),
    )
    # A pair keeps its first row, so that the ledger knows it was scanned.
    whole = [F.when(F.col("kept"), F.col(c)).alias(c) for c in ("start", "end")]
    return placed.where("kept or at is null or at = 0").select("blob", "rule", *whole)


def scan_versions(
    versions: DataFrame, ledger: str, path_columns: list[str], rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Findings in every version: one row for each row of `versions`, with
    `path_columns`, blob and secrets, an array of (start, order, kind, end)
    sorted by start and then by the rules' order; empty where there are none.

    `ledger` is a folder of earlier scans, or one that does not exist yet; the
    pairs of blob and rule version that it lacks are scanned and added.  A null
    text is an empty one.  Repeated rows share a blob and are all returned.
    Only `path_columns` and text are read.  An empty table gives no rows.

    Texts are shuffled once, by content address, to keep one of each; the
    findings that go back to the versions are small.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    current = {rule.version: (k, rule.kind) for k, rule in enumerate(rules)}
    schema = "blob binary, rule string, start long, end long"
    known = read_existing(spark, ledger, schema)
    if known is None:
        known = spark.createDataFrame([], schema)
    known = known.where(F.col("rule").isin(list(current)))
    seen = known.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = versions.select(content_address(text).alias("blob"), text.alias("text")).groupBy("blob").agg(
        F.first("text").alias("text")
    )
    unseen = blobs.join(seen, "blob", "left").select(
        "blob", "text", F.coalesce("seen", F.array().cast("array<string>")).alias("seen")
    ).where(F.size("seen") < len(rules))
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger)

    order = F.create_map(*(F.lit(x) for version, (k, _) in current.items() for x in (version, k)))
    kind = F.create_map(*(F.lit(x) for version, (_, name) in current.items() for x in (version, name)))
    secret = F.struct("start", order[F.col("rule")].alias("order"), kind[F.col("rule")].alias("kind"), "end")
    ledger_rows = spark.read.schema(schema).parquet(ledger).where(F.col("rule").isin(list(current)) & F.col("start").isNotNull())
    found = ledger_rows.groupBy("blob").agg(F.sort_array(F.collect_set(secret)).alias("secrets"))
    nothing = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")
    return (
        versions.select(*path_columns, content_address(text).alias("blob"))
        .join(found, "blob", "left")
        .select(*path_columns, "blob", F.coalesce("secrets", nothing).alias("secrets"))
    )


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found span replaced by `mark`; spans that overlap or
    touch become one mark."""
    ends = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        fresh = F.concat(done["kept"], gap, F.lit(mark))
        return F.struct(
            F.when((s["start"] > done["at"]) | (done["at"] == 0), fresh).otherwise(done["kept"]).alias("kept"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    def rest(done: Column) -> Column:
        return F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, ends, step, rest)).otherwise(text)


def redact_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret in their text replaced by a mark; all
    rows and columns stay."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = scan_versions(rows, ledger, ["row"], rules)
    clean = F.col("row").withField("text", redact(F.col("row.text"), F.col("secrets")))
    return found.select(clean.alias("row")).select("row.*")
