r"""Conversations as one training text each, which parses back to its turns.

Grammar of a formatted conversation:

    conversation  turn*
    user          [INST] text [/INST]
    assistant     <s>text</s>
    system        <<SYS>>text<</SYS>>
    other roles   <<TURN role>>text<</TURN>>, the role URL-encoded

A text that holds one of these marks may parse back to something else.  Each
turn is therefore rendered, parsed and compared with its source, and where the
two differ the marks inside the text are escaped: a backslash goes in after a
mark's first bracket and slash, before any that are there already, and the
parser takes one out again.  A text without marks stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before and after the text of a turn, by role.
MARKS = {
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s>", "</s>"),
    "system": ("<<SYS>>", "<</SYS>>"),
}
OTHER_OPEN, OTHER_CLOSE = "<<TURN ", "<</TURN>>"

TURN = r"(?s)\[INST\] .*? \[/INST\]|<s>.*?</s>|<<SYS>>.*?<</SYS>>|<<TURN [^>]*>>.*?<</TURN>>"
MARK = r"(INST\]|s>|SYS>>|TURN)"


def escape(text: Column) -> Column:
    """One more backslash inside every mark."""
    return F.regexp_replace(text, r"([\[<]/?)(\\*)" + MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """One backslash fewer inside every mark that has any."""
    return F.regexp_replace(text, r"([\[<]/?)\\(\\*)" + MARK, "$1$2$3")


def _open(role: Column) -> Column:
    other = F.concat(F.lit(OTHER_OPEN), F.url_encode(role), F.lit(">>"))
    return _by_role(role, {name: F.lit(marks[0]) for name, marks in MARKS.items()}, other)


def _close(role: Column) -> Column:
    return _by_role(role, {name: F.lit(marks[1]) for name, marks in MARKS.items()}, F.lit(OTHER_CLOSE))


def _by_role(role: Column, known: dict[str, Column], other: Column) -> Column:
    chosen = F
    for name, value in known.items():
        chosen = chosen.when(role == name, value)
    return chosen.otherwise(other)


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, in order: an array of (role, text)."""

    def turn(t: Column) -> Column:
        role = F
        for name, (mark, _) in MARKS.items():
            role = role.when(t.startswith(mark), name)
        role = role.otherwise(F.url_decode(F.regexp_extract(t, r"^<<TURN ([^>]*)>>", 1)))
        before, after = F.length(_open(role)), F.length(_close(role))
        text = F.substring(t, before + 1, F.length(t) - before - after)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss_spans (start and
    end in code points, end exclusive, of each assistant text in `formatted`)
    and escaped_turns.

    Turns are ordered by turn, null first, then by role and text; repeated rows
    are repeated turns.  A null text or role is an empty one, and rows without
    conv_id form one conversation.  Only conv_id, turn, role and text are read.
    An empty table gives no rows.  A conversation is one text, so its turns
    meet in one task.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    before, after = _open(F.col("role")), _close(F.col("role"))
    source = F.array(F.struct("role", "text"))
    plain = F.concat(before, F.col("text"), after)
    checked = turns.withColumn("same", parse(plain) == source)
    body = F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text")))
    rendered = checked.withColumn("body", body).withColumn("piece", F.concat(before, F.col("body"), after))

    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("end") - F.length(after)
    placed = rendered.select(
        "conv_id", "role", "same", "body", "piece",
        F.row_number().over(order).alias("at"),
        F.sum(F.length("piece")).over(upto).alias("end"),
    )
    span = F.when(F.col("role") == "assistant", F.struct((end - F.length("body")).alias("start"), end.alias("end")))
    return (
        placed.select("conv_id", "same", F.struct("at", "piece", span.alias("loss")).alias("part"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"), F.count_if(~F.col("same")).alias("escaped_turns"))
        .select(
            "conv_id",
            F.array_join(F.col("parts.piece"), "").alias("formatted"),
            F.array_compact(F.col("parts.loss")).alias("loss_spans"),
            "escaped_turns",
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted table holds: of each conversation the turns that it
    parses to, and the text under the loss mask without escapes, with digests
    that can be compared with the source."""
    under_mask = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", parse(F.col("formatted")))
        .withColumn("loss_text", F.array_join(under_mask, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "escaped_turns",
        )
    )
