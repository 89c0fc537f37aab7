"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same under ANSI and legacy SQL modes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^-?[0-9]+$"
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"


def iso_date(text: Column | str) -> Column:
    """Parse text written exactly as yyyy-MM-dd into a date; anything else,
    including impossible days such as 2021-02-32, becomes null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def number_as(text: Column | str, dtype) -> Column:
    """Cast text holding a JSON number to `dtype`; integers truncate toward
    zero (130.0 -> 130, 9.9 -> 9) and non-numbers become null."""
    c = F.col(text) if isinstance(text, str) else text
    if dtype.typeName() == "string":
        return c
    number = F.when(c.rlike(JSON_NUMBER_PATTERN), c)
    if dtype.typeName() == "double":
        return number.try_cast("double")
    # Through a decimal: a double would lose the last digits of large counts.
    return number.try_cast("decimal(38,18)").try_cast(dtype)


def round_half_up(x: Column, digits: int = 2) -> Column:
    """Round half away from zero for non-negative values, the way the
    dashboard's fixed-point display rounds percentages."""
    scale = float(10**digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def rounded_percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """part / whole * 100 of two counts, rounded half up in whole numbers, so
    that exact ties round up; null when whole is 0 or null."""
    scale = 10**digits
    n, of = part.cast("decimal(28,0)"), F.when(whole != 0, whole.cast("decimal(28,0)"))
    halves = F.call_function("div", n * F.lit(200 * scale) + of, of * F.lit(2))
    return halves.cast("double") / F.lit(float(scale))


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double, null when whole is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def count_where(cond: Column) -> Column:
    """Rows where `cond` is true; null conditions count as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_or_zero(c: str) -> Column:
    """Sum of a count column with null counted as 0 (0 over no rows)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def equals_or_all(column: str, value: str | None, all_value: str = "All") -> Column:
    """The dashboard's optional filter: `All` keeps every row."""
    if value is None or value == all_value:
        return F.lit(True)
    return F.col(column) == F.lit(value)


def null_safe_join_condition(left, right, keys: list[str]) -> Column:
    """Equality on several keys with null equal to null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
