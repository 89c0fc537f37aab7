"""How many places still report: mergeable digests per source and day.

A digest is a HyperLogLog sketch of the places that a source reported on one
day.  Digests of any days can be merged, so every range of dates is answered from
them without reading the rows again, within the same error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.operators.series import with_folded_names

# Registers of a digest as a power of two: a standard error of 0.8%.
DIGEST_REGISTERS = 14
WINDOWS = (7, 28, 365)


def place_digests(cases: DataFrame) -> DataFrame:
    """One digest per data_source and date with any row: data_source, date,
    places."""
    named = with_folded_names(cases).filter(F.col("date").isNotNull())
    # As JSON, so that a missing name differs from every text.
    place = F.to_json(F.struct("country", "state_province"))
    return named.groupBy("data_source", "date").agg(F.hll_sketch_agg(place, DIGEST_REGISTERS).alias("places"))


def places_between(digests: DataFrame, first: str, last: str) -> DataFrame:
    """Per data_source, about how many different places it reported on the
    days from `first` to `last`."""
    return (
        digests.filter(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .groupBy("data_source")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("places")).alias("places"))
    )


def _widened(digests: DataFrame, days: int, wider: int) -> DataFrame:
    """Digests of the `wider` days that end on each date, from those of `days`
    days.  A place that two parts share counts once, so parts may overlap."""
    shifts = sorted({*range(0, wider - days, days), wider - days})
    ends = F.explode(F.array(*[F.date_add("date", s) for s in shifts])).alias("date")
    return digests.select("data_source", ends, "places").groupBy("data_source", "date").agg(F.hll_union_agg("places").alias("places"))


def reporting_activity(digests: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Per data_source and date with a digest: about how many different places
    the source reported in the trailing windows of days, that date included.
    Each window is put together from the one before, not from single days."""
    found = digests.select("data_source", "date")
    merged, days = digests, 1
    for wider in windows:
        merged, days = _widened(merged, days, wider), wider
        counts = merged.select(
            F.col("data_source").alias("_source"), F.col("date").alias("_date"), F.hll_sketch_estimate("places").alias(f"places_{wider}")
        )
        same = F.col("data_source").eqNullSafe(F.col("_source")) & (F.col("date") == F.col("_date"))
        found = found.join(counts, same, "left").drop("_source", "_date")
    return found
