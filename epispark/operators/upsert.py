"""Merge newly parsed feed rows into the case store.

The key of an observation is (date, country, state_province, data_source)
with null equal to null.  Several feed files may report the same key (late
rows, files delivered twice); the row of the file with the latest date in
its name wins, then the larger line number, then the greater file name.  Stored rows with an incoming
key take the incoming values of the counts that feed carries and get a new
updated_at only if a value changed; keys absent from the store become new
rows with fresh ids and stamps.  A rerun with the same input and time
changes nothing.

Everything is a DataFrame plan: an aggregation picks the incoming winner
per key, a left join updates stored rows and an anti join against the
distinct stored keys finds new ones.
New ids follow the store's greatest id and depend on the new rows alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark import schemas
from epispark.operators.feeds import LAYOUTS
from epispark.operators.stamping import with_fresh_ids


def resolve_incoming(versioned: DataFrame) -> DataFrame:
    """One incoming row per observation key: latest file date, then the
    larger line number, then the greater file name if the rows have one."""
    value_cols = [c for c in schemas.FEED_CASE_COLUMNS if c not in schemas.OBSERVATION_KEYS] + ["feed"]
    order = [c for c in ("file_date", "line_no", "file_name") if c in versioned.columns]
    return (
        versioned.groupBy(*schemas.OBSERVATION_KEYS)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("v"))
        .select(*schemas.OBSERVATION_KEYS, "v.*")
    )


def _distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key once; the aggregation combines map-side, so a key shared by
    many rows costs one row per task before the shuffle."""
    return df.select(*keys).distinct()


def upsert_case_records(store: DataFrame, versioned_incoming: DataFrame, now: dt.datetime) -> DataFrame:
    """The merged store from parsed feed rows with their file date and line
    number; see `merge_resolved`."""
    return merge_resolved(store, resolve_incoming(versioned_incoming), now)


def merge_resolved(store: DataFrame, incoming: DataFrame, now: dt.datetime) -> DataFrame:
    """The merged store: every stored row (updated where an incoming key
    matches) plus one new row per incoming key absent from the store.
    `incoming` holds one row per observation key (`resolve_incoming`); it
    feeds two branches, so callers with a costly incoming plan checkpoint it
    first.

    Stored rows meet the incoming rows (one per key) in a left join, whose
    stored side adaptive execution can split when one key holds many rows;
    new keys come from an anti join against the stored keys de-duplicated
    map-side, so no join ever meets a hot key on both sides."""
    inc = incoming.select(
        *[F.col(k).alias(f"_in_{k}") for k in schemas.OBSERVATION_KEYS],
        *[F.col(c).alias(f"_in_{c}") for c in schemas.CASE_COUNT_COLUMNS],
        F.col("feed").alias("_in_feed"),
        F.lit(True).alias("_matched"),
    )
    cond = None
    for k in schemas.OBSERVATION_KEYS:
        c = store[k].eqNullSafe(inc[f"_in_{k}"])
        cond = c if cond is None else cond & c
    joined = store.join(inc, cond, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))

    now_lit = F.lit(now).cast("timestamp_ntz")
    new_values = {}
    changed = F.lit(False)
    for c in schemas.CASE_COUNT_COLUMNS:
        carried = None
        for lay in LAYOUTS:
            if c in lay.count_targets:
                hit = F.col("_in_feed") == lay.prefix
                carried = hit if carried is None else carried | hit
        if carried is None:
            continue
        take = matched & carried
        new_values[c] = F.when(take, F.col(f"_in_{c}")).otherwise(F.col(c))
        changed = changed | (take & ~F.col(c).eqNullSafe(F.col(f"_in_{c}")))
    new_values["updated_at"] = F.when(changed, now_lit).otherwise(F.col("updated_at"))
    updated = joined.select(
        *[new_values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.CASE_RECORDS_SCHEMA.fields]
    )

    stored_keys = _distinct_keys(store, schemas.OBSERVATION_KEYS)
    anti = None
    for k in schemas.OBSERVATION_KEYS:
        c = incoming[k].eqNullSafe(stored_keys[k])
        anti = c if anti is None else anti & c
    fresh = incoming.join(stored_keys, anti, "left_anti")
    max_id = store.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    inserted = with_fresh_ids(fresh, schemas.OBSERVATION_KEYS, max_id).select(
        *[
            (
                F.col("id") if f.name == "id"
                else now_lit if f.name in ("created_at", "updated_at")
                else F.col(f.name) if f.name in incoming.columns
                else F.lit(None)
            ).cast(f.dataType).alias(f.name)
            for f in schemas.CASE_RECORDS_SCHEMA.fields
        ]
    )
    return updated.unionByName(inserted)


def feed_vs_store_drift(store: DataFrame, versioned_incoming: DataFrame) -> DataFrame:
    """Observations that a merge would revise: per observation key present
    in both the store (its latest inserted row, then the greater id) and
    the parsed feeds (the row the merge would take), the stored and incoming
    confirmed cases and deaths and the sorted names of the count columns the
    feed carries whose values differ.  Both sides hold one row per key
    before they are joined, so no key is hot in the join."""
    incoming = resolve_incoming(versioned_incoming)
    latest = (
        store.groupBy(*schemas.OBSERVATION_KEYS)
        .agg(F.max_by(F.struct(*schemas.CASE_COUNT_COLUMNS), F.struct("created_at", "id")).alias("s"))
    )
    cond = None
    for k in schemas.OBSERVATION_KEYS:
        c = latest[k].eqNullSafe(incoming[k])
        cond = c if cond is None else cond & c
    joined = latest.join(incoming, cond, "inner")
    diffs = []
    for c in schemas.CASE_COUNT_COLUMNS:
        feeds_carrying = [lay.prefix for lay in LAYOUTS if c in lay.count_targets]
        if not feeds_carrying:
            continue
        differs = incoming["feed"].isin(feeds_carrying) & ~F.col(f"s.{c}").eqNullSafe(incoming[c])
        diffs.append(F.when(differs, F.lit(c)))
    changed = F.array_sort(F.array_compact(F.array(*diffs)))
    return (
        joined.select(
            *[latest[k] for k in schemas.OBSERVATION_KEYS],
            F.col("s.confirmed_cases").alias("stored_confirmed_cases"),
            incoming["confirmed_cases"].alias("feed_confirmed_cases"),
            F.col("s.deaths").alias("stored_deaths"),
            incoming["deaths"].alias("feed_deaths"),
            changed.alias("changed_columns"),
        )
        .filter(F.size("changed_columns") > 0)
    )
