"""Store-managed ids and audit stamps for any keyed table.

New rows get a fresh id, `created_at` and `updated_at`; rows whose key is
already stored keep their id and `created_at` and get a new `updated_at`
only when one of their values changed; stored rows not in the new data are
kept as they are.  Stored rows meet the incoming ones in a left join (the
stored side can be split when a key holds many rows); new keys come from an
anti join against the distinct stored keys.  New ids follow the stored
maximum and depend on the rows alone (`with_fresh_ids`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAMP_COLUMNS = ("id", "created_at", "updated_at")

# So many hash groups that a group holds a few rows at most.
ID_GROUPS = 1 << 40


def with_fresh_ids(rows: DataFrame, key: list[str], after: Column | int) -> DataFrame:
    """`rows` (one per key) with a new unique `id` above `after`.  Row n of
    group g, both counted from 0, gets after + 1 + g + n * ID_GROUPS.  Group
    and order come from the key, so the same rows get the same ids however
    they are partitioned."""
    values = [c for c in rows.columns if c not in ("id", *key)]
    groups = rows.groupBy(F.pmod(F.xxhash64(*key), F.lit(ID_GROUPS)).alias("_group")).agg(
        F.sort_array(F.collect_list(F.struct(*key, *values))).alias("_rows")
    )
    return groups.select("_group", F.posexplode("_rows").alias("_n", "_row")).select(
        (F.lit(after) + F.lit(1) + F.col("_group") + F.col("_n") * F.lit(ID_GROUPS)).alias("id"), "_row.*"
    )


def stamp_records(
    incoming: DataFrame,
    key: list[str],
    now: dt.datetime,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Stamp `incoming` rows (one per key) against the `existing` stored
    rows.  Output columns: id, the incoming columns, created_at,
    updated_at."""
    now_lit = F.lit(now).cast("timestamp_ntz")
    values = [c for c in incoming.columns if c not in STAMP_COLUMNS]
    if existing is None:
        return with_fresh_ids(incoming, key, 0).select(
            "id",
            *values,
            now_lit.alias("created_at"),
            now_lit.alias("updated_at"),
        )
    new = incoming.select(*[F.col(c).alias(f"_n_{c}") for c in values], F.lit(True).alias("_is_new"))
    cond = None
    for k in key:
        c = existing[k].eqNullSafe(new[f"_n_{k}"])
        cond = c if cond is None else cond & c
    joined = existing.join(new, cond, "left")
    is_new = F.coalesce(F.col("_is_new"), F.lit(False))
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_n_{c}"))
    kept = joined.select(
        "id",
        *[F.when(is_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in values],
        "created_at",
        F.when(is_new & changed, now_lit).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    stored_keys = existing.select(*key).distinct()
    anti = None
    for k in key:
        c = incoming[k].eqNullSafe(stored_keys[k])
        anti = c if anti is None else anti & c
    fresh = incoming.join(stored_keys, anti, "left_anti")
    max_id = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = with_fresh_ids(fresh, key, max_id).select(
        "id",
        *values,
        now_lit.alias("created_at"),
        now_lit.alias("updated_at"),
    )
    return kept.unionByName(added)
