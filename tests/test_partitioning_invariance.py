"""Results do not depend on how the input is partitioned: the same rows
split 1, 3 or 11 ways give the same answer (ties included)."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from epispark.operators import cases, dashboard, feeds, patients, snapshots
from epispark.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


OPERATORS = [
    ("case_records", cases.current_totals),
    ("case_records", lambda df: cases.latest_cases(df, 100)),
    ("case_records", lambda df: cases.top_countries(df, 10)),
    ("case_records", cases.check_case_constraints),
    ("case_records", cases.weekly_new_cases),
    ("case_records", dashboard.recent_cases_tail),
    ("patient_records", patients.prepare_patients),
    ("patient_records", dashboard.positive_patients_tail),
    ("feed_lines", feeds.load_case_feeds),
    ("snapshot_files", snapshots.daily_metrics),
]


@pytest.mark.parametrize("table,op", OPERATORS, ids=[f"{t}-{i}" for i, (t, _) in enumerate(OPERATORS)])
def test_result_does_not_depend_on_partitioning(spark, table, op):
    df = tables.read_table(spark, tables_dir("odd"), table)
    results = [_rows(op(df.repartition(n))) for n in (1, 3, 11)]
    assert results[0] == results[1] == results[2]
