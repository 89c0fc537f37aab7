"""Every report with a SQL statement of its result is compared with DuckDB
running that statement over the same tables: the small scale and the odd
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, tables_dir
from epispark.plans import analyses, cases, patients, series, snapshots

# (report, its SQL, how order is checked: None, "exact" or (column, descending))
REPORTS = [
    (cases.cases_by_country, cases.CASES_BY_COUNTRY_SQL, None),
    (cases.cases_between, cases.CASES_BETWEEN_SQL, None),
    (cases.cases_by_country_between, cases.CASES_BY_COUNTRY_BETWEEN_SQL, None),
    (cases.cases_by_source, cases.CASES_BY_SOURCE_SQL, None),
    (cases.cases_by_country_ci, cases.CASES_BY_COUNTRY_CI_SQL, None),
    (cases.latest_cases, cases.LATEST_CASES_SQL, "exact"),
    (cases.latest_for_country, cases.LATEST_FOR_COUNTRY_SQL, "exact"),
    (cases.cases_in_range_desc, cases.CASES_IN_RANGE_DESC_SQL, ("date", True)),
    (cases.country_history, cases.COUNTRY_HISTORY_SQL, ("date", True)),
    (cases.daily_new_cases, cases.DAILY_NEW_CASES_SQL, ("date", False)),
    (cases.daily_new_deaths, cases.DAILY_NEW_DEATHS_SQL, ("date", False)),
    (cases.global_summary, cases.GLOBAL_SUMMARY_SQL, None),
    (cases.case_totals_by_country, cases.CASE_TOTALS_BY_COUNTRY_SQL, None),
    (cases.top_countries, cases.TOP_COUNTRIES_SQL, "exact"),
    (cases.current_totals, cases.CURRENT_TOTALS_SQL, None),
    (cases.true_global_summary, cases.TRUE_GLOBAL_SUMMARY_SQL, None),
    (cases.true_top_countries, cases.TRUE_TOP_COUNTRIES_SQL, "exact"),
    (cases.recovery_rates, cases.RECOVERY_RATES_SQL, None),
    (cases.distinct_countries, cases.DISTINCT_COUNTRIES_SQL, None),
    (cases.series_extent, cases.SERIES_EXTENT_SQL, None),
    (cases.check_case_constraints, cases.CHECK_CASE_CONSTRAINTS_SQL, None),
    (cases.case_kpis, cases.CASE_KPIS_SQL, None),
    (cases.general_mortality_rate, cases.GENERAL_MORTALITY_RATE_SQL, None),
    (cases.latest_case_kpis, cases.LATEST_CASE_KPIS_SQL, None),
    (cases.top_countries_recent, cases.TOP_COUNTRIES_RECENT_SQL, "exact"),
    (cases.recent_cases_tail, cases.RECENT_CASES_TAIL_SQL, "exact"),
    (cases.canonical_country_totals, cases.CANONICAL_COUNTRY_TOTALS_SQL, None),
    (cases.weekly_new_cases, cases.WEEKLY_NEW_CASES_SQL, None),
    (cases.case_growth_rates, cases.CASE_GROWTH_RATES_SQL, None),
    (patients.patients_by_cancer_type, patients.PATIENTS_BY_CANCER_TYPE_SQL, None),
    (patients.patients_by_age, patients.PATIENTS_BY_AGE_SQL, None),
    (patients.patients_positive, patients.PATIENTS_POSITIVE_SQL, None),
    (patients.patients_by_severity, patients.PATIENTS_BY_SEVERITY_SQL, None),
    (patients.patients_by_outcome, patients.PATIENTS_BY_OUTCOME_SQL, None),
    (patients.patients_by_vaccination, patients.PATIENTS_BY_VACCINATION_SQL, None),
    (patients.impact_by_cancer_type, patients.IMPACT_BY_CANCER_TYPE_SQL, None),
    (patients.mortality_by_type_and_status, patients.MORTALITY_BY_TYPE_AND_STATUS_SQL, None),
    (patients.vaccination_impact, patients.VACCINATION_IMPACT_SQL, None),
    (patients.distinct_cancer_types, patients.DISTINCT_CANCER_TYPES_SQL, None),
    (patients.cancer_type_distribution, patients.CANCER_TYPE_DISTRIBUTION_SQL, None),
    (patients.cohort_kpis, patients.COHORT_KPIS_SQL, None),
    (patients.infection_split, patients.INFECTION_SPLIT_SQL, None),
    (patients.positive_patients_tail, patients.POSITIVE_PATIENTS_TAIL_SQL, "exact"),
    (patients.check_patient_constraints, patients.CHECK_PATIENT_CONSTRAINTS_SQL, None),
    (patients.prepared, patients.PREPARE_PATIENTS_SQL, None),
    (patients.outcomes_by_age_group, patients.OUTCOMES_BY_AGE_GROUP_SQL, None),
    (patients.category_shares, patients.CATEGORY_SHARES_SQL, None),
    (patients.outcome_correlations, patients.OUTCOME_CORRELATIONS_SQL, None),
    (analyses.analyses_by_country, analyses.ANALYSES_BY_COUNTRY_SQL, None),
    (analyses.analyses_by_cancer_type, analyses.ANALYSES_BY_CANCER_TYPE_SQL, None),
    (analyses.analyses_between, analyses.ANALYSES_BETWEEN_SQL, None),
    (analyses.analyses_by_country_and_type, analyses.ANALYSES_BY_COUNTRY_AND_TYPE_SQL, None),
    (analyses.analyses_significant, analyses.ANALYSES_SIGNIFICANT_SQL, None),
    (analyses.mortality_ratio_stats, analyses.MORTALITY_RATIO_STATS_SQL, None),
    (analyses.risk_factor_stats, analyses.RISK_FACTOR_STATS_SQL, None),
    (analyses.analysis_history, analyses.ANALYSIS_HISTORY_SQL, "exact"),
    (analyses.mortality_ratio_series, analyses.MORTALITY_RATIO_SERIES_SQL, "exact"),
    (analyses.mortality_significance, analyses.MORTALITY_SIGNIFICANCE_SQL, None),
    (analyses.compare_mortality, analyses.COMPARE_MORTALITY_SQL, None),
    (analyses.comparative_mortality_report, analyses.COMPARATIVE_MORTALITY_REPORT_SQL, None),
    (series.reconcile_sources, series.RECONCILE_SOURCES_SQL, None),
    (series.audit_case_series, series.AUDIT_CASE_SERIES_SQL, None),
    (snapshots.snapshot_country_keys, snapshots.SNAPSHOT_COUNTRY_KEYS_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql,order", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, report, sql, order, scale):
    tables = tables_dir(scale)
    df = report(spark, tables)
    assert_same_rows(
        df,
        tables,
        sql,
        ordered=order == "exact",
        sorted_by=order if isinstance(order, tuple) else None,
        rel=1e-9,
        abs_tol=1e-9,
    )
