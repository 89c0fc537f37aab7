"""Table schemas and the snapshot metric specification.

One specification drives the snapshot flattening: each entry names the raw
field inside a snapshot data point, the output column of the daily metrics
table and its Spark type.  Every other schema in the library is stated here
once so sources, sinks and operators agree on column order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
DATE = T.DateType()
INT = T.IntegerType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()

# Raw snapshot field -> (output column, type), in the daily metrics table's
# column order.  Four raw names are renamed: total_cases, total_deaths and
# their two per-million forms.
METRIC_SPEC: list[tuple[str, str, T.DataType]] = [
    ("total_cases", "confirmed_cases", BIGINT),
    ("new_cases", "new_cases", BIGINT),
    ("new_cases_smoothed", "new_cases_smoothed", DOUBLE),
    ("total_deaths", "deaths", BIGINT),
    ("new_deaths", "new_deaths", BIGINT),
    ("new_deaths_smoothed", "new_deaths_smoothed", DOUBLE),
    ("total_cases_per_million", "cases_per_million", DOUBLE),
    ("new_cases_per_million", "new_cases_per_million", DOUBLE),
    ("new_cases_smoothed_per_million", "new_cases_smoothed_per_million", DOUBLE),
    ("total_deaths_per_million", "deaths_per_million", DOUBLE),
    ("new_deaths_per_million", "new_deaths_per_million", DOUBLE),
    ("new_deaths_smoothed_per_million", "new_deaths_smoothed_per_million", DOUBLE),
    ("reproduction_rate", "reproduction_rate", DOUBLE),
    ("stringency_index", "stringency_index", DOUBLE),
    ("icu_patients", "icu_patients", BIGINT),
    ("icu_patients_per_million", "icu_patients_per_million", DOUBLE),
    ("hosp_patients", "hosp_patients", BIGINT),
    ("hosp_patients_per_million", "hosp_patients_per_million", DOUBLE),
    ("weekly_icu_admissions", "weekly_icu_admissions", BIGINT),
    ("weekly_icu_admissions_per_million", "weekly_icu_admissions_per_million", DOUBLE),
    ("weekly_hosp_admissions", "weekly_hosp_admissions", BIGINT),
    ("weekly_hosp_admissions_per_million", "weekly_hosp_admissions_per_million", DOUBLE),
    ("total_tests", "total_tests", BIGINT),
    ("new_tests", "new_tests", BIGINT),
    ("total_tests_per_thousand", "total_tests_per_thousand", DOUBLE),
    ("new_tests_per_thousand", "new_tests_per_thousand", DOUBLE),
    ("new_tests_smoothed", "new_tests_smoothed", BIGINT),
    ("new_tests_smoothed_per_thousand", "new_tests_smoothed_per_thousand", DOUBLE),
    ("positive_rate", "positive_rate", DOUBLE),
    ("tests_per_case", "tests_per_case", DOUBLE),
    ("tests_units", "tests_units", STRING),
    ("total_vaccinations", "total_vaccinations", BIGINT),
    ("people_vaccinated", "people_vaccinated", BIGINT),
    ("people_fully_vaccinated", "people_fully_vaccinated", BIGINT),
    ("total_boosters", "total_boosters", BIGINT),
    ("new_vaccinations", "new_vaccinations", BIGINT),
    ("new_vaccinations_smoothed", "new_vaccinations_smoothed", BIGINT),
    ("total_vaccinations_per_hundred", "total_vaccinations_per_hundred", DOUBLE),
    ("people_vaccinated_per_hundred", "people_vaccinated_per_hundred", DOUBLE),
    ("people_fully_vaccinated_per_hundred", "people_fully_vaccinated_per_hundred", DOUBLE),
    ("total_boosters_per_hundred", "total_boosters_per_hundred", DOUBLE),
    ("new_vaccinations_smoothed_per_million", "new_vaccinations_smoothed_per_million", DOUBLE),
    ("new_people_vaccinated_smoothed", "new_people_vaccinated_smoothed", BIGINT),
    ("new_people_vaccinated_smoothed_per_hundred", "new_people_vaccinated_smoothed_per_hundred", DOUBLE),
    ("excess_mortality", "excess_mortality", DOUBLE),
    ("excess_mortality_cumulative", "excess_mortality_cumulative", DOUBLE),
    ("excess_mortality_cumulative_absolute", "excess_mortality_cumulative_absolute", DOUBLE),
    ("excess_mortality_cumulative_per_million", "excess_mortality_cumulative_per_million", DOUBLE),
]

METRIC_COLUMNS = [out for _, out, _ in METRIC_SPEC]

DAILY_METRICS_SCHEMA = T.StructType(
    [T.StructField("date", DATE), T.StructField("country", STRING)]
    + [T.StructField(out, typ) for _, out, typ in METRIC_SPEC]
    + [T.StructField("data_source", STRING)]
)

COUNTRY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("country", STRING),
        T.StructField("total_records", BIGINT),
        T.StructField("max_confirmed_cases", BIGINT),
        T.StructField("max_deaths", BIGINT),
        T.StructField("latest_date", DATE),
    ]
)

SNAPSHOT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", STRING),
        T.StructField("source", STRING),
        T.StructField("snapshot_date", DATE),
        T.StructField("body", STRING),
    ]
)

CASE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("id", BIGINT),
        T.StructField("date", DATE),
        T.StructField("country", STRING),
        T.StructField("state_province", STRING),
        T.StructField("confirmed_cases", BIGINT),
        T.StructField("deaths", BIGINT),
        T.StructField("recovered", BIGINT),
        T.StructField("active_cases", BIGINT),
        T.StructField("new_cases", BIGINT),
        T.StructField("new_deaths", BIGINT),
        T.StructField("population", BIGINT),
        T.StructField("data_source", STRING),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]
)
CASE_COLUMNS = CASE_RECORDS_SCHEMA.fieldNames()
CASE_COUNT_COLUMNS = [
    "confirmed_cases", "deaths", "recovered", "active_cases",
    "new_cases", "new_deaths", "population",
]
# A reporting series: one place as reported by one source.
SERIES_KEYS = ["data_source", "country", "state_province"]
# One observation of a series.
OBSERVATION_KEYS = ["date", "country", "state_province", "data_source"]

# Case rows produced by the CSV feed load: the store's columns without the
# store-managed id and stamps.
FEED_CASE_SCHEMA = T.StructType(
    [f for f in CASE_RECORDS_SCHEMA.fields if f.name not in ("id", "created_at", "updated_at")]
)
FEED_CASE_COLUMNS = FEED_CASE_SCHEMA.fieldNames()

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", STRING),
        T.StructField("line_no", BIGINT),
        T.StructField("line", STRING),
    ]
)

PATIENT_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", STRING),
        T.StructField("age", INT),
        T.StructField("gender", STRING),
        T.StructField("cancer_type", STRING),
        T.StructField("cancer_stage", STRING),
        T.StructField("diagnosis_date", DATE),
        T.StructField("treatment_type", STRING),
        T.StructField("treatment_start_date", DATE),
        T.StructField("treatment_end_date", DATE),
        T.StructField("comorbidities", STRING),
        T.StructField("smoking_status", STRING),
        T.StructField("bmi", DOUBLE),
        T.StructField("covid19_positive", BOOL),
        T.StructField("covid19_date", DATE),
        T.StructField("covid19_severity", STRING),
        T.StructField("covid19_outcome", STRING),
        T.StructField("vaccination_status", STRING),
        T.StructField("country", STRING),
        T.StructField("region", STRING),
        T.StructField("data_source", STRING),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]
)
PATIENT_COLUMNS = PATIENT_RECORDS_SCHEMA.fieldNames()

MORTALITY_ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField("id", BIGINT),
        T.StructField("analysis_date", DATE),
        T.StructField("country", STRING),
        T.StructField("region", STRING),
        T.StructField("age_group", STRING),
        T.StructField("cancer_type", STRING),
        T.StructField("cancer_stage", STRING),
        T.StructField("general_population_cases", BIGINT),
        T.StructField("general_population_deaths", BIGINT),
        T.StructField("general_population_mortality_rate", DOUBLE),
        T.StructField("cancer_patient_cases", BIGINT),
        T.StructField("cancer_patient_deaths", BIGINT),
        T.StructField("cancer_patient_mortality_rate", DOUBLE),
        T.StructField("mortality_ratio", DOUBLE),
        T.StructField("risk_factor", DOUBLE),
        T.StructField("confidence_interval_lower", DOUBLE),
        T.StructField("confidence_interval_upper", DOUBLE),
        T.StructField("p_value", DOUBLE),
        T.StructField("statistical_significance", BOOL),
        T.StructField("data_source", STRING),
        T.StructField("analysis_period_start", DATE),
        T.StructField("analysis_period_end", DATE),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]
)
ANALYSIS_COLUMNS = MORTALITY_ANALYSIS_SCHEMA.fieldNames()

TREATMENT_PAUSES_SCHEMA = T.StructType(
    [
        T.StructField("pause_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("paused_on", T.DateType()),
        T.StructField("resumed_on", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

FEED_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("received_at", TS),
        T.StructField("connection_id", STRING),
        T.StructField("payload", STRING),
    ]
)

# Fields of one live update message, as parsed from JSON.  `date` stays text
# until it is checked against yyyy-MM-dd.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("type", STRING),
        T.StructField("country", STRING),
        T.StructField("state_province", STRING),
        T.StructField("data_source", STRING),
        T.StructField("date", STRING),
        T.StructField("confirmed_cases", BIGINT),
        T.StructField("deaths", BIGINT),
        T.StructField("new_cases", BIGINT),
        T.StructField("recovered", BIGINT),
    ]
)

# Category vocabularies of the cancer registry.
SEVERITIES = ["mild", "moderate", "severe", "critical"]
OUTCOMES = ["recovered", "hospitalized", "deceased"]
VACCINATION_STATUSES = ["unvaccinated", "partially", "fully", "boosted"]
# Long vaccination spellings and the status they stand for.
VACCINATION_ALIASES = {"fully vaccinated": "fully", "partially vaccinated": "partially"}

# data_source values written by the feeds.
OWID_SOURCE = "our_world_in_data"
WHO_SOURCE = "WHO"
CDC_SOURCE = "CDC"
JHU_SOURCE = "Johns Hopkins"
