"""epispark: epidemiological analytics on Spark DataFrames.

Flattens nested JSON snapshots and CSV feeds into country-by-day tables,
answers filter, summary, ranking and time-series queries over case records,
analyses outcomes in cancer-patient cohorts, compares cohort mortality with
the general population, and keeps results current with Structured
Streaming.
"""

__version__ = "0.1.0"
