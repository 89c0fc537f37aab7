"""How an epidemic moves: reproduction rates and short forecasts, from each
country's daily new cases.

Snapshots hold one row per country and day, so whatever is done per country here
is bounded by the number of days, not by the size of the input.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days from one infection to the next: up to 14, weighted like k^3 exp(-k).
GENERATION = [k**3 * math.exp(-k) for k in range(1, 15)]
GENERATION = [w / sum(GENERATION) for w in GENERATION]

# Days that a forecast looks ahead, and back.
AHEAD, HISTORY = 28, 35


def reproduction_rates(metrics: DataFrame, days: int = 7) -> DataFrame:
    """Per country and date: cases of the `days` days ending on it, divided by
    those expected from earlier cases at a rate of one (null before there are
    20 days of history, or if none are expected), and the rate that the feed
    states.  Missing and negative counts are 0."""
    spread = len(GENERATION) + days - 1
    # What a case adds to the expected sum so many days later.
    weights = [sum(GENERATION[lag - i - 1] for i in range(days) if 0 < lag - i <= len(GENERATION)) for lag in range(1, spread + 1)]
    cases = F.greatest(F.coalesce("new_cases", F.lit(0)), F.lit(0))
    number = F.datediff("date", F.lit("1970-01-01").cast("date"))
    daily = metrics.filter(F.col("date").isNotNull()).select("country", "date", "reproduction_rate", cases.alias("cases"), number.alias("day"))
    by_day = Window.partitionBy("country").orderBy("day")

    def over(first: int, last: int) -> F.Column:
        return F.coalesce(F.sum("cases").over(by_day.rangeBetween(-first, -last)), F.lit(0))

    expected = sum((F.lit(w) * over(lag, lag) for lag, w in enumerate(weights, 1)), F.lit(0.0))
    known = F.col("day") - F.min("day").over(Window.partitionBy("country")) >= spread
    windowed = daily.select(
        "country", "date", "reproduction_rate", over(days - 1, 0).alias("seen"), expected.alias("expected"), known.alias("known")
    )
    return windowed.select(
        "country",
        "date",
        F.when(F.col("known") & (F.col("expected") != 0), F.col("seen") / F.col("expected")).alias("estimated_rate"),
        F.col("reproduction_rate").alias("reported_rate"),
    )


def forecast(cases: np.ndarray) -> np.ndarray:
    """The next AHEAD days after a series of daily cases (nan for unknown).

    On a logarithmic scale a wave is a parabola with a weekly rhythm; it is
    fitted to the last HISTORY days by least squares, larger counts weighing
    more.  A parabola that opens upwards would explode, so a line is used then."""
    cases = cases[-HISTORY:]
    known = ~np.isnan(cases)
    if not known.any():
        return np.zeros(AHEAD)
    target = np.log1p(np.clip(cases[known], 0, None))
    past, future = np.arange(-len(cases) + 1, 1), np.arange(1, AHEAD + 1)
    weight = np.exp(target / 2)

    def columns(days: np.ndarray, degree: int) -> np.ndarray:
        return np.column_stack([*((days / 7.0) ** d for d in range(1, degree + 1)), days[:, None] % 7 == np.arange(7)])

    for degree in (2, 1):
        x = columns(past[known], degree) * weight[:, None]
        # A slight pull to zero settles weekdays and slopes that the history does not show.
        fit = np.linalg.solve(x.T @ x + 1e-6 * np.eye(x.shape[1]), x.T @ (target * weight))
        if degree == 1 or fit[1] <= 0:
            break
    ceiling = np.log1p(10 * np.clip(cases[known], 0, None).max())
    return np.clip(np.expm1(np.minimum(columns(future, degree) @ fit, ceiling)), 0, None)


def forecast_new_cases(metrics: DataFrame, cutoff: str) -> DataFrame:
    """Expected new cases of the AHEAD days after `cutoff`, for every country
    with any new_cases up to then.  Later rows are not looked at."""
    end = F.lit(cutoff).cast("date")
    history = metrics.filter((F.col("date") <= end) & F.col("new_cases").isNotNull()).groupBy("country").agg(F.max("date").alias("last"))
    recent = (
        metrics.filter((F.col("date") <= end) & (F.datediff(end, "date") < HISTORY))
        .select("country", F.datediff("date", end).alias("day"), F.col("new_cases").cast("double").alias("cases"))
    )

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.full(HISTORY, np.nan)
        seen = rows[rows.day.notna()]
        series[HISTORY - 1 + seen.day.astype(int)] = seen.cases
        return pd.DataFrame({"country": rows.country.iloc[0], "ahead": np.arange(1, AHEAD + 1), "forecast_cases": forecast(series)})

    ahead = history.select("country").join(recent, "country", "left").groupBy("country")
    found = ahead.applyInPandas(one, "country string, ahead int, forecast_cases double")
    return found.select("country", F.date_add(end, F.col("ahead")).alias("date"), "forecast_cases")
