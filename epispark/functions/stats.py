"""Statistics for cohort-versus-population mortality comparisons.

The relative risk of dying is compared between two independent groups:
the cohort (a deaths among n1 cases) and the general population (c deaths
among n0 cases).  The confidence interval is the log method of Katz et al.
(Biometrics, 1978); the two-sided p-value comes from the normal
approximation on the log scale.  Spark has no error function, so erfc uses
the rational approximation of Abramowitz and Stegun, formula 7.1.26, whose
absolute error is below 1.5e-7.  Everything is a column expression.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Abramowitz and Stegun 7.1.26: p, then a1 to a5.
AS_P = 0.3275911
AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * x)
    poly = F.lit(AS_A[4])
    for a in reversed(AS_A[:4]):
        poly = F.lit(a) + t * poly
    return t * poly * F.exp(-(x * x))


def tail_probability(z: Column) -> Column:
    """Two-sided normal tail beyond z >= 0, to about ten digits however small it
    is: a power series up to 3, a continued fraction beyond."""
    square = z * z
    series = F.lit(1.0)
    for n in range(40, 0, -1):
        series = F.lit(1.0) + square / F.lit(2.0 * n + 1) * series
    fraction = z
    for n in range(60, 0, -1):
        fraction = z + F.lit(float(n)) / fraction
    density = F.exp(-square / F.lit(2.0)) * F.lit(math.sqrt(2 / math.pi))
    return F.when(z < 3, F.lit(1.0) - density * z * series).otherwise(density / fraction)


def z_value(confidence: float = 0.95) -> float:
    """Two-sided normal quantile for `confidence`, rounded to 6 decimals as in
    published tables (1.959964 for 95%)."""
    return round(NormalDist().inv_cdf(1 - (1 - confidence) / 2), 6)


def relative_risk_columns(
    a: Column,
    n1: Column,
    c: Column,
    n0: Column,
    alpha: float = 0.05,
    confidence: float = 0.95,
) -> dict[str, Column]:
    """Rates, their ratio, Katz interval, z-score, p-value and significance flag.

    Rates are percentages of cases.  The ratio is null when the population
    rate is 0 or null.  Interval, p-value and flag are null when a or c is 0,
    when the standard error is 0 or undefined, or when the ratio is null.
    """
    a_d, n1_d, c_d, n0_d = (x.cast("double") for x in (a, n1, c, n0))
    cohort_rate = F.try_divide(a_d, n1_d) * F.lit(100.0)
    population_rate = F.try_divide(c_d, n0_d) * F.lit(100.0)
    ratio = F.when(population_rate != 0, F.try_divide(cohort_rate, population_rate))
    variance = (
        F.try_divide(F.lit(1.0), a_d) - F.try_divide(F.lit(1.0), n1_d)
        + F.try_divide(F.lit(1.0), c_d) - F.try_divide(F.lit(1.0), n0_d)
    )
    se = F.when(variance > 0, F.sqrt(variance))
    usable = ratio.isNotNull() & (ratio > 0) & (a_d != 0) & (c_d != 0) & se.isNotNull()
    log_ratio = F.log(ratio)
    z = F.lit(z_value(confidence))
    z_score = F.when(usable, F.abs(log_ratio) / se)
    p_value = erfc(z_score / F.lit(math.sqrt(2.0)))
    return {
        "cohort_rate": cohort_rate,
        "population_rate": population_rate,
        "mortality_ratio": ratio,
        "confidence_interval_lower": F.when(usable, F.exp(log_ratio - z * se)),
        "confidence_interval_upper": F.when(usable, F.exp(log_ratio + z * se)),
        "z_score": z_score,
        "p_value": p_value,
        "statistical_significance": F.when(usable, p_value < F.lit(alpha)),
    }
