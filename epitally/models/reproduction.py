"""Estimate the reproduction number (secondary infections per case) for each place and day.

Implements the estimator of Cori et al., "A New Framework and Software to Estimate Time-Varying
Reproduction Numbers During Epidemics" (2013), which compares a week's new cases with the infection
pressure from earlier cases.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, when

from epitally.analytics.daily import WEEK, by_place, days_before
from epitally.analytics.steady import smooth_daily_cases
from epitally.schema import PLACE_KEY

# The serial interval (days from a primary to a secondary case), modeled as a gamma distribution.
SERIAL_MEAN_DAYS = 5.0
SERIAL_DEVIATION_DAYS = 2.5
SERIAL_MAX_DAYS = 14
# Below this infection pressure, the prior would dominate the estimate.
MIN_INFECTION_PRESSURE = 12

# A weakly informative gamma prior with mean 5 and standard deviation 5.
_PRIOR_SHAPE, _PRIOR_RATE = 1.0, 0.2
_NORMAL_QUANTILE_95 = 1.96


def compute_serial_interval(
    mean: float = SERIAL_MEAN_DAYS, stddev: float = SERIAL_DEVIATION_DAYS
) -> list[float]:
    """Return normalized serial interval weights for lags of 1 to ``SERIAL_MAX_DAYS`` days."""
    shape = (mean / stddev) ** 2
    scale = stddev**2 / mean
    density = [
        day ** (shape - 1) * math.exp(-day / scale)
        for day in range(1, SERIAL_MAX_DAYS + 1)
    ]
    return [value / sum(density) for value in density]


def reproduction_number(
    reports: DataFrame, weights: list[float] | None = None
) -> DataFrame:
    """Estimate the reproduction number over a trailing 7-day window, with a 95% credible interval.

    Uses ``smooth_daily_cases`` so that weekly reporting, data errors and backlogs are not mistaken
    for outbreaks. ``weights`` overrides the default from ``compute_serial_interval``.
    """
    weights = weights or compute_serial_interval()
    pressure = sum(
        weight * days_before("cases", lag)
        for lag, weight in enumerate(weights, start=1)
    )
    window_7d = by_place().rowsBetween(1 - WEEK, 0)
    is_first_day = days_before("date", 1).isNull()
    shape = col("cases_7d") + _PRIOR_SHAPE
    posterior_mean = shape / (col("pressure_7d") + _PRIOR_RATE)

    def compute_quantile(z_score: float) -> Column:
        """Return a quantile of the gamma posterior using the Wilson-Hilferty approximation."""
        return posterior_mean * F.pow(
            1 - 1 / (9 * shape) + z_score / (3 * sqrt(shape)), 3
        )

    return (
        smooth_daily_cases(reports)
        .withColumn("cases", when(is_first_day, 0).otherwise(col("cases")))
        .withColumn("pressure", pressure)
        .withColumns(
            {
                "cases_7d": F.sum("cases").over(window_7d),
                "pressure_7d": F.sum("pressure").over(window_7d),
                "is_whole_week": count(col("cases") + col("pressure")).over(window_7d)
                == WEEK,
            }
        )
        .filter(col("is_whole_week") & (col("pressure_7d") >= MIN_INFECTION_PRESSURE))
        .select(
            *PLACE_KEY,
            "date",
            F.round("cases_7d").cast("long").alias("cases_7d"),
            posterior_mean.alias("reproduction_number"),
            compute_quantile(-_NORMAL_QUANTILE_95).alias("low"),
            compute_quantile(_NORMAL_QUANTILE_95).alias("high"),
        )
    )
