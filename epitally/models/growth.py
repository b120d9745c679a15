"""Fit an exponential trend to each place's last four weeks of cases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
)

from epitally.analytics.daily import WEEK, with_weekly_cases
from epitally.schema import PLACE_KEY

FIT_DAYS = 28
MIN_FIT_DAYS = 14


def growth_trend_fit(series: DataFrame, end_date: date) -> DataFrame:
    """Fit a log-linear trend to each place's weekly cases and project it one week ahead.

    Day offsets are relative to ``end_date``, so the intercept is the fitted value on that date.
    """
    day_offset = datediff("date", lit(end_date))
    log_cases = log("cases_7d")
    weekly_slope = WEEK * col("slope")
    return (
        with_weekly_cases(series)
        .filter(day_offset.between(1 - FIT_DAYS, 0) & (col("cases_7d") > 0))
        .groupBy(*PLACE_KEY)
        .agg(
            count("*").cast("int").alias("n_days"),
            regr_slope(log_cases, day_offset).alias("slope"),
            regr_intercept(log_cases, day_offset).alias("level"),
        )
        .filter(col("n_days") >= MIN_FIT_DAYS)
        .select(
            *PLACE_KEY,
            "n_days",
            exp(weekly_slope).alias("weekly_factor"),
            exp("level").alias("fitted_cases_7d"),
            exp(col("level") + weekly_slope).alias("projected_cases_7d"),
        )
    )
