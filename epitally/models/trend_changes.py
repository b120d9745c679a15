"""Detect change points in each place's case growth, excluding reporting artifacts.

The series is first smoothed to remove reporting artifacts. A piecewise linear model with one knot
is then fitted to the log weekly cases around each day. A change point is a slope change that is
significant relative to the place's own noise and is the largest in its neighbourhood. A permanent
level shift, such as a broader case definition, is not a slope change: the model fits it poorly,
which lowers its score.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    log1p,
    percentile,
    sqrt,
    struct,
    unix_date,
    when,
)

from epitally.analytics.daily import WEEK, by_place, days_after
from epitally.analytics.steady import smooth_daily_cases
from epitally.schema import PLACE_KEY

# Weeks of data fitted on each side of a change point, which is also the minimum detection delay.
HALF_WINDOW_WEEKS = 3
MIN_SCORE = 4.0
# The weekly growth factor has to change by at least this ratio.
MIN_CHANGE = 1.2

_OFFSETS = range(-HALF_WINDOW_WEEKS, HALF_WINDOW_WEEKS + 1)
# Median of the chi-square distribution with one degree of freedom.
_MEDIAN_CHI_SQUARE = 0.4549


def smooth_weekly_cases(reports: DataFrame) -> DataFrame:
    """Return the centred seven-day sum of smoothed ``cases`` for each place and ``date``.

    Summing full weeks removes day-of-week effects. ``cases`` is null unless all seven days are known.
    """
    week_window = by_place().rowsBetween(-(WEEK // 2), WEEK // 2)
    cases = when(
        count("cases").over(week_window) == WEEK, F.sum("cases").over(week_window)
    )
    return smooth_daily_cases(reports).select(*PLACE_KEY, "date", cases.alias("cases"))


def detect_trend_changes(reports: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return one row per place and ``change_date``, with weekly growth factors before and after.

    ``score`` is the absolute slope change in standard errors. ``kind`` indicates whether the curve
    peaked, rebounded, steepened or flattened.
    """
    fitted = _fit_slope_changes(smooth_weekly_cases(reports))
    score, knot_coef = col("score"), col("bend")
    radius_days = HALF_WINDOW_WEEKS * WEEK - 1
    # Compare slope changes of each sign separately: a short wave rebounds and then soon peaks.
    neighbourhood = (
        Window.partitionBy(*PLACE_KEY, knot_coef > 0)
        .orderBy(unix_date("date"))
        .rangeBetween(-radius_days, radius_days)
    )
    slope_before = col("trend") - knot_coef
    slope_after = col("trend") + knot_coef
    change_type = (
        when((slope_before > 0) & (slope_after < 0), "peaked")
        .when((slope_before < 0) & (slope_after > 0), "rebounded")
        .when(F.abs(slope_after) > F.abs(slope_before), "steepened")
        .otherwise("flattened")
    )
    return (
        fitted.filter(
            (score >= min_score) & (2 * F.abs(knot_coef) >= math.log(MIN_CHANGE))
        )
        .withColumn(
            "sharpest", F.max(struct(F.abs(knot_coef), "date")).over(neighbourhood)
        )
        .filter(col("sharpest.date") == col("date"))
        .select(
            *PLACE_KEY,
            col("date").alias("change_date"),
            change_type.alias("kind"),
            exp(slope_before).alias("weekly_factor_before"),
            exp(slope_after).alias("weekly_factor_after"),
            col("cases").alias("weekly_cases"),
            score,
        )
    )


def _fit_slope_changes(weekly_cases: DataFrame) -> DataFrame:
    """Fit ``level + trend * w + bend * |w|`` to the log cases at ``w`` weeks from each day.

    The three terms are orthogonal once centred, so least squares reduces to three weighted sums.
    """
    mean_abs_offset = sum(map(abs, _OFFSETS)) / len(_OFFSETS)
    terms = {
        "level": [1.0 for _ in _OFFSETS],
        "trend": [float(week) for week in _OFFSETS],
        "bend": [abs(week) - mean_abs_offset for week in _OFFSETS],
    }
    sq_norms = {
        name: sum(weight**2 for weight in weights) for name, weights in terms.items()
    }
    logs = [col(f"log_{n}") for n in range(len(_OFFSETS))]

    def weighted_sum(weights: Sequence[float]) -> Column:
        return sum(weight * log for weight, log in zip(weights, logs))

    explained_ss = sum(sq_norms[name] * F.pow(name, 2) for name in terms)
    residual_var = (sum(log * log for log in logs) - explained_ss) / (
        len(logs) - len(terms)
    )
    # Second differences remove constant growth; their median is robust to the few real changes.
    local_var = (
        F.pow(
            logs[HALF_WINDOW_WEEKS - 1]
            - 2 * logs[HALF_WINDOW_WEEKS]
            + logs[HALF_WINDOW_WEEKS + 1],
            2,
        )
        / 6
    )
    baseline_var = (
        percentile(local_var, 0.5).over(Window.partitionBy(*PLACE_KEY))
        / _MEDIAN_CHI_SQUARE
    )
    poisson_var = sum(exp(-log) for log in logs) / len(logs)
    variance = greatest(residual_var, baseline_var, poisson_var) / sq_norms["bend"]
    return (
        weekly_cases.withColumns(
            {
                f"log_{n}": log1p(days_after("cases", week * WEEK))
                for n, week in enumerate(_OFFSETS)
            }
        )
        .withColumns(
            {
                name: weighted_sum(weights) / sq_norms[name]
                for name, weights in terms.items()
            }
        )
        .withColumn("score", F.abs("bend") / sqrt(variance))
    )
