"""Remove reporting artifacts from daily cases, for models that estimate growth from the series.

Totals are preserved across reporting gaps of any length: each change in a place's count is
allocated to the ``cases`` of the days it covers, or to the ``undated_cases`` of its report date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    exp,
    expm1,
    greatest,
    inline_outer,
    isnull,
    lead,
    least,
    lit,
    log,
    log1p,
    percentile,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from epitally.analytics.daily import by_place, reported_days
from epitally.schema import PLACE_KEY

# An unchanged count is stale, not a true zero increase, if at least this many cases were expected.
FROZEN_CASES = 3
# A report is a backlog dump if its daily rate is this many times that of neighbouring reports.
# The threshold rises with the preceding reporting gap, since the true rate may have grown.
BACKLOG_FACTOR = 3
UNSEEN_DOUBLING_DAYS = 14

_NEIGHBOURS = 3


def smooth_daily_cases(reports: DataFrame) -> DataFrame:
    """Return smoothed ``cases`` and ``undated_cases`` for each place and calendar ``date``.

    - A count outside the range of its two neighbours is dropped as an outlier.
    - An increase is spread over the days since the previous report, or since the last change if
      the count was stale. Days are weighted by the growth rate across the interval.
    - Days covered by a correction or backlog dump get the rolling median rate. The remainder of
      the change belongs to unknown earlier days and goes to ``undated_cases``.
    - ``cases`` is null on a place's first day, and while its count is still stale.
    """
    intervals = _steps(_drop_outliers(reported_days(reports)))
    rate = col("change") / col("days")
    days = col("days")
    median_rate = _rolling_median_rate(rate, -_NEIGHBOURS, _NEIGHBOURS)
    gap_growth = F.pow(2, (days - 1) / UNSEEN_DOUBLING_DAYS)
    is_backlog = rate > BACKLOG_FACTOR * gap_growth * (
        median_rate + sqrt(median_rate + 1)
    )
    is_stale = col("rate_before") * days >= FROZEN_CASES
    dated = (
        when((rate < 0) | is_backlog, zeroifnull(median_rate) * days)
        .when((rate == 0) & is_stale & col("is_last"), None)
        .otherwise(col("change"))
    )
    weights = transform(
        sequence(lit(0), zeroifnull(days - 1)), lambda lag: exp(-col("growth") * lag)
    )
    total_weight = aggregate("weights", lit(0.0), lambda total, weight: total + weight)
    undated = when(col("days_back") == 0, col("change") - col("dated"))
    return (
        intervals.withColumns({"dated": dated, "growth": _daily_growth(rate, days)})
        .withColumn("weights", weights)
        .withColumn("unit", col("dated") / total_weight)
        .select("*", posexplode_outer("weights").alias("days_back", "weight"))
        .select(
            *PLACE_KEY,
            date_sub("date", "days_back").alias("date"),
            (col("unit") * col("weight")).alias("cases"),
            zeroifnull(undated).alias("undated_cases"),
        )
    )


def _daily_growth(rate: Column, days: Column) -> Column:
    """Estimate an interval's daily exponential growth from the rates before and after it.

    For a long gap whose mean rate exceeds both, fit the growth from the preceding rate instead.
    """
    before = col("rate_before") + 1
    after = col("rate_after") + 1
    window_days = F.sum(days).over(
        by_place().rowsBetween(1 - _NEIGHBOURS, _NEIGHBOURS - 1)
    )
    # Growth by a factor of e^x has a mean of (e^x - 1) / x times the initial rate. Approximate x
    # with an initial guess and one fixed-point iteration.
    log_ratio = log(rate / col("rate_before"))
    guess = log_ratio + log1p(log_ratio)
    log_factor = log_ratio + log(try_divide(guess, -expm1(-guess)))
    is_gap_surge = (days > 2 * UNSEEN_DOUBLING_DAYS) & (rate > greatest(before, after))
    surge_growth = when(is_gap_surge, log_factor / days)
    return coalesce(surge_growth, log(after / before) / window_days, lit(0))


def _drop_outliers(days: DataFrame) -> DataFrame:
    before = F.lag("confirmed").over(by_place())
    after = lead("confirmed").over(by_place())
    excess = greatest(col("confirmed") - after, before - col("confirmed"))
    # A small outlier also puts one of its neighbours out of range, but by a smaller amount.
    max_excess = F.max("excess").over(by_place().rowsBetween(-1, 1))
    return (
        days.withColumn("excess", when(before <= after, excess).otherwise(0))
        .withColumn("is_slip", (col("excess") > 0) & (col("excess") == max_excess))
        .filter(~col("is_slip"))
    )


def _steps(days: DataFrame) -> DataFrame:
    """Split each place's series into intervals with an end ``date``, ``days`` and ``change``.

    A run of unchanged reports forms its own interval, unless the rates on both sides imply that the
    count was stale. Before a place's first increase, the size of that increase is used instead.
    """
    change = col("confirmed") - F.lag("confirmed").over(by_place())
    gap = datediff("date", F.lag("date").over(by_place()))
    is_last = lead("date").over(by_place()).isNull()
    changes = (
        days.withColumns({"change": change, "since_report": gap, "is_last": is_last})
        .filter(~col("change").eqNullSafe(0) | col("is_last"))
        .withColumn("since_move", gap)
    )
    rate = col("change") / col("since_move")
    unchanged_days = col("since_move") - col("since_report")
    surplus = col("change") - zeroifnull("rate_after") * col("since_report")
    expected = least("rate_before", "rate_after") * unchanged_days
    unreported = when(isnull("rate_before"), surplus).otherwise(expected)
    is_true_plateau = (
        (col("change") != 0) & (unchanged_days > 0) & (unreported < FROZEN_CASES)
    )

    def build_interval(
        date: Column, n_days: Column, delta: Column, is_last: Column
    ) -> Column:
        fields = dict(
            date=date, days=n_days, change=delta.cast("double"), is_last=is_last
        )
        return struct(*(value.alias(name) for name, value in fields.items()))

    plateau = build_interval(
        date_sub("date", "since_report"), unchanged_days, lit(0), lit(False)
    )
    n_days = when(is_true_plateau, col("since_report")).otherwise(col("since_move"))
    changed = build_interval(col("date"), n_days, col("change"), col("is_last"))
    intervals = when(is_true_plateau, array(plateau, changed)).otherwise(array(changed))
    neighbour_rates = {
        "rate_before": _rolling_median_rate(rate, -_NEIGHBOURS, -1),
        "rate_after": _rolling_median_rate(rate, 1, _NEIGHBOURS),
    }
    return (
        changes.withColumns(neighbour_rates)
        .withColumn("stretches", intervals)
        .select(*PLACE_KEY, *neighbour_rates, inline_outer("stretches"))
    )


def _rolling_median_rate(rate: Column, start: int, end: int) -> Column:
    """Return the rolling median of a place's positive rates over rows ``start`` to ``end``."""
    return percentile(when(rate > 0, rate), 0.5).over(
        by_place().rowsBetween(start, end)
    )
