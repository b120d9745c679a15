"""Resample irregular, duplicated snapshots into a daily time series per place.

The lake is first aggregated to one row per place and date. After that, each place's row count is
bounded by its date range regardless of input size, and all windows share one partitioning by place.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from epitally.functions.numbers import floor_divide
from epitally.schema import PLACE_KEY

WEEK = 7


def by_place() -> WindowSpec:
    """Return a window partitioned by place and ordered by date."""
    return Window.partitionBy(*PLACE_KEY).orderBy("date")


def days_before(column: Column | str, days: int) -> Column:
    """Return the value of a daily series column ``days`` days earlier for the same place."""
    return lag(column, days).over(by_place())


def days_after(column: Column | str, days: int) -> Column:
    """Return the value of a daily series column ``days`` days later for the same place."""
    return lead(column, days).over(by_place())


def rolling_median_of_three(column: str) -> Column:
    """Compute a centred three-row median per place, leaving the first and last values unchanged."""
    prev_value = lag(column).over(by_place())
    next_value = lead(column).over(by_place())
    median = greatest(
        least(prev_value, next_value), least(greatest(prev_value, next_value), column)
    )
    return when(prev_value.isNull() | next_value.isNull(), col(column)).otherwise(
        median
    )


def reported_days(reports: DataFrame) -> DataFrame:
    """Return the maximum non-negative counts for each place and ``date`` with a valid case count."""
    return (
        reports.filter(col("confirmed") >= 0)
        .groupBy(*PLACE_KEY, col("report_date").alias("date"))
        .agg(
            F.max("confirmed").cast("long").alias("confirmed"),
            F.max(when(col("deaths") >= 0, col("deaths"))).cast("long").alias("deaths"),
        )
    )


def daily_place_series(reports: DataFrame) -> DataFrame:
    """Build one row per place and calendar day, from the place's first report to its last.

    Totals are forward-filled on days that are not ``reported``. New cases and deaths are
    day-over-day differences: negative for a correction, and 0 on the first day.
    """
    prev_deaths = last("deaths", ignorenulls=True).over(
        by_place().rowsBetween(Window.unboundedPreceding, -1)
    )
    series = _expand_until_next_report(
        reported_days(reports).withColumns(
            {
                "deaths": coalesce("deaths", prev_deaths),
                "new_cases": col("confirmed") - lag("confirmed").over(by_place()),
                "new_deaths": col("deaths") - prev_deaths,
            }
        )
    )
    return series.select(
        *PLACE_KEY,
        "date",
        "reported",
        "confirmed",
        "deaths",
        *(
            zeroifnull(when(col("reported"), col(column))).alias(column)
            for column in ("new_cases", "new_deaths")
        ),
    )


def with_weekly_cases(series: DataFrame) -> DataFrame:
    """Add ``cases_7d`` to a daily series. It is null until a full week of history is available."""
    return series.withColumn(
        "cases_7d", col("confirmed") - days_before("confirmed", WEEK)
    )


def seven_day_average(series: DataFrame) -> DataFrame:
    """Compute the rolling 7-day case total, daily average and week-over-week ratio.

    The ratio is null unless the previous week's total is positive.
    """
    cases = col("cases_7d")
    prev_week_cases = days_before("cases_7d", WEEK)
    return with_weekly_cases(series).select(
        *PLACE_KEY,
        "date",
        "cases_7d",
        (cases / WEEK).alias("average_7d"),
        when(prev_week_cases > 0, cases / prev_week_cases).alias("week_ratio"),
    )


def spread_gap_cases(reports: DataFrame) -> DataFrame:
    """Linearly interpolate cumulative cases across the days between consecutive reports.

    The cumulative ``estimate`` is floored rather than the daily increments, so the integers in
    ``spread_cases`` sum exactly to the reported change.
    """
    change = lead("confirmed").over(by_place()) - col("confirmed")
    series = _expand_until_next_report(
        reported_days(reports).withColumn("change", zeroifnull(change))
    )
    prorated_change = floor_divide(
        col("change") * col("days_since"), col("days_covered")
    )
    return series.withColumn("estimate", col("confirmed") + prorated_change).select(
        *PLACE_KEY,
        "date",
        "reported",
        "estimate",
        _daily_change("estimate").alias("spread_cases"),
    )


def repair_cumulative_counts(reports: DataFrame) -> DataFrame:
    """Compute a non-decreasing cumulative count for each place's reported days.

    A three-row rolling median removes single-day outliers. Remaining decreases are treated as real
    corrections and applied retroactively by capping each day at the minimum of all later counts.
    """
    # A running minimum in reverse order is linear; an unbounded following frame is quadratic in Spark.
    reverse_date_window = Window.partitionBy(*PLACE_KEY).orderBy(desc("date"))
    return (
        reported_days(reports)
        .withColumn("steadied", rolling_median_of_three("confirmed"))
        .withColumn("repaired", F.min("steadied").over(reverse_date_window))
        .withColumn("repaired_new", _daily_change("repaired"))
        .select(*PLACE_KEY, "date", "confirmed", "repaired", "repaired_new")
    )


def _daily_change(column: str) -> Column:
    return zeroifnull(col(column) - lag(column).over(by_place()))


def _expand_until_next_report(daily_reports: DataFrame) -> DataFrame:
    """Forward-fill each report over the ``days_covered`` days until the place's next report."""
    gap_days = datediff(lead("date").over(by_place()), "date")
    days_since = col("days_since")
    return (
        daily_reports.withColumn("days_covered", coalesce(gap_days, lit(1)))
        .withColumn("days_since", explode(sequence(lit(0), col("days_covered") - 1)))
        .withColumns(
            {"date": date_add("date", days_since), "reported": days_since == 0}
        )
    )
