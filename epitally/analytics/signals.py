"""Signals derived from each place's daily time series: doubling times, spikes and waves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from epitally.analytics.daily import (
    by_place,
    days_before,
    reported_days,
    with_weekly_cases,
)
from epitally.schema import PLACE_KEY

MIN_CASES_FOR_DOUBLING = 100
# Must be odd so that the median is always an observed value.
BASELINE_DAYS = 21
SPIKE_MAD_THRESHOLD = 10
MIN_MAD = 5
MIN_WAVE_DAYS = 14

# Step sizes for the binary search within a segment of a series.
_BINARY_SEARCH_STEPS = [32, 16, 8, 4, 2, 1]
_MAX_SEGMENT_LENGTH = 2 * _BINARY_SEARCH_STEPS[0]


def doubling_time(
    series: DataFrame, min_cases: int = MIN_CASES_FOR_DOUBLING
) -> DataFrame:
    """For each day with at least ``min_cases``, find the latest prior day with at most half its count.

    Counts can decrease, so the series is not globally sorted. It is split into non-decreasing
    segments, and for each day a binary search runs on the latest segment that starts at or below
    half that day's count.
    """
    confirmed = col("confirmed")
    day_index = row_number().over(by_place()) - 1
    is_segment_start = (confirmed < days_before(confirmed, 1)) | (
        day_index % _MAX_SEGMENT_LENGTH == 0
    )
    segments = (
        series.withColumn("starts_at", when(is_segment_start, col("date")))
        .withColumn("start", F.max("starts_at").over(by_place()))
        .groupBy(*PLACE_KEY, "start")
        .agg(sort_array(collect_list(confirmed)).alias("counts"))
        .groupBy(*PLACE_KEY)
        .agg(sort_array(collect_list(struct("start", "counts"))).alias("stretches"))
    )

    def find_half_date(date: Column, count: Column) -> Column:
        def search_segment(segment: Column) -> Column:
            def advance_offset(offset: Column, step: Column) -> Column:
                is_at_most_half = 2 * get(segment["counts"], offset + step) <= count
                return when(is_at_most_half, offset + step).otherwise(offset)

            offset = aggregate(lit(_BINARY_SEARCH_STEPS), lit(0), advance_offset)
            return date_add(segment["start"], offset)

        candidates = F.filter(
            "stretches", lambda s: (s["start"] < date) & (2 * s["counts"][0] <= count)
        )
        return get(transform(F.slice(candidates, -1, 1), search_segment), 0)

    def expand_segment(segment: Column) -> Column:
        def build_daily_row(count: Column, offset: Column) -> Column:
            date = date_add(segment["start"], offset)
            half_date = find_half_date(date, count).alias("half_date")
            row = struct(date.alias("date"), count.alias("confirmed"), half_date)
            return when(count >= max(min_cases, 1), row)

        return transform(segment["counts"], build_daily_row)

    return (
        segments.select(
            *PLACE_KEY, inline(flatten(transform("stretches", expand_segment)))
        )
        .filter(isnotnull("date"))
        .withColumn("doubling_days", datediff("date", "half_date"))
    )


def case_spikes(reports: DataFrame) -> DataFrame:
    """Detect days whose new cases are outliers relative to the place's trailing median.

    The threshold uses the median absolute deviation (MAD), which is robust to earlier spikes. Only
    changes between consecutive days are included, so a weekly report is not mistaken for a spike.
    """
    median_index = BASELINE_DAYS // 2
    new_cases = col("new_cases")
    median = col("typical")
    abs_deviation = F.abs(new_cases - median)
    baseline_deviations = transform("baseline", lambda cases: F.abs(cases - median))
    baseline = collect_list(new_cases).over(by_place().rowsBetween(-BASELINE_DAYS, -1))
    return (
        reported_days(reports)
        .withColumns(
            {
                "new_cases": col("confirmed") - lag("confirmed").over(by_place()),
                "gap_days": datediff("date", lag("date").over(by_place())),
            }
        )
        .filter(col("gap_days") == 1)
        .withColumn("baseline", baseline)
        .filter(size("baseline") == BASELINE_DAYS)
        # Explode so the median is evaluated once; a plain column would be inlined into each later use.
        .withColumn(
            "typical", explode(F.slice(sort_array("baseline"), median_index + 1, 1))
        )
        .filter(abs_deviation > SPIKE_MAD_THRESHOLD * MIN_MAD)
        .withColumn("spread", get(sort_array(baseline_deviations), median_index))
        .filter(abs_deviation > SPIKE_MAD_THRESHOLD * col("spread"))
        .withColumn("direction", when(new_cases > median, "up").otherwise("down"))
        .select(*PLACE_KEY, "date", "new_cases", "typical", "spread", "direction")
    )


def outbreak_waves(series: DataFrame, min_days: int = MIN_WAVE_DAYS) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with weekly cases above the place's mean."""
    weekly_cases = col("cases_7d")
    place_window = Window.partitionBy(*PLACE_KEY)
    is_above_mean = weekly_cases * F.count(weekly_cases).over(place_window) > F.sum(
        weekly_cases
    ).over(place_window)
    wave_window = Window.partitionBy(*PLACE_KEY).orderBy("start_date")
    return (
        with_weekly_cases(series)
        .withColumn("is_high", (weekly_cases > 0) & is_above_mean)
        .filter("is_high")
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("run", date_sub("date", row_number().over(by_place())))
        .groupBy(*PLACE_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            min_by("date", struct(-weekly_cases, "date")).alias("peak_date"),
            F.max(weekly_cases).alias("peak_cases_7d"),
            F.sum("new_cases").alias("cases"),
        )
        .filter(datediff("end_date", "start_date") + 1 >= min_days)
        .withColumn("wave_no", row_number().over(wave_window))
        .select(
            *PLACE_KEY,
            "wave_no",
            "start_date",
            "end_date",
            "peak_date",
            "peak_cases_7d",
            "cases"
        )
    )
