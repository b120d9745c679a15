"""Audits of the typed lake: column profiling, plausibility checks, reporting gaps and freshness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField

from epitally.functions.dates import event_date, month_start
from epitally.functions.geo import is_valid_point
from epitally.functions.numbers import is_finite
from epitally.layouts import FIRST_REPORT_DAY
from epitally.operators.joins import join_null_safe
from epitally.schema import DATED_REPORT_COLUMNS, PLACE_KEY, REPORT_SCHEMA

# Maximum difference, in percentage points, between the reported and computed fatality ratios.
RATIO_TOLERANCE = 0.01
MIN_GAP_DATES = 3


def profile_columns(reports: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and finite min/max per report column and month.

    Columns are unpivoted and pre-aggregated by value, so one scan profiles all nine and heavily
    repeated values are combined before the shuffle.
    """

    def to_unpivot_struct(field: StructField) -> Column:
        is_numeric = isinstance(field.dataType, NumericType)
        value, null_value = col(field.name), lit(None)
        return struct(
            lit(field.name).alias("column_name"),
            (value if is_numeric else null_value).cast("double").alias("number"),
            (null_value if is_numeric else value).cast("string").alias("text"),
        )

    is_null = isnull("number") & isnull("text")
    finite_value = when(is_finite("number"), col("number"))
    return (
        reports.withColumn("month_start", month_start("report_date"))
        .select("month_start", inline(array(*map(to_unpivot_struct, REPORT_SCHEMA))))
        .groupBy("month_start", "column_name", "number", "text")
        .count()
        .groupBy("month_start", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            zeroifnull(F.sum(when(is_null, col("count")))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def plausibility_rules() -> dict[str, Column]:
    """Return each rule's violation condition, keyed by name. A null result is not a violation."""
    confirmed = col("confirmed")
    deaths = col("deaths")
    ratio = col("case_fatality_ratio")
    update_date = event_date("last_update")
    ratio_error = F.abs(ratio - try_divide(100.0 * deaths, confirmed))
    return {
        "no_country": isnull("country_region"),
        "negative_count": (confirmed < 0) | (deaths < 0),
        "deaths_exceed_cases": deaths > confirmed,
        "bad_point": (isnotnull("lat") | isnotnull("long_")) & ~is_valid_point(),
        "bad_time": (update_date < FIRST_REPORT_DAY)
        | (datediff(update_date, "report_date") > 1),
        "ratio_mismatch": (confirmed > 0)
        & is_finite(ratio)
        & (ratio_error > RATIO_TOLERANCE),
    }


def implausible_reports(reports: DataFrame) -> DataFrame:
    """Return one row per lake row and violated ``rule``."""
    violated_rules = array(
        *(when(condition, rule) for rule, condition in plausibility_rules().items())
    )
    exploded_df = reports.select(
        explode(violated_rules).alias("rule"), *DATED_REPORT_COLUMNS
    )
    return exploded_df.filter(isnotnull("rule"))


def reporting_gaps(reports: DataFrame, min_dates: int = MIN_GAP_DATES) -> DataFrame:
    """Find gaps where a previously seen place misses at least ``min_dates`` consecutive reports.

    Days with no report at all neither count towards a gap nor split it. ``resumed_on`` is null
    for gaps that extend to the end of the feed.
    """
    # There is at most one report date per calendar day, so the date index is safe to broadcast.
    feed_dates = reports.agg(sort_array(collect_set("report_date")).alias("dates"))
    # Append a null sentinel date to match places that have no next report.
    feed_dates = feed_dates.select(
        "dates",
        posexplode(array_append("dates", lit(None).cast("date"))).alias("n", "date"),
    )
    gap_starts = feed_dates.select("date", "n", get("dates", col("n") + 1))
    gap_ends = feed_dates.select("date", "n", get("dates", col("n") - 1))
    next_report = lead("report_date").over(
        Window.partitionBy(*PLACE_KEY).orderBy("report_date")
    )
    candidate_gaps = (
        reports.select(*PLACE_KEY, "report_date")
        .distinct()
        .withColumn("resumed_on", next_report)
        .join(
            broadcast(gap_starts.toDF("report_date", "n_last", "gap_start")),
            "report_date",
        )
    )
    gap_ends = broadcast(gap_ends.toDF("resumed_on", "n_next", "gap_end"))
    return (
        join_null_safe(candidate_gaps, gap_ends, ["resumed_on"])
        .withColumn("n_missed", col("n_next") - col("n_last") - 1)
        .filter(col("n_missed") >= min_dates)
        .select(*PLACE_KEY, "gap_start", "gap_end", "n_missed", "resumed_on")
    )


def feed_freshness(reports: DataFrame) -> DataFrame:
    """Count places that are new, updated, stale or lack a timestamp, by country and report date."""
    place_window = Window.partitionBy(*PLACE_KEY).orderBy("report_date")
    update_time = col("time")
    previous_time = col("time_before")
    return (
        reports.groupBy(*PLACE_KEY, "report_date")
        .agg(F.max("last_update").alias("time"))
        .withColumn(
            "time_before",
            last(update_time, ignorenulls=True).over(
                place_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("country_region", "report_date")
        .agg(
            count_if(update_time.isNotNull() & previous_time.isNull()).alias("n_new"),
            count_if(update_time > previous_time).alias("n_updated"),
            count_if(update_time <= previous_time).alias("n_stale"),
            count_if(update_time.isNull()).alias("n_untimed"),
            F.min(update_time).alias("oldest_update"),
        )
    )
