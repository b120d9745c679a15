"""Reconstruct the lake's point-in-time state for each past day from load and issue timestamps.

The result is a *development triangle*: new cases per country and date, as known one, two,
three ... days later. A place's new cases are the increase over its previous known report,
regardless of that report's age.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    percentile,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from epitally.analytics.daily import WEEK
from epitally.functions.dates import event_date
from epitally.functions.numbers import positive_part
from epitally.schema import PLACE_KEY

COUNTRY_DAY_KEY = ("country_region", "report_date")
# Default values for a cell whose date has no received or pending reports.
CELL_DEFAULTS = {"n_places": 0, "reported": 0, "awaited": 0.0, "scale": 1.0}

# Sentinel age for cells that hold the values known on the as-of date.
_LATEST = 0
_VERSION_COLUMNS = ("known_from", "known_until", "confirmed")

# Approximate number of lake rows and revisions per task when building the version history.
ROWS_PER_TASK_SETTING = "spark.epitally.versionRowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000
# Spark reshuffles for a window over floating-point keys, so partition by the place key's hash.
_HASHED_PLACE_KEY = ("place_hash", *PLACE_KEY)


def age_on(day: date) -> Column:
    """Return the number of days from the report date to ``day``."""
    return datediff(lit(day), "report_date")


def build_development_triangle(
    reports: DataFrame, revisions: DataFrame, as_of: date, max_age: int
) -> DataFrame:
    """Return new cases per country and date, as ``reported`` by each ``age_days`` and ``latest``.

    ``awaited`` is the baseline case count of places that reported a week earlier but not yet for
    this date. ``scale`` is the day's case volume, used to normalize errors. Except for ``latest``,
    a cell uses only data available at its age.
    """
    versions = _with_history_columns(
        build_count_versions(reports, revisions, as_of), as_of
    )
    cells = _with_pending_cases(_sum_by_age(versions, as_of, max_age))
    return cells.filter(col("age_days").between(1, age_on(as_of)))


def build_count_versions(
    reports: DataFrame, revisions: DataFrame, as_of: date
) -> DataFrame:
    """Return cumulative count versions per place and date, with ``known_from`` and ``known_until``.

    The largest loaded count is valid until a revision replaces or withdraws it. Both inputs are
    counted eagerly so that places can be distributed over partitions of bounded size.
    """
    valid_count = when(col("confirmed") >= 0, col("confirmed"))
    loaded = reports.filter(valid_count.isNotNull()).select(
        *PLACE_KEY,
        "report_date",
        event_date("loaded_at").alias("known_from"),
        "confirmed",
    )
    revised = revisions.select(
        *PLACE_KEY,
        "report_date",
        event_date("issued_at").alias("known_from"),
        "issued_at",
        "revision_id",
        when(~col("withdrawn"), valid_count).alias("confirmed"),
    )
    version_window = Window.partitionBy(*_HASHED_PLACE_KEY).orderBy(
        "report_date", "known_from"
    )
    is_superseded = lead("report_date").over(version_window) == col("report_date")
    return (
        loaded.unionByName(revised, allowMissingColumns=True)
        .filter(col("known_from") <= as_of)
        .groupBy(*PLACE_KEY, "report_date", "known_from")
        .agg(
            F.max(struct("report_date", "issued_at", "revision_id", "confirmed")).alias(
                "claim"
            )
        )
        .withColumn("place_hash", xxhash64(*PLACE_KEY))
        .repartition(_estimate_num_partitions(reports, revisions), "place_hash")
        .withColumns(
            {
                "known_until": when(
                    is_superseded, lead("known_from").over(version_window)
                ),
                "confirmed": F.max("claim").over(version_window)["confirmed"],
            }
        )
        .filter(isnotnull("confirmed"))
        .drop("claim")
    )


def _estimate_num_partitions(reports: DataFrame, revisions: DataFrame) -> int:
    """Return a partition count that bounds rows per task, with at least one partition per core.

    Adaptive execution would size partitions by compressed bytes, a poor estimate here: a task
    buffers its rows once for each sort order that the windows require.
    """
    spark = reports.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    n_rows = reports.select().union(revisions.select()).count()
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def _is_valid_on(version: Column, day: Column) -> Column:
    known_until = version["known_until"]
    return (version["known_from"] <= day) & (known_until.isNull() | (day < known_until))


def _last_element(versions: Column | str) -> Column:
    return try_element_at(versions, lit(-1))


def _new_cases_on(day: Column) -> Column:
    """Return the increase over the last ``earlier`` version that was valid on ``day``.

    The result is null if the row's own version was not valid on that day.
    """
    last_version = _last_element("earlier")
    last_valid = _last_element(
        F.filter("earlier", lambda version: _is_valid_on(version, day))
    )
    previous = when(_is_valid_on(last_version, day), last_version).otherwise(last_valid)
    increase = positive_part(col("confirmed") - previous["confirmed"])
    return when(_is_valid_on(struct(*_VERSION_COLUMNS), day), increase)


def _with_history_columns(versions: DataFrame, as_of: date) -> DataFrame:
    """Add a place's ``earlier`` versions, baseline cases (``usual``) and last week's (``expected``).

    A version is stable (``is_firm``) if it was valid on every day on which a later date is
    evaluated. The search for a previous report never goes past it, so ``earlier`` starts at the
    last stable version.
    """
    # Windows share a sort only if they are ordered by the same column, not by equal expressions.
    day = col("day")
    by_day = Window.partitionBy(*_HASHED_PLACE_KEY).orderBy(day)
    later_days = by_day.orderBy(-day).rangeBetween(Window.unboundedPreceding, -1)
    first_lookup_date = greatest(
        F.min("known_from").over(later_days), date_add("report_date", 2)
    )
    is_stable = isnull("known_until") & (col("known_from") <= first_lookup_date)
    since_stable = Window.partitionBy(*_HASHED_PLACE_KEY, "n_firm").orderBy(day)
    recent = sort_array(
        collect_list(struct("report_date", *_VERSION_COLUMNS)).over(since_stable)
    )
    earlier = last("recent").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    # Freeze the baseline on the first day it is needed for the report date one week later.
    cutoff_date = least(date_add("report_date", WEEK + 1), lit(as_of))
    baseline = percentile("cases", 0.5).over(by_day.rangeBetween(-WEEK, 0))
    return (
        versions.withColumn("day", unix_date("report_date"))
        .withColumn("is_firm", is_stable)
        .withColumn("n_firm", count_if("is_firm").over(by_day))
        .withColumn("recent", recent)
        .withColumn("earlier", earlier)
        .withColumn("cases", _new_cases_on(cutoff_date))
        .withColumn("usual", when(isnotnull("cases"), baseline))
        .withColumn("expected", F.max("usual").over(by_day.rangeBetween(-WEEK, -WEEK)))
    )


def _sum_by_age(versions: DataFrame, as_of: date, max_age: int) -> DataFrame:
    """Sum the increases per country, date and age.

    Most increases are final from the first day. These are aggregated once under a null age, and
    only their sum is exploded across all ages.
    """
    last_version = _last_element("earlier")
    is_on_time = greatest("known_from", last_version["known_from"]) <= date_add(
        "report_date", 1
    )
    never_changed = (
        is_on_time & isnull("known_until") & last_version["known_until"].isNull()
    )
    all_ages = sequence(lit(_LATEST), lit(max_age))
    ages = when(never_changed, array(lit(None))).otherwise(all_ages)
    output_ages = when(isnull("age_days"), all_ages).otherwise(array("age_days"))

    def build_cell(age: Column) -> Column:
        day = when(age > _LATEST, date_add("report_date", age)).otherwise(lit(as_of))
        return struct(age.alias("age_days"), _new_cases_on(day).alias("reported"))

    return (
        versions.select(
            *COUNTRY_DAY_KEY, "usual", "expected", inline(transform(ages, build_cell))
        )
        .groupBy(*COUNTRY_DAY_KEY, "age_days")
        .agg(
            count("reported").alias("n_places"),
            F.sum("reported").alias("reported"),
            F.sum("usual").alias("usual"),
            F.sum(when(isnotnull("reported"), col("expected"))).alias("came"),
        )
        .withColumn("age_days", explode(output_ages))
    )


def _with_pending_cases(sums: DataFrame) -> DataFrame:
    """Estimate pending cases from the previous week's baseline, even for cells with no reports."""
    is_current_week = col("weeks_on") == 0

    def sum_current(column: str) -> Column:
        return zeroifnull(F.sum(when(is_current_week, col(column))))

    expected_cases = zeroifnull(F.sum(when(~is_current_week, col("usual"))))
    latest = F.max(when(col("age_days") == _LATEST, col("reported")))
    return (
        sums.withColumn("weeks_on", explode(lit([0, 1])))
        .withColumn("report_date", date_add("report_date", WEEK * col("weeks_on")))
        .groupBy(*COUNTRY_DAY_KEY, "age_days")
        .agg(
            sum_current("n_places").alias("n_places"),
            sum_current("reported").alias("reported"),
            positive_part(expected_cases - sum_current("came")).alias("awaited"),
            (greatest(expected_cases, sum_current("reported")) + 1).alias("scale"),
        )
        .withColumn("latest", latest.over(Window.partitionBy(*COUNTRY_DAY_KEY)))
    )
