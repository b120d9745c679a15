"""Build the dashboard's datasets and chart data from the history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from epitally.functions.dates import calendar_days, event_date, lookback_start
from epitally.functions.locations import parse_coordinate_key
from epitally.operators.history import (
    SERIES_KEY,
    SERIES_ORDER,
    null_safe_count,
    cumulative_to_increment,
    increment_from_previous,
    project_observations,
)
from epitally.operators.ordered import LastNonNull, with_window_measures
from epitally.schema import LOCATION_KEY, POINT_COLUMNS

# Lookback window for "recent" dashboard data, even though the dataset names refer to months.
LOOKBACK_DAYS = 180
HISTOGRAM_MONTHS = 3


def filter_trailing_days(
    df: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    time_column: str = "last_update",
) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``days``. There is no upper bound."""
    return df.filter(event_date(time_column) >= lookback_start(as_of, days))


def filter_positive_increments(df: DataFrame, column: str = "diff") -> DataFrame:
    """Keep positive increments, dropping unchanged counts, downward corrections and nulls."""
    return df.filter(col(column) > 0)


def sum_by_location(
    df: DataFrame, measure: str, output_column: str, keys: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Group by ``keys`` and sum ``measure`` into ``output_column``."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(output_column))


def recent_daily_cases(
    history: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each recent positive increment with its date and incidence rate, unaggregated."""
    return filter_positive_increments(
        filter_trailing_days(history, as_of, days)
    ).select(
        *LOCATION_KEY,
        event_date("last_update").alias("date"),
        col("diff").alias("cases"),
        "incident_rate",
    )


def recent_case_totals(
    history: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Sum recent positive increments by location. Downward corrections are not subtracted."""
    return sum_by_location(
        recent_daily_cases(history, as_of, days), "cases", "monthly_cases"
    )


def daily_case_histogram(
    daily_cases: DataFrame,
    as_of: date,
    location: str | None = None,
    months: int = HISTOGRAM_MONTHS,
) -> DataFrame:
    """Sum new cases by label and day over trailing calendar months, optionally for one label."""
    recent_cases = daily_cases.filter(col("date") >= add_months(lit(as_of), -months))
    return sum_by_location(
        _filter_by_location(recent_cases, location),
        "cases",
        "cases",
        ("province_state", "date"),
    )


def with_lat_long(df: DataFrame) -> DataFrame:
    """Parse the series key into ``lat`` and ``long_``, dropping rows without a coordinate pair."""
    return df.filter(col("coordinates").contains(",")).withColumns(
        parse_coordinate_key()
    )


def case_heatmap(totals: DataFrame) -> DataFrame:
    """Sum recent cases by map point, across all of its location labels."""
    return sum_by_location(
        with_lat_long(totals), "monthly_cases", "cases", POINT_COLUMNS
    )


def current_incidence(reports: DataFrame, location: str | None = None) -> DataFrame:
    """Return each location's latest history row, optionally for one label. Rates are not summed."""
    history = _filter_by_location(
        cumulative_to_increment(project_observations(reports)), location
    )
    # Among duplicates only the first row carries the increment, so a zero increment sorts last.
    is_repeat = col("diff").eqNullSafe(0).alias("is_repeat")
    output_columns = (
        "country_region",
        "last_update",
        "confirmed",
        "incident_rate",
        "diff",
    )
    return (
        history.groupBy(*LOCATION_KEY)
        .agg(F.max(struct(*SERIES_ORDER, is_repeat, "diff")).alias("last"))
        .select(*LOCATION_KEY, *(f"last.{column}" for column in output_columns))
    )


def compute_totals_by_run(
    reports: DataFrame, first_run: date, last_run: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Backfill the recent totals for each missed daily refresh, alongside the previous day's.

    Each run includes only rows whose ``loaded_at`` falls on or before its run date.
    """
    if first_run > last_run:
        raise ValueError(f"The first run {first_run} is after the last run {last_run}")
    observations = project_observations(reports, keep=["loaded_at"])
    totals = compute_point_in_time_totals(
        observations, calendar_days(first_run, last_run), days
    )
    previous_day_window = (
        Window.partitionBy(*LOCATION_KEY)
        .orderBy(unix_date("run_date"))
        .rangeBetween(-1, -1)
    )
    return totals.withColumn(
        "previous_cases", F.max("monthly_cases").over(previous_day_window)
    )


def compute_point_in_time_totals(
    observations: DataFrame, run_dates: Sequence[date], days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute recent totals as of each ``run_date`` from the observations loaded by end of day.

    Rows with a null ``loaded_at`` are visible to every run. A single sort serves all run dates: for
    each date, every row looks up the last preceding row that was visible on that date.
    """
    run_date_by_column = {
        f"before_run_{i}": run_date for i, run_date in enumerate(run_dates)
    }
    first_run = min(run_dates)
    last_run = max(run_dates)
    visible_from = greatest(event_date("loaded_at"), lit(first_run))
    # Rows tied on the columns up to ``confirmed`` give the same location total in any order.
    sort_columns = SERIES_ORDER[: SERIES_ORDER.index("confirmed") + 1]
    df = observations.select(
        *SERIES_KEY, *sort_columns, visible_from.alias("visible_from")
    )
    df = with_window_measures(
        df.filter(col("visible_from") <= last_run),
        SERIES_KEY,
        [*sort_columns, "visible_from"],
        **{
            name: LastNonNull(when(col("visible_from") <= run_date, null_safe_count()))
            for name, run_date in run_date_by_column.items()
        },
    )
    run_structs = [
        struct(lit(run_date).alias("run_date"), col(name).alias("before"))
        for name, run_date in run_date_by_column.items()
    ]
    increments = (
        filter_trailing_days(df, first_run, days)
        .select("*", inline(array(*run_structs)))
        .filter(col("visible_from") <= col("run_date"))
        .filter(event_date("last_update") >= lookback_start(col("run_date"), days))
        .withColumn("diff", increment_from_previous("before"))
    )
    return sum_by_location(
        filter_positive_increments(increments),
        "diff",
        "monthly_cases",
        ("run_date", *LOCATION_KEY),
    )


def _filter_by_location(df: DataFrame, location: str | None) -> DataFrame:
    return df if location is None else df.filter(col("province_state") == location)
