"""Convert cumulative counts to increments, building the history used by every dashboard dataset.

The order of the steps matters. Rows without a timestamp are dropped first, then the *whole* history
is differenced, and only then may a caller filter by date. Otherwise the oldest remaining row would
show its entire cumulative count as a spike.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when, zeroifnull

from epitally.functions.dates import event_date
from epitally.functions.locations import coordinate_key, location_label
from epitally.functions.numbers import increment
from epitally.operators.ordered import Previous, RunningSum, with_window_measures
from epitally.schema import PLACE_KEY

# Rows with equal coordinates form one series, regardless of labels. All rows without coordinates
# share the empty key, which makes it by far the largest series.
SERIES_KEY = ("coordinates",)
# Sort each series by timestamp. The other columns break ties, so results never depend on input order.
SERIES_ORDER = (
    "last_update",
    "report_date",
    "province_state",
    "country_region",
    "confirmed",
    "deaths",
    "incident_rate",
    "case_fatality_ratio",
)
OBSERVATION_COLUMNS = (*SERIES_KEY, *SERIES_ORDER)
HISTORY_COLUMNS = (
    "province_state",
    "country_region",
    "last_update",
    "confirmed",
    "deaths",
    "coordinates",
    "incident_rate",
    "case_fatality_ratio",
    "diff",
)


def drop_missing_time(df: DataFrame, time_column: str = "last_update") -> DataFrame:
    """Drop rows with a null timestamp, which cannot be ordered within a series."""
    return df.filter(col(time_column).isNotNull())


def project_observations(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return timestamped lake rows with their series key, filled label and the ``keep`` columns."""
    return (
        drop_missing_time(reports)
        .withColumns(
            {"coordinates": coordinate_key(), "province_state": location_label()}
        )
        .select(*OBSERVATION_COLUMNS, *keep)
    )


def cumulative_to_increment(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    order_by: Sequence[str] = SERIES_ORDER,
    measure: str = "confirmed",
    default: int | None = 0,
    presort: bool = False,
) -> DataFrame:
    """Add ``diff``, the measure's change from the series' previous row, regardless of time gaps.

    The first row of a series subtracts ``default``; None makes its increment null. A null count
    makes its own increment and the next one null. ``presort`` is passed to ``with_window_measures``.
    """
    total_order = list(dict.fromkeys([*order_by, measure]))
    return (
        with_window_measures(
            df, keys, total_order, presort, _previous=Previous(measure, default)
        )
        .withColumn("diff", increment(measure, "_previous"))
        .drop("_previous")
    )


def null_safe_count() -> Column:
    """Return a non-null ``confirmed``, so that windows can use null to mark rows to skip.

    A null count becomes a sentinel so large that any increment against it overflows to null.
    """
    return coalesce(col("confirmed").cast("long"), lit(2**40))


def increment_from_previous(previous_count: Column | str) -> Column:
    """Compute the history's ``diff`` against the previous row's ``null_safe_count``.

    ``previous_count`` is null if there is no previous row.
    """
    diff = col("confirmed") - zeroifnull(previous_count)
    return when(diff.between(-(2**31), 2**31 - 1), diff).cast("int")


def full_history(reports: DataFrame, presort: bool = False) -> DataFrame:
    """Return timestamped reports with series key and increment, keeping duplicates and corrections."""
    observations = project_observations(reports)
    return cumulative_to_increment(observations, presort=presort).select(
        *HISTORY_COLUMNS
    )


def place_increments(reports: DataFrame) -> DataFrame:
    """Compute each timestamped report's new cases and deaths since the place's previous report.

    Unlike the history, this keeps places without coordinates separate, and a place's first report
    has a null increment instead of a spike.
    """
    order_by = ("last_update", "report_date", "confirmed", "deaths")
    return with_window_measures(
        drop_missing_time(reports).select(*PLACE_KEY, *order_by),
        PLACE_KEY,
        order_by,
        rows_before=RunningSum(lit(1)),
        previous_update=Previous("last_update"),
        previous_confirmed=Previous("confirmed"),
        previous_deaths=Previous("deaths"),
    ).select(
        *PLACE_KEY,
        (col("rows_before") + 1).alias("seq"),
        "report_date",
        "last_update",
        "confirmed",
        "deaths",
        (col("confirmed").cast("long") - col("previous_confirmed")).alias("new_cases"),
        (col("deaths").cast("long") - col("previous_deaths")).alias("new_deaths"),
        datediff(event_date("last_update"), event_date("previous_update")).alias(
            "gap_days"
        ),
    )
