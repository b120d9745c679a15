"""Date expressions and conversions between report dates and file names."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit, regexp_replace, to_date, trunc, weekday

_REPORT_NAME_PATTERN = r"^(\d\d)-(\d\d)-(\d{4})\.csv(\.gz)?\z"
_SUNDAY = 6


def report_date(file_name: Column) -> Column:
    """Parse the date from ``MM-DD-YYYY.csv[.gz]``; return null for other names or invalid dates."""
    iso_date = regexp_replace(file_name, _REPORT_NAME_PATTERN, "$3-$1-$2")
    return F.when(file_name.rlike(_REPORT_NAME_PATTERN), iso_date.try_cast("date"))


def report_names(day: date) -> tuple[str, str]:
    """Return the plain and gzipped file names of a day's report."""
    return f"{day:%m-%d-%Y}.csv", f"{day:%m-%d-%Y}.csv.gz"


def calendar_days(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def moment(when: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(when.isoformat()).cast("timestamp_ntz")


def event_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def lookback_start(as_of: date | Column, days: int) -> Column:
    """Return the start of the lookback window, ``days`` days before ``as_of``."""
    return date_sub(lit(as_of), days)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(event_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(event_date(timestamp), "month")


def is_sunday(day: Column | str) -> Column:
    """Return whether the date is a Sunday, the last day of an ISO week."""
    return weekday(day) == _SUNDAY
