"""Determine each delivered file's report date, acceptance status and column positions.

These functions operate on one row per file (``file_id``, ``file_name``, ``header_line``,
``landed_at``), so a header is validated once per file rather than once per line.
"""

import string
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    nullifzero,
    row_number,
    size,
    transform,
    translate,
    trim,
    when,
)

from epitally.functions.dates import report_date
from epitally.functions.text import csv_fields, strip_byte_order_mark
from epitally.layouts import LAYOUTS, Layout, known_header_aliases
from epitally.schema import REPORT_COLUMNS

# If a report has several deliveries, the last one in this sort order is current.
DELIVERY_ORDER = ("landed_at", "file_id")
ESSENTIAL_COLUMNS = ("country_region", "last_update", "confirmed")


def with_delivery_metadata(
    files: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``report_date`` (null for non-report files) and the parsed ``header`` names."""
    day = report_date(col("file_name"))
    first_day = min(layout.first_day for layout in layouts)
    names = csv_fields(strip_byte_order_mark(col("header_line")))
    return files.withColumns(
        {"report_date": when(day >= first_day, day), "header": coalesce(names, array())}
    )


def is_current() -> Column:
    """Return whether a delivery is the latest for its report date."""
    latest_first = Window.partitionBy("report_date").orderBy(*map(desc, DELIVERY_ORDER))
    return row_number().over(latest_first) == 1


def get_current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest of the given deliveries for each report date."""
    reports = deliveries.filter(isnotnull("report_date"))
    return (
        reports.withColumn("is_current", is_current())
        .filter("is_current")
        .drop("is_current")
    )


def is_accepted() -> Column:
    """Return whether a validated delivery is a report whose header has all required columns."""
    return isnotnull("report_date") & (size("missing_columns") == 0)


def validate_headers_by_date(
    files: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Validate each header against the layout for its report date, by exact name in any order.

    Adds ``missing_columns`` and ``positions``, the field index of each canonical column.
    """
    expected_headers = _select_by_layout(
        layouts,
        lambda layout: lit([layout.headers.get(column) for column in REPORT_COLUMNS]),
    )
    return with_delivery_metadata(files, layouts).withColumns(
        {
            "positions": transform(expected_headers, lambda name: field_index(name)),
            "missing_columns": array_except(array_compact(expected_headers), "header"),
        }
    )


def validate_headers_by_alias(
    files: DataFrame,
    aliases: Mapping[str, Collection[str]] | None = None,
    required: Collection[str] = ESSENTIAL_COLUMNS,
) -> DataFrame:
    """Validate headers like ``validate_headers_by_date``, but match columns by any known alias.

    Each canonical column maps to the leftmost field matching one of its ``aliases``, ignoring ASCII
    case and surrounding spaces. Only ``required`` columns are reported as missing.
    """
    aliases = known_header_aliases() if aliases is None else aliases
    column_aliases = array(
        *(lit(sorted(aliases.get(name, ()))) for name in REPORT_COLUMNS)
    )
    header = transform("header", _normalize_name)

    def find_first_index(names: Column) -> Column:
        return array_min(
            transform(names, lambda name: field_index(_normalize_name(name), header))
        )

    missing_columns = [
        when(col("positions")[REPORT_COLUMNS.index(name)].isNull(), name)
        for name in required
    ]
    return (
        with_delivery_metadata(files)
        .withColumn("positions", transform(column_aliases, find_first_index))
        .withColumn("missing_columns", array_compact(array(*missing_columns)))
    )


def field_index(name: Column, header: Column | str = "header") -> Column:
    """Return the zero-based index of a name's first occurrence in the header, or null if absent."""
    return (nullifzero(array_position(header, name)) - 1).cast("int")


def _select_by_layout(
    layouts: Sequence[Layout], value_fn: Callable[[Layout], Column]
) -> Column:
    newest_first = sorted(layouts, key=lambda layout: layout.first_day, reverse=True)
    day = col("report_date")
    return coalesce(
        *(when(day >= layout.first_day, value_fn(layout)) for layout in newest_first)
    )


def _normalize_name(name: Column) -> Column:
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)
