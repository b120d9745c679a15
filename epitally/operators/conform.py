"""Map parsed CSV fields to the nine canonical columns, first as strings and then as typed values."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, when
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from epitally.functions.parsing import (
    parse_double,
    parse_int,
    parse_iso_time,
    parse_slash_time,
)
from epitally.functions.text import csv_fields, is_blank, trimmed
from epitally.layouts import LAYOUTS, Layout
from epitally.operators.deliveries import (
    validate_headers_by_date,
    get_current_deliveries,
    is_accepted,
)
from epitally.operators.lookups import join_lookup
from epitally.schema import REPORT_COLUMNS, REPORT_SCHEMA

_PARSERS: dict[type, Callable[[Column], Column]] = {
    TimestampNTZType: parse_iso_time,
    IntegerType: parse_int,
    DoubleType: parse_double,
}


def parse_delivery_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Parse the given deliveries' non-blank lines into ``fields`` and join their file metadata."""
    text = col("line_text")
    records = lines.filter(~is_blank(text)).withColumn("fields", csv_fields(text))
    return join_lookup(records, deliveries, ["file_id"])


def conform_fields(lines: DataFrame) -> DataFrame:
    """Add the canonical string columns, extracted from ``fields`` using each file's ``positions``.

    Because the positions are data, one projection handles every layout and column order.
    """
    return lines.withColumns(
        {
            column: trimmed(get("fields", get("positions", index)))
            for index, column in enumerate(REPORT_COLUMNS)
        }
    )


def conform_current(
    files: DataFrame, lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the conformed lines of each report whose current delivery matches its date's layout."""
    accepted = get_current_deliveries(validate_headers_by_date(files, layouts)).filter(
        is_accepted()
    )
    return conform_fields(parse_delivery_lines(lines, accepted))


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), reports)


def trim_values(df: DataFrame) -> DataFrame:
    """Trim the canonical string columns of rows that did not go through ``conform_fields``."""
    return df.withColumns({column: trimmed(col(column)) for column in REPORT_COLUMNS})


def build_typed_columns() -> dict[str, Column]:
    """Return expressions that parse each non-string canonical column from its trimmed text."""
    return {
        field.name: _PARSERS[type(field.dataType)](col(field.name))
        for field in REPORT_SCHEMA
        if type(field.dataType) in _PARSERS
    }


def apply_schema(df: DataFrame, slash_times: bool = False) -> DataFrame:
    """Parse trimmed strings into the schema's types. Invalid values become null; rows are kept.

    ``slash_times`` also accepts the month/day/year timestamps of the early reports, whose rows
    would otherwise be dropped from the history.
    """
    typed_columns = build_typed_columns()
    if slash_times:
        slash_time = parse_slash_time(col("last_update"))
        typed_columns["last_update"] = coalesce(
            typed_columns["last_update"], slash_time
        )
    return df.withColumns(typed_columns)


def recover_legacy_timestamps(df: DataFrame) -> DataFrame:
    """Apply the schema, accepting month/day/year timestamps; ``time_form`` records each format."""
    text = col("last_update")
    time_format = (
        when(text.isNull(), "missing")
        .when(parse_iso_time(text).isNotNull(), "iso")
        .when(parse_slash_time(text).isNotNull(), "slash")
        .otherwise("bad")
    )
    return apply_schema(
        trim_values(df).withColumn("time_form", time_format), slash_times=True
    )
