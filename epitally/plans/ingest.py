"""Ingestion jobs that read the raw zone into the lake, the clean zone, or a single wide table."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, get, lit

from epitally.functions.dates import calendar_days, event_date
from epitally.functions.text import null_if_empty, strip_byte_order_mark
from epitally.layouts import FIRST_REPORT_DAY, LATEST_FULL_HEADER
from epitally.operators.conform import apply_schema, conform_fields
from epitally.operators.deliveries import (
    validate_headers_by_date,
    get_current_deliveries,
    with_delivery_metadata,
    is_accepted,
)
from epitally.operators.revisions import preserve_corrections
from epitally.schema import DATED_REPORT_COLUMNS
from epitally.sources.lake import Lake, collect_report_days
from epitally.sources.raw_zone import list_deliveries, scan_deliveries
from epitally.sources.year_folders import (
    scan_typed_csv,
    list_stored_years,
    write_clean_zone,
    write_typed_zone,
)

logger = logging.getLogger(__name__)

# A daily run loads the previous day's report; the archive lags by one more day.
DAILY_LAG = timedelta(days=1)
ARCHIVE_LAG = timedelta(days=2)


class IncompleteFeedError(RuntimeError):
    """Raised in strict mode, before any write, when a report is missing or rejected."""


@dataclass(frozen=True, order=True)
class RejectedFile:
    """A rejected delivery and the reason for its rejection."""

    report_date: date
    file_id: int
    file_name: str
    reason: str


@dataclass(frozen=True)
class LoadReport:
    """Load summary: loaded and missing days, rejected files, and rows written per year."""

    loaded_days: list[date]
    missing_days: list[date]
    rejected_files: list[RejectedFile]
    rows_per_year: dict[int, int] = field(default_factory=dict)


def report_rejected(
    deliveries: DataFrame, reason: Column | None = None
) -> list[RejectedFile]:
    """Log and return deliveries as rejected. The default reason lists missing header columns."""
    if reason is None:
        reason = concat(lit("header lacks "), array_join("missing_columns", ", "))
    rows = deliveries.select("report_date", "file_id", "file_name", reason).collect()
    rejected = sorted(RejectedFile(*row) for row in rows)
    for file in rejected:
        logger.warning(
            "Rejected %s (delivery %d): %s", file.file_name, file.file_id, file.reason
        )
    return rejected


def scan_days(
    spark: SparkSession,
    raw: str,
    days: Collection[date],
    *,
    strict: bool = False,
    open_ended: bool = False,
    landed_by: date | None = None,
) -> tuple[DataFrame, LoadReport]:
    """Return conformed, untyped rows from each day's current delivery, plus a load report.

    A delivery whose header does not match the layout for its date is rejected entirely, with no
    fallback to an earlier delivery. ``strict`` raises on a missing or rejected report. With
    ``open_ended``, days after the last delivered day are not yet due and do not count as missing.
    Deliveries that landed after the ``landed_by`` date are ignored.
    """
    deliveries = list_deliveries(spark, raw, days)
    if landed_by:
        deliveries = deliveries.filter(event_date("landed_at") <= landed_by)
    current_deliveries = get_current_deliveries(validate_headers_by_date(deliveries))
    delivered_days = set(collect_report_days(current_deliveries))
    rejected = report_rejected(current_deliveries.filter(~is_accepted()))
    last_due_day = max(delivered_days, default=date.min) if open_ended else date.max
    missing = sorted(
        day for day in days if day not in delivered_days and day <= last_due_day
    )
    if missing:
        logger.warning("No report was delivered for %s", _format_list(missing))
    rejected_days = {file.report_date for file in rejected}
    if strict and (missing or rejected_days):
        raise IncompleteFeedError(
            f"Missing: {_format_list(missing)}. Rejected: {_format_list(rejected_days)}"
        )
    conformed_df = conform_fields(
        scan_deliveries(current_deliveries.filter(is_accepted()))
    )
    return conformed_df, LoadReport(
        sorted(delivered_days - rejected_days), missing, rejected
    )


def to_lake_rows(conformed_df: DataFrame, slash_times: bool = False) -> DataFrame:
    """Cast conformed rows, using the landing time as ``loaded_at`` so reruns are deterministic."""
    typed_df = apply_schema(conformed_df, slash_times)
    return typed_df.select(*DATED_REPORT_COLUMNS, col("landed_at").alias("loaded_at"))


def load_days(
    spark: SparkSession,
    raw: str,
    lake: str,
    days: Collection[date],
    *,
    strict: bool = False,
    slash_times: bool = False,
    landed_by: date | None = None,
) -> LoadReport:
    """Overwrite the ``days`` that have an accepted report, in a single scan, shuffle and write."""
    df, report = scan_days(spark, raw, days, strict=strict, landed_by=landed_by)
    row_counts = Lake(spark, lake).replace_days(
        to_lake_rows(df, slash_times), report.loaded_days
    )
    return _with_row_counts(report, row_counts)


def backfill(
    spark: SparkSession,
    raw: str,
    lake: str,
    start: date,
    end: date,
    *,
    strict: bool = False,
    slash_times: bool = False,
) -> LoadReport:
    """Load the reports dated ``start`` through ``end``, across all source layouts."""
    days = calendar_days(start, end)
    return load_days(spark, raw, lake, days, strict=strict, slash_times=slash_times)


def extend_archive(spark: SparkSession, raw: str, lake: str, end: date) -> LoadReport:
    """Incrementally load reports through ``end``, finding unloaded days by directory listing only.

    Previously loaded days are left unchanged, including any merged corrections. Days that contain
    only corrections are loaded with those corrections preserved; their rows are excluded from the
    per-year counts. Expired days are not reloaded.
    """
    table = Lake(spark, lake)
    table.finish_rewrites()
    expected_days = set(
        calendar_days(max(FIRST_REPORT_DAY, table.retained_from()), end)
    )
    existing_days = expected_days & table.filed_days()
    report = load_days(spark, raw, lake, sorted(expected_days - existing_days))
    if not (pending_days := table.days_awaiting_report(existing_days)):
        return report
    late_df, late_report = scan_days(spark, raw, sorted(pending_days))
    merged_df = preserve_corrections(
        to_lake_rows(late_df), table.read(late_report.loaded_days)
    )
    table.rewrite_days(merged_df, late_report.loaded_days, reported=True)
    return replace(
        report,
        loaded_days=sorted(report.loaded_days + late_report.loaded_days),
        missing_days=sorted(report.missing_days + late_report.missing_days),
        rejected_files=sorted(report.rejected_files + late_report.rejected_files),
    )


def ingest_day(
    spark: SparkSession, raw: str, lake: str, run_date: date, *, strict: bool = False
) -> LoadReport:
    """Load the report for the day before ``run_date``, leaving all other days untouched."""
    return load_days(spark, raw, lake, [run_date - DAILY_LAG], strict=strict)


def missing_days(
    spark: SparkSession, lake: str, end: date, start: date = FIRST_REPORT_DAY
) -> list[date]:
    """Return the days from ``start`` through ``end`` that have no rows in the lake."""
    return sorted(
        set(calendar_days(start, end))
        - set(collect_report_days(Lake(spark, lake).read()))
    )


def backfill_missing_days(
    spark: SparkSession, raw: str, lake: str, end: date, start: date = FIRST_REPORT_DAY
) -> LoadReport:
    """Load only the days missing from the lake, and report any that are still missing."""
    missing = missing_days(spark, lake, end, start)
    report = load_days(spark, raw, lake, missing)
    added_days = collect_report_days(Lake(spark, lake).read(report.loaded_days))
    still_missing = sorted(set(missing) - set(added_days))
    if still_missing:
        logger.warning("The lake still lacks %s", _format_list(still_missing))
    return replace(report, loaded_days=added_days, missing_days=still_missing)


def normalize_reports(
    spark: SparkSession,
    raw: str,
    clean: str,
    years: Collection[int],
    *,
    strict: bool = False,
) -> LoadReport:
    """Conform all reports for ``years`` and overwrite those years in the clean zone."""
    days = [day for year in years for day in _get_report_days_in_year(year)]
    df, report = scan_days(spark, raw, days, strict=strict, open_ended=True)
    row_counts = write_clean_zone(
        df.withColumn("report_year", F.year("report_date")), clean, years
    )
    return _with_row_counts(report, row_counts)


def type_clean_zone(
    spark: SparkSession, clean: str, typed: str, years: Collection[int] | None = None
) -> None:
    """Apply the report schema to all or selected clean zone years and write the typed zone."""
    typed_df = scan_typed_csv(spark, clean, years)
    write_typed_zone(
        typed_df, typed, list_stored_years(spark, clean) if years is None else years
    )


def scan_year_folder(
    spark: SparkSession,
    raw: str,
    year: int,
    header: Sequence[str] = LATEST_FULL_HEADER,
    *,
    strict: bool = False,
) -> tuple[DataFrame, list[RejectedFile]]:
    """Read a year's deliveries into one DataFrame with all source columns as untrimmed strings.

    Columns are mapped by position, so files whose header does not exactly match ``header`` are
    rejected. ``strict`` raises on any rejection.
    """
    deliveries = with_delivery_metadata(
        list_deliveries(spark, raw, _get_report_days_in_year(year))
    )
    header_matches = strip_byte_order_mark(col("header_line")).eqNullSafe(
        ",".join(header)
    )
    rejected = report_rejected(
        deliveries.filter(~header_matches), lit("header differs")
    )
    if strict and rejected:
        raise IncompleteFeedError(
            f"Headers differ in {_format_list({f.file_name for f in rejected})}"
        )
    df = scan_deliveries(deliveries.filter(header_matches)).select(
        "report_date",
        *(
            null_if_empty(get("fields", i)).alias(name.lower())
            for i, name in enumerate(header)
        ),
    )
    return df, rejected


def _get_report_days_in_year(year: int) -> list[date]:
    return calendar_days(max(date(year, 1, 1), FIRST_REPORT_DAY), date(year, 12, 31))


def _with_row_counts(report: LoadReport, rows_per_year: dict[int, int]) -> LoadReport:
    for year, n_rows in rows_per_year.items():
        logger.info("Wrote %d rows for %d", n_rows, year)
    return replace(report, rows_per_year=rows_per_year)


def _format_list(items: Collection[object]) -> str:
    return ", ".join(sorted(map(str, items))) or "none"
