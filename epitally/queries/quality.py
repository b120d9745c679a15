"""Data quality checks on the deliveries, the lake and the history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.layouts import FIRST_REPORT_DAY
from epitally.operators.conform import conform_current
from epitally.plans import quarantine
from epitally.plans.ingest import DAILY_LAG
from epitally.quality import history, lake, raw
from epitally.queries.inputs import (
    RUN_DATE,
    load_deliveries,
    load_lake_history,
    lake_reports,
)
from epitally.workspace import new_work_folder


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and line statistics of each delivered file."""
    return raw.validate_deliveries(*load_deliveries(spark, data_dir))


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conformed rows per year, and how many have non-null values after casting."""
    return raw.row_count_audit(conform_current(*load_deliveries(spark, data_dir)))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid lines separately, and return the validation errors."""
    files, lines = load_deliveries(spark, data_dir)
    _, faults = quarantine.quarantine_bad_lines(
        files, lines, new_work_folder(spark, "examined")
    )
    return faults


def source_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source column seen in the reports, its completeness and whether it is loaded."""
    return raw.source_column_coverage(*load_deliveries(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes introduced by each redelivery of a report."""
    return raw.redelivery_changes(*load_deliveries(spark, data_dir))


def reconcile_raw_and_lake(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile the raw zone against the lake for every day of the feed."""
    files, lines = load_deliveries(spark, data_dir)
    reports = lake_reports(spark, data_dir)
    return raw.reconcile_raw_and_lake(
        files, lines, reports, FIRST_REPORT_DAY, run_date - DAILY_LAG
    )


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each report column by month: nulls, distinct values and value range."""
    return lake.profile_columns(lake_reports(spark, data_dir))


def implausible_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake rows that fail plausibility checks, with the rule that each violates."""
    return lake.implausible_reports(lake_reports(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a place is missing from the reports."""
    return lake.reporting_gaps(lake_reports(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places that are new, updated, stale or lack a timestamp, by country and report date."""
    return lake.feed_freshness(lake_reports(spark, data_dir))


def shared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series key collisions, where different locations share the same key."""
    return history.shared_key_audit(lake_reports(spark, data_dir))


def correction_overstatement(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Measure how much the recent totals overstate growth by excluding downward corrections."""
    return history.correction_overstatement(load_lake_history(spark, data_dir), as_of)


def opening_balance_audit(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Measure how many recent cases come from the initial cumulative count of a new series."""
    return history.opening_balance_audit(lake_reports(spark, data_dir), as_of)
