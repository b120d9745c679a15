"""Helpers that load input tables from a data directory and stage them as the jobs expect."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics.daily import daily_place_series
from epitally.operators.deliveries import with_delivery_metadata
from epitally.operators.history import full_history
from epitally.sources.lake import Lake, report_date_in
from epitally.sources.landing import land_deliveries
from epitally.sources.tables import read_table
from epitally.workspace import new_work_folder

# Default run date for queries: the day after the feed's last report.
RUN_DATE = date(2021, 7, 1)


def lake_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed rows of all reports."""
    return read_table(spark, data_dir, "lake_reports")


def load_lake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every timestamped report with its series key and case increase."""
    return full_history(lake_reports(spark, data_dir))


def load_lake_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily time series for each place."""
    return daily_place_series(lake_reports(spark, data_dir))


def load_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the tables of delivered files and their lines."""
    return read_table(spark, data_dir, "report_files"), read_table(
        spark, data_dir, "report_lines"
    )


def create_raw_zone(files: DataFrame, lines: DataFrame) -> str:
    """Land deliveries in a new raw zone and return its path."""
    raw_dir = new_work_folder(files.sparkSession, "raw")
    land_deliveries(files, lines, raw_dir)
    return raw_dir


def land_days(spark: SparkSession, data_dir: str, days: list[date]) -> str:
    """Land the deliveries for the given report dates in a new raw zone and return its path."""
    files, lines = load_deliveries(spark, data_dir)
    return create_raw_zone(
        with_delivery_metadata(files).filter(report_date_in(days)), lines
    )


def create_lake(spark: SparkSession, rows: DataFrame | None = None) -> Lake:
    """Create a lake in a new work folder, optionally seeded with ``rows``."""
    lake = Lake(spark, new_work_folder(spark, "lake"))
    if rows is not None:
        lake.overwrite(rows)
    return lake


def allocate_warehouse(spark: SparkSession) -> tuple[str, str]:
    """Return an output directory and a database name unique to this run."""
    output_dir = new_work_folder(spark, "serving")
    return output_dir, output_dir.rsplit("/", 1)[1].replace("-", "_")
