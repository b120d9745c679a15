"""Rebuild the dashboard's datasets from the whole lake and publish them as tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.history import full_history
from epitally.operators.serving import (
    LOOKBACK_DAYS,
    recent_daily_cases,
    sum_by_location,
)
from epitally.session import session_defaults
from epitally.sources.catalog import (
    create_database,
    overwrite_dataset,
    publish_partitioned_table,
    register_external_table,
)
from epitally.sources.lake import Lake

# Table names that the dashboard depends on.
HISTORY_TABLE = "fulldataset"
DAILY_CASES_TABLE = "cases_last_3m"
CASE_TOTALS_TABLE = "monthly_cases_grouped"
PARTITIONED_HISTORY_TABLE = "fulldataset_partitioned"

DEFAULT_DATABASE = "epitally"

# Each task sorts its input split, so keep splits small enough to fit in memory.
_INPUT_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}


def refresh_serving(
    spark: SparkSession,
    lake: str,
    out: str,
    as_of: date,
    *,
    database: str = DEFAULT_DATABASE,
    days: int = LOOKBACK_DAYS,
    files: int | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the dashboard's three datasets under ``out``, and publish them as tables.

    Increments are computed once. Each downstream dataset reads the previous one's written output,
    which keeps them consistent without caching. ``files`` sets the number of output files per
    dataset, for consumers that need a single file. Returns the four tables keyed by name.
    """
    reports = Lake.existing(spark, lake).read()
    return publish_dashboard(
        reports, out, as_of, database=database, days=days, files=files
    )


def publish_dashboard(
    reports: DataFrame,
    out: str,
    as_of: date,
    *,
    database: str = DEFAULT_DATABASE,
    days: int = LOOKBACK_DAYS,
    files: int | None = None,
) -> dict[str, DataFrame]:
    """Publish the same tables as ``refresh_serving`` from a given DataFrame of lake rows."""
    spark = reports.sparkSession
    with session_defaults(spark, _INPUT_SPLIT_SETTINGS):
        history = overwrite_dataset(
            full_history(reports, presort=True), f"{out}/{HISTORY_TABLE}", files
        )
    daily_cases = recent_daily_cases(history, as_of, days)
    daily_cases = overwrite_dataset(daily_cases, f"{out}/{DAILY_CASES_TABLE}", files)
    case_totals = sum_by_location(daily_cases, "cases", "monthly_cases")
    overwrite_dataset(case_totals, f"{out}/{CASE_TOTALS_TABLE}", files)

    tables = publish_history(spark, out, database)
    for name in (DAILY_CASES_TABLE, CASE_TOTALS_TABLE):
        tables[name] = register_external_table(
            spark, f"{database}.{name}", f"{out}/{name}"
        )
    return tables


def publish_history(
    spark: SparkSession, out: str, database: str = DEFAULT_DATABASE
) -> dict[str, DataFrame]:
    """Register the history dataset under ``out`` and create or replace its day-partitioned copy."""
    create_database(spark, database, out)
    history = register_external_table(
        spark, f"{database}.{HISTORY_TABLE}", f"{out}/{HISTORY_TABLE}"
    )
    partitioned_history = publish_partitioned_table(
        history,
        f"{database}.{PARTITIONED_HISTORY_TABLE}",
        f"{out}/{PARTITIONED_HISTORY_TABLE}",
    )
    return {HISTORY_TABLE: history, PARTITIONED_HISTORY_TABLE: partitioned_history}
