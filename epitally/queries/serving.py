"""Serving layer queries for the case history, dashboard datasets and chart data."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from epitally.functions.dates import event_date
from epitally.operators import history, serving
from epitally.operators.conform import union_reports
from epitally.plans.editions import EditionRejectedError, publish_edition
from epitally.plans.serving import (
    CASE_TOTALS_TABLE,
    DAILY_CASES_TABLE,
    HISTORY_TABLE,
    PARTITIONED_HISTORY_TABLE,
    publish_history,
    refresh_serving,
)
from epitally.queries.inputs import (
    RUN_DATE,
    load_lake_history,
    lake_reports,
    allocate_warehouse,
)
from epitally.sources.catalog import overwrite_dataset, query_view
from epitally.sources.tables import table_path
from epitally.workspace import materialize, new_work_folder

WEEKLY_COUNTRY_CASES_SQL = """
    SELECT country_region,
           trunc(to_date(last_update), 'week') AS week_start,
           count(*) AS n_reports,
           count(DISTINCT coordinates) AS n_series,
           sum(greatest(diff, 0)) AS cases
    FROM case_history
    WHERE to_date(last_update) >= date_sub(:as_of, :days)
    GROUP BY ALL
"""

_CASES_COLUMN_BY_TABLE = {
    HISTORY_TABLE: "diff",
    DAILY_CASES_TABLE: "cases",
    CASE_TOTALS_TABLE: "monthly_cases",
    PARTITIONED_HISTORY_TABLE: "diff",
}


def full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dataset of all timestamped reports with their case increases."""
    return _materialize_dataset(load_lake_history(spark, data_dir), HISTORY_TABLE)


def recent_daily_cases(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write and return the dataset of case increases in the last 180 days."""
    return _materialize_dataset(
        serving.recent_daily_cases(load_lake_history(spark, data_dir), as_of),
        DAILY_CASES_TABLE,
    )


def recent_case_totals(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write and return the dataset of each location's new cases in the last 180 days."""
    return _materialize_dataset(
        serving.recent_case_totals(load_lake_history(spark, data_dir), as_of),
        CASE_TOTALS_TABLE,
    )


def serving_refresh(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Publish the four serving tables, and return row and case counts per table and series."""
    output_dir, database = allocate_warehouse(spark)
    lake_path = table_path(data_dir, "lake_reports")
    tables = refresh_serving(spark, lake_path, output_dir, as_of, database=database)
    rows = union_reports(
        table.select(
            lit(name).alias("table_name"),
            "coordinates",
            col(_CASES_COLUMN_BY_TABLE[name]).alias("cases"),
        )
        for name, table in tables.items()
    )
    return rows.groupBy("table_name", "coordinates").agg(
        count("*").alias("n_rows"), F.sum("cases").alias("cases")
    )


def republish_without_outage(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Simulate a failed refresh; summarize the live tables during it, after it and after retry."""
    (output_dir, database), reports, snapshots = (
        allocate_warehouse(spark),
        lake_reports(spark, data_dir),
        [],
    )

    def snapshot_published_tables(stage: str) -> None:
        summaries = union_reports(
            spark.table(f"{database}.{name}").select(
                lit(stage).alias("stage"),
                lit(name).alias("table_name"),
                count("*").alias("n_rows"),
                count_distinct("coordinates").alias("n_series"),
                F.sum(cases_column).alias("cases"),
            )
            for name, cases_column in _CASES_COLUMN_BY_TABLE.items()
        )
        snapshots.append(materialize(summaries))

    def reject_edition(tables: dict[str, DataFrame]) -> None:
        snapshot_published_tables("during")
        raise EditionRejectedError(
            f"{', '.join(tables)} were held back for the rehearsal"
        )

    previous_day = as_of - timedelta(days=1)
    previous_reports = reports.filter(event_date("loaded_at") <= previous_day)
    publish_edition(previous_reports, output_dir, previous_day, database=database)
    with suppress(EditionRejectedError):
        publish_edition(
            reports, output_dir, as_of, database=database, audit=reject_edition
        )
    snapshot_published_tables("failed")
    publish_edition(reports, output_dir, as_of, database=database)
    snapshot_published_tables("retried")
    return union_reports(snapshots)


def publish_partitioned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history partitioned by day, and return summary statistics per partition."""
    output_dir, database = allocate_warehouse(spark)
    overwrite_dataset(
        load_lake_history(spark, data_dir), f"{output_dir}/{HISTORY_TABLE}"
    )
    partitioned_history = publish_history(spark, output_dir, database)[
        PARTITIONED_HISTORY_TABLE
    ]
    return partitioned_history.groupBy("update_date").agg(
        count("*").alias("n_rows"),
        count_distinct("coordinates").alias("n_series"),
        F.sum("diff").alias("net_cases"),
        F.min("last_update").alias("first_update"),
        F.max("last_update").alias("latest_update"),
    )


def history_sql_view(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Register the history as a SQL view and query it for recent weekly cases per country."""
    parameters = {"as_of": as_of, "days": serving.LOOKBACK_DAYS}
    case_history = load_lake_history(spark, data_dir)
    return query_view(
        case_history, "case_history", WEEKLY_COUNTRY_CASES_SQL, parameters
    )


def daily_case_histogram(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Return the histogram of new cases per day, for every province or for one ``location``."""
    daily_cases = serving.recent_daily_cases(load_lake_history(spark, data_dir), as_of)
    return serving.daily_case_histogram(daily_cases, as_of, location)


def case_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return recent case totals for each map point."""
    return serving.case_heatmap(
        serving.recent_case_totals(load_lake_history(spark, data_dir), as_of)
    )


def current_incidence(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the latest incidence rate and case increase, for all locations or one ``location``."""
    return serving.current_incidence(lake_reports(spark, data_dir), location)


def place_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases and deaths per place for each timestamped report."""
    return history.place_increments(lake_reports(spark, data_dir))


def refresh_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, n_runs: int = 7
) -> DataFrame:
    """Compute the totals that each of the last ``n_runs`` daily refreshes would have published."""
    first_run_date = run_date - timedelta(days=n_runs - 1)
    return serving.compute_totals_by_run(
        lake_reports(spark, data_dir), first_run_date, run_date
    )


def _materialize_dataset(rows: DataFrame, dataset_name: str) -> DataFrame:
    return overwrite_dataset(
        rows, f"{new_work_folder(rows.sparkSession, 'serving')}/{dataset_name}"
    )
