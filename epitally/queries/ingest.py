"""Ingestion of delivered files into the clean zone, the typed zone and the lake."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from epitally.functions.dates import calendar_days
from epitally.layouts import FIRST_REPORT_DAY
from epitally.operators import conform
from epitally.operators.deliveries import (
    validate_headers_by_alias,
    get_current_deliveries,
    with_delivery_metadata,
    is_accepted,
)
from epitally.operators.revisions import apply_revisions, get_latest_revisions
from epitally.plans import ingest
from epitally.plans.full_run import daily_serving, raw_to_serving
from epitally.plans.serving import CASE_TOTALS_TABLE
from epitally.queries.inputs import (
    RUN_DATE,
    load_deliveries,
    lake_reports,
    land_days,
    create_lake,
    create_raw_zone,
    allocate_warehouse,
)
from epitally.schema import DATED_REPORT_COLUMNS
from epitally.sources.lake import report_date_in, collect_report_days
from epitally.sources.tables import read_table
from epitally.sources.year_folders import (
    read_clean_zone,
    read_typed_zone,
    write_clean_zone,
)
from epitally.workspace import materialize, new_work_folder


def archive_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land all deliveries, backfill an empty lake from the archive, and return the lake's rows."""
    raw_dir = create_raw_zone(*load_deliveries(spark, data_dir))
    lake = create_lake(spark)
    ingest.backfill(
        spark, raw_dir, lake.root, FIRST_REPORT_DAY, run_date - ingest.ARCHIVE_LAG
    )
    return lake.read().select(
        F.year("report_date").alias("report_year"), *DATED_REPORT_COLUMNS
    )


def daily_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land yesterday's report, load it into the existing lake, and return all lake rows."""
    lake = create_lake(spark, lake_reports(spark, data_dir).drop("loaded_at"))
    raw_dir = land_days(spark, data_dir, [run_date - ingest.DAILY_LAG])
    ingest.ingest_day(spark, raw_dir, lake.root, run_date)
    return lake.read().select(*DATED_REPORT_COLUMNS)


def backfill_missing_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the dates missing from the lake, then summarize the whole lake by report date."""
    lake = create_lake(spark, lake_reports(spark, data_dir))
    last_day = run_date - ingest.DAILY_LAG
    raw_dir = land_days(
        spark, data_dir, ingest.missing_days(spark, lake.root, last_day)
    )
    load_result = ingest.backfill_missing_days(spark, raw_dir, lake.root, last_day)
    return (
        lake.read()
        .groupBy("report_date", report_date_in(load_result.loaded_days).alias("added"))
        .agg(
            count("*").alias("n_rows"),
            count("last_update").alias("n_timed"),
            F.sum("confirmed").alias("confirmed_sum"),
        )
    )


def raw_to_serving_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the pipeline end to end from landed files, and return the published recent totals."""
    raw_dir = create_raw_zone(*load_deliveries(spark, data_dir))
    lake = create_lake(spark)
    output_dir, database = allocate_warehouse(spark)
    raw_to_serving(spark, raw_dir, lake.root, output_dir, run_date, database=database)
    return spark.table(f"{database}.{CASE_TOTALS_TABLE}")


def daily_serving_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, n_runs: int = 3
) -> DataFrame:
    """Run the daily pipeline on a revised lake, and return the totals published by each run."""
    first_run_date = run_date - timedelta(days=n_runs - 1)
    latest_revisions = materialize(
        get_latest_revisions(read_table(spark, data_dir, "report_revisions"))
    )
    revised_reports = apply_revisions(lake_reports(spark, data_dir), latest_revisions)
    lake = create_lake(
        spark,
        revised_reports.filter(col("report_date") < first_run_date - ingest.DAILY_LAG),
    )
    raw_dir, (output_dir, database) = create_raw_zone(
        *load_deliveries(spark, data_dir)
    ), allocate_warehouse(spark)
    published_totals = []
    for day in calendar_days(first_run_date, run_date):
        daily_serving(spark, raw_dir, lake.root, output_dir, day, database=database)
        totals = spark.table(f"{database}.{CASE_TOTALS_TABLE}")
        published_totals.append(
            materialize(totals.select(lit(day).alias("run_date"), "*"))
        )
    return conform.union_reports(published_totals)


def normalize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries, conform them to the common string schema, and return the clean zone."""
    files, lines = load_deliveries(spark, data_dir)
    report_files = with_delivery_metadata(files).filter(isnotnull("report_date"))
    years = {day.year for day in collect_report_days(report_files)}
    clean_dir = new_work_folder(spark, "clean")
    ingest.normalize_reports(spark, create_raw_zone(files, lines), clean_dir, years)
    return read_clean_zone(spark, clean_dir).select(*DATED_REPORT_COLUMNS)


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rows as CSV, apply the schema to those files, and return the typed zone."""
    clean_dir = new_work_folder(spark, "clean")
    typed_dir = new_work_folder(spark, "typed")
    write_clean_zone(read_table(spark, data_dir, "clean_rows"), clean_dir)
    ingest.type_clean_zone(spark, clean_dir, typed_dir)
    return read_typed_zone(spark, typed_dir)


def scan_year_folder(
    spark: SparkSession, data_dir: str, year: int = RUN_DATE.year
) -> DataFrame:
    """Land a year's deliveries, and read those with the usual header into one wide string table."""
    files, lines = load_deliveries(spark, data_dir)
    raw_dir = create_raw_zone(
        with_delivery_metadata(files).filter(F.year("report_date") == year), lines
    )
    rows, _ = ingest.scan_year_folder(spark, raw_dir, year)
    return rows


def conform_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each current delivery using its actual header, and log rejected deliveries."""
    files, lines = load_deliveries(spark, data_dir)
    deliveries = get_current_deliveries(validate_headers_by_alias(files))
    ingest.report_rejected(deliveries.filter(~is_accepted()))
    conformed = conform.conform_fields(
        conform.parse_delivery_lines(lines, deliveries.filter(is_accepted()))
    )
    return conformed.select("line_id", *DATED_REPORT_COLUMNS)


def recover_legacy_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the clean rows to the schema, also parsing the early reports' slash-separated dates."""
    return conform.recover_legacy_timestamps(read_table(spark, data_dir, "clean_rows"))
