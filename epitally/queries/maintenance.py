"""Lake maintenance (revisions, compaction, retention, relabelling) and history refresh."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from epitally.functions.dates import moment
from epitally.operators.conform import union_reports
from epitally.plans import maintenance
from epitally.plans.ingest import DAILY_LAG
from epitally.plans.stored_history import StoredHistory
from epitally.plans.versions import VersionedLake
from epitally.queries.inputs import RUN_DATE, lake_reports, land_days, create_lake
from epitally.schema import DATED_REPORT_COLUMNS
from epitally.sources.tables import read_table, table_path
from epitally.workspace import new_work_folder


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake, merge the revisions into it in place, and return its rows."""
    lake = create_lake(spark, lake_reports(spark, data_dir))
    maintenance.merge_revisions(
        spark, lake.root, read_table(spark, data_dir, "report_revisions")
    )
    return lake.read().select(*DATED_REPORT_COLUMNS, "revision_id")


def restore_lake_version(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 5, 1),
    end: date = date(2021, 5, 31),
) -> DataFrame:
    """Roll back a merge for a date range, and summarize each lake version by report date.

    Writes the lake, merges the revisions and loads one day before restoring ``start`` to ``end``.
    """
    lake = VersionedLake(spark, new_work_folder(spark, "lake"))
    days_to_load = [RUN_DATE - DAILY_LAG]
    initial_version = lake.overwrite(lake_reports(spark, data_dir))
    lake.merge_revisions(read_table(spark, data_dir, "report_revisions"))
    lake.load_days(land_days(spark, data_dir, days_to_load), days_to_load)
    lake.restore(initial_version, start, end)
    rows = union_reports(
        lake.read(n).withColumn("version", lit(n)) for n in lake.versions()
    )
    return rows.groupBy("version", "report_date").agg(
        count("*").alias("n_rows"),
        count("revision_id").alias("n_revised"),
        F.sum("confirmed").alias("confirmed_sum"),
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated lake, and return its rows with their occurrence counts in ``copies``."""
    compacted_lake = create_lake(spark)
    maintenance.compact_lake(
        spark, table_path(data_dir, "lake_reports"), compacted_lake.root
    )
    return compacted_lake.read().select(*DATED_REPORT_COLUMNS, "loaded_at", "copies")


def expire_lake_with_baseline(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write and return the lake's last 30 days, with a baseline row for each series."""
    retained_lake = create_lake(spark)
    maintenance.expire_lake(
        spark, table_path(data_dir, "lake_reports"), retained_lake.root, as_of
    )
    return retained_lake.read().select(*DATED_REPORT_COLUMNS, "is_baseline")


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake with current country names, and return how each label was resolved."""
    source_path = table_path(data_dir, "lake_reports")
    renames = read_table(spark, data_dir, "country_renames")
    return maintenance.relabel_countries(
        spark, source_path, create_lake(spark).root, renames
    )


def incremental_history_refresh(
    spark: SparkSession,
    data_dir: str,
    stored_until: date = RUN_DATE - timedelta(days=7),
) -> DataFrame:
    """Build history from rows loaded before ``stored_until``, add the rest, and return changes."""
    reports = lake_reports(spark, data_dir)
    is_before_cutoff = col("loaded_at") < moment(stored_until)
    stored_history = StoredHistory(spark, new_work_folder(spark, "history"))
    stored_history.rebuild(reports.filter(is_before_cutoff))
    return stored_history.add(reports.filter(~is_before_cutoff))
