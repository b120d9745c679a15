"""Run the streaming jobs by replaying stored tables.

Each table is delivered as files in a few batches. The job runs after each batch, stops, and resumes
from its checkpoint, as it would under a scheduler.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.layouts import LATEST
from epitally.operators.deliveries import with_delivery_metadata
from epitally.queries.inputs import RUN_DATE, load_deliveries, lake_reports, create_lake
from epitally.schema import DATED_REPORT_COLUMNS, LOADED_REPORT_SCHEMA, REVISION_SCHEMA
from epitally.sources.landing import land_deliveries
from epitally.sources.tables import read_table
from epitally.streaming import increments, monitors
from epitally.streaming.ingest import ingest_new_reports
from epitally.streaming.replay import replay, split_by_time
from epitally.streaming.revisions import apply_revision_stream
from epitally.streaming.runner import limit_state_partitions
from epitally.workspace import new_work_folder

N_DELIVERIES = 3


def catch_up_ingest(
    spark: SparkSession, data_dir: str, since: date = LATEST.first_day
) -> DataFrame:
    """Land reports from ``since`` onward in two batches, ingest each, and return the lake rows."""
    files, lines = load_deliveries(spark, data_dir)
    files = with_delivery_metadata(files)
    raw_dir = new_work_folder(spark, "raw")
    checkpoint_dir = new_work_folder(spark, "progress")
    lake = create_lake(spark)
    for batch in split_by_time(
        files.filter(files.report_date >= since), "landed_at", 2
    ):
        land_deliveries(batch, lines, raw_dir)
        ingest_new_reports(spark, raw_dir, lake.root, checkpoint_dir, since=since)
    return lake.read().select(*DATED_REPORT_COLUMNS)


def stream_serving_totals(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Update the recent totals incrementally as lake rows arrive."""
    return _replay_lake(
        spark, data_dir, partial(increments.track_serving_totals, as_of=as_of)
    )


def stream_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end totals over a lookback window that advances with each load."""
    return _replay_lake(spark, data_dir, increments.track_moving_totals)


def stream_place_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit finalized increments per place as snapshots are loaded."""
    return _replay_lake(spark, data_dir, increments.emit_place_increments)


def stream_current_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest known incidence rate for each place."""
    return _replay_lake(spark, data_dir, monitors.track_current_incidence)


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of observations."""
    return _replay_lake(spark, data_dir, monitors.pass_distinct_observations)


def stream_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late rows per country over one-week sliding windows of load time."""
    return _replay_lake(spark, data_dir, monitors.track_feed_windows)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each sharp increase between consecutive daily reports for a place."""
    return _replay_lake(spark, data_dir, monitors.raise_surge_alerts)


def stream_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions to a stored lake, newest first, and return the outcome for each key."""
    lake = create_lake(spark, lake_reports(spark, data_dir))
    batches = split_by_time(
        read_table(spark, data_dir, "report_revisions"), "issued_at", N_DELIVERIES
    )
    job = partial(
        apply_revision_stream, lake=lake.root, store=new_work_folder(spark, "store")
    )
    return replay(batches[::-1], new_work_folder(spark, "inbox"), REVISION_SCHEMA, job)


def _replay_lake(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    reports = lake_reports(spark, data_dir)
    batches = split_by_time(reports, "loaded_at", N_DELIVERIES)
    input_dir = new_work_folder(spark, "inbox")
    store_dir = new_work_folder(spark, "store")
    with limit_state_partitions(reports):
        return replay(
            batches, input_dir, LOADED_REPORT_SCHEMA, partial(job, store=store_dir)
        )
