"""End-to-end pipelines from raw files to serving tables, with an archive backfill or daily only."""

import logging
import time
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from epitally.functions.dates import calendar_days
from epitally.plans.ingest import (
    ARCHIVE_LAG,
    DAILY_LAG,
    extend_archive,
    ingest_day,
    load_days,
)
from epitally.plans.serving import DEFAULT_DATABASE, refresh_serving
from epitally.sources.files import FileSystem
from epitally.sources.lake import Lake

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_RETRIED_ERRORS = (PySparkException, Py4JJavaError, OSError)


def raw_to_serving(
    spark: SparkSession,
    raw: str,
    lake: str,
    out: str,
    run_date: date,
    *,
    database: str = DEFAULT_DATABASE,
    retries: int = 2,
    retry_delay_seconds: float = 30.0,
) -> list[str]:
    """Run the pipeline from raw files to serving tables: backfill, daily load, refresh.

    The backfill ingests only dates never loaded into the lake: the entire archive on the first
    run, then only the gaps left by missed runs or late deliveries.

    Stages run sequentially. A load that finds reports writes a completion marker to the lake and is
    skipped on reruns of the same run date. The refresh always runs, so the tables are registered
    again even if the catalog did not persist across a restart. Returns the names of the stages
    that ran.
    """
    fs = FileSystem(spark, lake)
    load_stages = {
        "backfill": lambda: extend_archive(spark, raw, lake, run_date - ARCHIVE_LAG),
        "daily_load": lambda: ingest_day(spark, raw, lake, run_date),
    }
    executed_stages = []
    for name, load in load_stages.items():
        marker = f"{lake}/_runs/{run_date}/{name}"
        if fs.exists(marker):
            logger.info("Skipping %s, which has completed for %s", name, run_date)
            continue
        if _with_retries(name, load, retries, retry_delay_seconds).loaded_days:
            fs.write_marker(marker)
        executed_stages.append(name)

    def refresh() -> None:
        refresh_serving(spark, lake, out, run_date, database=database)

    _with_retries("refresh", refresh, retries, retry_delay_seconds)
    return [*executed_stages, "refresh"]


def daily_serving(
    spark: SparkSession,
    raw: str,
    lake: str,
    out: str,
    run_date: date,
    *,
    database: str = DEFAULT_DATABASE,
    retries: int = 2,
    retry_delay_seconds: float = 30.0,
) -> list[date]:
    """Catch up on missed runs, load yesterday's report into an existing lake and refresh tables.

    Each run reads only deliveries that had landed by the end of its run date, so a late run matches
    an on-time one. A missing or rejected report is logged and does not block the refresh. No other
    report date is read from the raw zone or written. Returns the processed run dates.
    """
    Lake.existing(spark, lake)
    fs = FileSystem(spark, lake)
    runs_dir = f"{lake}/_daily_runs"
    resume_date = max(map(date.fromisoformat, fs.children(runs_dir)), default=run_date)
    if fs.exists(f"{runs_dir}/{resume_date}/refresh"):
        resume_date += timedelta(days=1)
    run_dates = calendar_days(min(resume_date, run_date), run_date)
    for day in run_dates:
        fs.make_folder(f"{runs_dir}/{day}")
        if not fs.exists(load_marker := f"{runs_dir}/{day}/daily_load"):
            load = partial(
                load_days, spark, raw, lake, [day - DAILY_LAG], landed_by=day
            )
            _with_retries("daily_load", load, retries, retry_delay_seconds)
            fs.write_marker(load_marker)
        refresh = partial(refresh_serving, spark, lake, out, day, database=database)
        _with_retries("refresh", refresh, retries, retry_delay_seconds)
        if not fs.exists(refresh_marker := f"{runs_dir}/{day}/refresh"):
            fs.write_marker(refresh_marker)
    return run_dates


def _with_retries(
    name: str, stage: Callable[[], Result], retries: int, delay_seconds: float
) -> Result:
    """Run a stage with retries, which is safe because every stage overwrites its output."""
    for attempt in range(1, retries + 1):
        try:
            return stage()
        except _RETRIED_ERRORS:
            logger.exception(
                "Stage %s failed; starting retry %d of %d", name, attempt, retries
            )
            time.sleep(delay_seconds)
    return stage()
