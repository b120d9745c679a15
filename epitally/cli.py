"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

No job reads the wall clock. The scheduler passes the run date, so delayed runs and reruns behave
the same as an on-time run.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.history import full_history
from epitally.plans import full_run, ingest, maintenance, serving
from epitally.plans.editions import LIVE_DATABASE, publish_edition
from epitally.plans.quarantine import quarantine_bad_lines
from epitally.plans.stored_history import StoredHistory
from epitally.plans.versions import VersionedLake
from epitally.queries.catalog import discover_queries
from epitally.schema import LOADED_REPORT_SCHEMA, REVISION_SCHEMA
from epitally.session import build_session
from epitally.sources.catalog import query_view
from epitally.sources.lake import Lake
from epitally.sources.landing import land_deliveries
from epitally.streaming import increments, monitors
from epitally.streaming.ingest import ingest_new_reports
from epitally.streaming.revisions import apply_revision_stream
from epitally.streaming.runner import read_inbox

_MONITORS = {
    "current-incidence": monitors.track_current_incidence,
    "distinct-observations": monitors.pass_distinct_observations,
    "feed-windows": monitors.track_feed_windows,
    "moving-totals": increments.track_moving_totals,
    "place-increments": increments.emit_place_increments,
    "surge-alerts": monitors.raise_surge_alerts,
}


def _land_deliveries(
    spark: SparkSession, deliveries: str, lines: str, raw: str
) -> None:
    """Write deliveries to the raw zone from Parquet tables of files and lines."""
    land_deliveries(spark.read.parquet(deliveries), spark.read.parquet(lines), raw)


def _merge(spark: SparkSession, lake: str, revisions: str) -> None:
    """Merge a Parquet table of corrections into the lake."""
    maintenance.merge_revisions(spark, lake, spark.read.parquet(revisions))


def _republish(
    spark: SparkSession,
    lake: str,
    out: str,
    as_of: date,
    version: int | None = None,
    database: str = LIVE_DATABASE,
) -> None:
    """Publish a new edition of the dashboard tables without disrupting concurrent readers."""
    versioned = VersionedLake(spark, lake)
    has_versions = version is not None or versioned.versions()
    reports = (
        versioned.read(version) if has_versions else Lake.existing(spark, lake).read()
    )
    publish_edition(reports, out, as_of, database=database)


def _convert_to_versioned_lake(spark: SparkSession, source: str, target: str) -> None:
    """Copy an unversioned lake into a versioned lake."""
    VersionedLake(spark, target).overwrite(Lake.existing(spark, source).read())


def _load_version(spark: SparkSession, raw: str, lake: str, run_date: date) -> None:
    """Load the previous day's report into a versioned lake as a new version."""
    VersionedLake(spark, lake).load_days(raw, [run_date - ingest.DAILY_LAG])


def _merge_version(spark: SparkSession, lake: str, revisions: str) -> None:
    """Merge a Parquet table of corrections into a versioned lake as a new version."""
    VersionedLake(spark, lake).merge_revisions(spark.read.parquet(revisions))


def _restore(
    spark: SparkSession, lake: str, version: int, start: date, end: date
) -> None:
    """Restore a range of report dates from an earlier version, creating a new version."""
    VersionedLake(spark, lake).restore(version, start, end)


def _relabel(spark: SparkSession, source: str, target: str, renames: str) -> None:
    """Write the lake with current country names."""
    maintenance.relabel_countries(spark, source, target, spark.read.parquet(renames))


def _update_history(spark: SparkSession, arrivals: str, store: str) -> None:
    """Add a Parquet table of newly loaded lake rows to a stored history."""
    StoredHistory(spark, store).add(spark.read.parquet(arrivals))


def _quarantine(spark: SparkSession, deliveries: str, lines: str, out: str) -> None:
    """Write the invalid and valid lines of deliveries to separate datasets."""
    quarantine_bad_lines(spark.read.parquet(deliveries), spark.read.parquet(lines), out)


def _monitor(spark: SparkSession, monitor: str, inbox: str, store: str) -> None:
    """Run a streaming monitor on the lake rows added to a folder since the last run."""
    _MONITORS[monitor](read_inbox(spark, inbox, LOADED_REPORT_SCHEMA), store)


def _track_totals(spark: SparkSession, inbox: str, store: str, as_of: date) -> None:
    """Update the recent totals with the lake rows that have arrived in a folder."""
    increments.track_serving_totals(
        read_inbox(spark, inbox, LOADED_REPORT_SCHEMA), store, as_of
    )


def _track_revisions(spark: SparkSession, inbox: str, lake: str, store: str) -> None:
    """Apply the corrections that have arrived in a folder to the lake."""
    apply_revision_stream(read_inbox(spark, inbox, REVISION_SCHEMA), lake, store)


def _sql(
    spark: SparkSession,
    lake: str,
    statement: str,
    view: str = "history",
    parameters: Sequence[str] = (),
    result: str | None = None,
) -> None:
    """Run an SQL statement on the history of the lake."""
    history = full_history(Lake.existing(spark, lake).read())
    values = dict(parameter.split("=", 1) for parameter in parameters)
    _write_or_show(query_view(history, view, statement, values), result)


def _query(
    spark: SparkSession, name: str, data: str, result: str | None = None
) -> None:
    """Run a named query on a folder of Parquet tables."""
    _write_or_show(discover_queries()[name](spark, data), result)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


_COMMANDS: dict[str, Callable[..., object]] = {
    "land": _land_deliveries,
    "normalize": ingest.normalize_reports,
    "type": ingest.type_clean_zone,
    "backfill": ingest.backfill,
    "daily": ingest.ingest_day,
    "catch-up": ingest_new_reports,
    "fill-gaps": ingest.backfill_missing_days,
    "refresh": serving.refresh_serving,
    "run": full_run.raw_to_serving,
    "run-daily": full_run.daily_serving,
    "republish": _republish,
    "merge": _merge,
    "keep-versions": _convert_to_versioned_lake,
    "load-version": _load_version,
    "merge-version": _merge_version,
    "restore": _restore,
    "compact": maintenance.compact_lake,
    "expire": maintenance.expire_lake,
    "relabel": _relabel,
    "update-history": _update_history,
    "quarantine": _quarantine,
    "monitor": _monitor,
    "track-totals": _track_totals,
    "track-revisions": _track_revisions,
    "sql": _sql,
    "query": _query,
}

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG = {"action": "store_true"}
# Each job parameter maps to the CLI option of the same name.
_OPTIONS = {
    "raw": {"help": "folder of the delivered CSV files"},
    "clean": {"help": "folder of the clean zone"},
    "typed": {"help": "folder of the typed zone"},
    "lake": {"help": "folder of the Parquet lake"},
    "source": {"help": "lake to read"},
    "target": {"help": "lake to write"},
    "out": {"help": "folder of the datasets to write"},
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "store": {"help": "folder for the job's table and progress"},
    "data": {"help": "folder with one <name>.parquet per table"},
    "result": {
        "help": "new folder for the result; without it, the first rows are shown"
    },
    "deliveries": {"help": "Parquet table of delivered files"},
    "lines": {"help": "Parquet table of their lines"},
    "arrivals": {"help": "Parquet table of lake rows with their loaded_at"},
    "revisions": {"help": "Parquet table of corrections"},
    "renames": {"help": "Parquet table of old_name and new_name"},
    "start": {**_DAY, "help": "first report date"},
    "end": {**_DAY, "help": "last report date"},
    "since": {**_DAY, "help": "ignore reports dated earlier"},
    "run_date": {
        **_DAY,
        "help": "day of the run, which loads the report of the day before",
    },
    "as_of": {**_DAY, "help": "day from which to count back"},
    "version": {"type": int, "help": "number of a version of the lake"},
    "years": {"type": int, "nargs": "+", "help": "years to process"},
    "days": {"type": int, "help": "number of days to count back"},
    "files": {"type": int, "help": "number of files per dataset, such as 1"},
    "files_per_batch": {"type": int, "help": "most new files to take in one batch"},
    "retries": {"type": int, "help": "how often to retry a failed stage"},
    "retry_delay_seconds": {"type": float, "help": "pause before a retry"},
    "strict": {**_FLAG, "help": "fail on a missing or rejected report"},
    "slash_times": {**_FLAG, "help": "also accept times like 3/22/20 23:45"},
    "database": {"help": "database of the published tables"},
    "statement": {"help": "SQL text, which may hold :named parameters"},
    "view": {"help": "name under which the statement sees the history"},
    "parameters": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "values of the parameters",
    },
    "monitor": {"choices": sorted(_MONITORS)},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, using each job's docstring as help and its parameter defaults."""
    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("epitally").setLevel(logging.INFO)
    job = options.pop("job")
    job(build_session(), **options)
