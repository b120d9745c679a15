"""Tests for lake versioning, dashboard edition publishing, and the daily pipeline."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import raise_error

from epitally import cli
from epitally.plans import editions, full_run
from epitally.plans.serving import (
    CASE_TOTALS_TABLE,
    HISTORY_TABLE,
    PARTITIONED_HISTORY_TABLE,
)
from epitally.plans.versions import VersionedLake
from epitally.queries.inputs import load_deliveries, create_raw_zone
from epitally.schema import REVISION_SCHEMA
from epitally.sources.lake import Lake
from tests.compare import physical_plan, sorted_rows
from tests.feeds import (
    HEADER,
    make_daily_reports,
    make_delivery_tables,
    write_raw_report,
    make_dataframe,
    line,
    make_report,
    make_revision,
    parquet_file_mtimes,
    write_feed,
)

AS_OF = date(2021, 3, 9)


def test_restore_is_zero_copy_and_reversible(spark, tmp_path):
    root = tmp_path / "my lake"
    lake = VersionedLake(spark, str(root))
    lake.overwrite(
        make_dataframe(spark, make_daily_reports([1, 2, 3]) + make_daily_reports([1]))
    )
    revisions = [
        make_revision(1, "2021-03-08", make_report("2021-03-01", None), withdrawn=True),
        make_revision(2, "2021-03-08", make_report("2021-02-28", 7)),
    ]
    lake.merge_revisions(make_dataframe(spark, revisions, REVISION_SCHEMA))
    write_raw_report(tmp_path / "raw", "03-03-2021.csv", line(30))
    lake.load_days(str(tmp_path / "raw"), [date(2021, 3, 3)])
    assert lake.load_days(str(tmp_path / "raw"), [date(2021, 3, 2)]) == 4
    mtimes_before = parquet_file_mtimes(root)
    assert len(mtimes_before) == 3 + 1 + 1

    date_args = ["--start", "2021-02-01", "--end", "2021-03-02"]
    for version in ("1", "4"):
        cli.main(["restore", "--lake", str(root), "--version", version, *date_args])
    confirmed_by_version = [
        [n for (n,) in sorted_rows(lake.read(v).select("confirmed"))]
        for v in (1, 2, 4, 5, None)
    ]
    assert confirmed_by_version == [
        [1, 1, 2, 3],
        [2, 3, 7],
        [2, 7, 30],
        [1, 1, 2, 30],
        [2, 7, 30],
    ]
    assert parquet_file_mtimes(root) == mtimes_before


def test_failed_write_commits_no_version_and_lake_type_mismatch_raises(spark, tmp_path):
    lake = VersionedLake(spark, f"{tmp_path}/versioned")
    df = make_dataframe(spark, make_daily_reports([1, 2]))
    lake.overwrite(df)
    failing_column = raise_error("made-up failure").cast("int")
    with pytest.raises(Exception, match="made-up failure"):
        lake.overwrite(df.repartition(2).withColumn("deaths", failing_column))
    with pytest.raises(ValueError, match="no version 2"):
        lake.restore(2, date.min, date.max)
    assert lake.versions() == [1] and lake.read().count() == 2

    with pytest.raises(ValueError, match="keeps versions"):
        Lake.existing(spark, f"{tmp_path}/versioned")
    Lake(spark, f"{tmp_path}/plain").overwrite(df)
    with pytest.raises(ValueError, match="plain lake"):
        VersionedLake(spark, f"{tmp_path}/plain").overwrite(df)


def test_readers_see_complete_tables_after_interrupted_publish(
    spark, tmp_path, monkeypatch
):
    reader_session = spark.newSession()
    original_point_view = editions.point_view

    def publish(*counts, **options):
        df = make_dataframe(spark, make_daily_reports(counts))
        return editions.publish_edition(
            df, str(tmp_path), AS_OF, database="live", **options
        )

    def read_published_counts():
        totals_df = reader_session.table(f"live.{CASE_TOTALS_TABLE}")
        return (
            reader_session.table(f"live.{HISTORY_TABLE}").count(),
            totals_df.first().monthly_cases,
        )

    def reject_edition(tables):
        assert tables[HISTORY_TABLE].count() == 2 and read_published_counts() == (1, 5)
        raise editions.EditionRejectedError("made-up doubt")

    def fail_on_totals_view(session, name, table):
        if name.endswith(CASE_TOTALS_TABLE):
            raise OSError("made-up outage")
        original_point_view(session, name, table)

    first_edition_df = publish(5)[HISTORY_TABLE].select("confirmed")
    with pytest.raises(editions.EditionRejectedError):
        publish(5, 6, audit=reject_edition)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(editions, "point_view", fail_on_totals_view)
        publish(5, 6, 7)
    assert read_published_counts() == (3, 5)
    single_day_df = publish(1, 2, 4, 9)[PARTITIONED_HISTORY_TABLE].filter(
        "update_date = '2021-03-05'"
    )
    assert read_published_counts() == (4, 9) and sorted_rows(first_edition_df) == [(5,)]
    assert "PartitionFilters: [isnotnull(update_date" in physical_plan(single_day_df)
    assert sorted_rows(single_day_df.select("diff")) == [(5,)]


def test_daily_pipeline_resumes_and_backfills_missed_runs(spark, tmp_path, monkeypatch):
    daily_counts = [(1, 99), (2, 20), (3, 30), (3, 77), (5, 25)]
    lines = [
        (day, line(count, time=f"2021-03-0{day + 1}")) for day, count in daily_counts
    ]
    tables = make_delivery_tables(
        *((f"03-0{day}-2021.csv", HEADER, text) for day, text in lines)
    )
    for file, day in zip(tables["report_files"], (2, 3, 4, 5, 6)):
        file["landed_at"] = datetime(2021, 3, day, 23, 59)
    raw_zone = create_raw_zone(
        *load_deliveries(spark, str(write_feed(tmp_path, **tables)))
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.overwrite(make_dataframe(spark, make_daily_reports([10])))
    mtimes_before = parquet_file_mtimes(tmp_path / "lake")

    def run_pipeline(day):
        locations = raw_zone, lake.root, f"{tmp_path}/out"
        run_dates = full_run.daily_serving(
            spark, *locations, date(2021, 3, day), database="day", retries=0
        )
        return [run_date.day for run_date in run_dates]

    def fail_refresh(*args, **kwargs):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(full_run, "refresh_serving", fail_refresh)
        run_pipeline(3)
    assert run_pipeline(6) == [3, 4, 5, 6] and run_pipeline(6) == [6]
    assert sorted_rows(lake.read().select("confirmed")) == [(10,), (20,), (25,), (30,)]
    assert sorted_rows(spark.table(f"day.{CASE_TOTALS_TABLE}")) == [
        ("10.5,20.25", "North", 30)
    ]
    assert mtimes_before.items() < parquet_file_mtimes(tmp_path / "lake").items()
