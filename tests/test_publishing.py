"""Tests for dataset and table publishing, the end-to-end pipeline, and the CLI."""

import os
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from epitally import cli
from epitally.plans import full_run, maintenance
from epitally.plans.ingest import extend_archive
from epitally.plans.serving import (
    CASE_TOTALS_TABLE,
    DAILY_CASES_TABLE,
    HISTORY_TABLE,
    PARTITIONED_HISTORY_TABLE,
    refresh_serving,
)
from epitally.schema import REVISION_SCHEMA
from epitally.sources.catalog import publish_partitioned_table, register_external_table
from epitally.sources.lake import Lake
from tests.compare import physical_plan, sorted_rows
from tests.feeds import (
    write_raw_report,
    make_dataframe,
    line,
    make_report,
    make_revision,
    parquet_file_mtimes,
)

RUN_DATE = date(2021, 3, 3)


@pytest.fixture
def folders(tmp_path):
    write_raw_report(
        tmp_path / "raw", "03-01-2021.csv.gz", line(10, time="2021-03-02 04:00")
    )
    write_raw_report(
        tmp_path / "raw", "03-02-2021.csv", line(25, time="2021-03-03 04:00")
    )
    return [str(tmp_path / name) for name in ("raw", "lake", "out")]


def test_refresh_fully_replaces_previous_output(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    output_dir = tmp_path / "out"
    lake.overwrite(make_dataframe(spark, [make_report("2021-01-05", 5)]))
    refresh_serving(spark, lake.root, str(output_dir), RUN_DATE, database="twice")
    lake.overwrite(
        make_dataframe(
            spark, [make_report("2021-02-01", 7), make_report("2021-02-02", 9, lat=1.0)]
        )
    )
    tables = refresh_serving(
        spark, lake.root, str(output_dir), RUN_DATE, database="twice", files=1
    )

    assert [spark.table(f"twice.{name}").count() for name in tables] == [2, 2, 2, 2]
    partitioned_df = tables[PARTITIONED_HISTORY_TABLE]
    expected_partitions = [("update_date=2021-02-02",), ("update_date=2021-02-03",)]
    assert (
        sorted_rows(spark.sql(f"SHOW PARTITIONS twice.{PARTITIONED_HISTORY_TABLE}"))
        == expected_partitions
    )
    (table_dir,) = {
        Path(urlparse(uri).path).parents[1] for uri in partitioned_df.inputFiles()
    }
    assert sorted((path.name,) for path in table_dir.iterdir()) == expected_partitions
    assert len(list((output_dir / HISTORY_TABLE).glob("*.parquet"))) == 1
    assert not list(output_dir.rglob("_SUCCESS"))

    single_day_df = partitioned_df.filter("update_date = '2021-02-03'")
    assert "PartitionFilters: [isnotnull(update_date" in physical_plan(single_day_df)
    assert sorted_rows(single_day_df.select("diff")) == [(9,)]


def test_failed_publish_keeps_previous_table_readable(spark, tmp_path):
    def publish(df):
        return publish_partitioned_table(df, "outage", str(tmp_path / "by day"))

    for confirmed in (1, 2, 3):
        df = make_dataframe(
            spark, [make_report(f"2021-01-0{confirmed}", confirmed)]
        ).repartition(2)
        publish(df)
        with pytest.raises(Exception, match="made-up failure"):
            publish(df.withColumn("deaths", raise_error("made-up failure").cast("int")))
        assert sorted_rows(spark.table("outage").select("confirmed")) == [(confirmed,)]


def test_lake_reads_mixed_directory_layouts(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.overwrite(
        make_dataframe(
            spark, [make_report("2021-01-01", 2), make_report("2021-01-02", 3)]
        )
    )
    make_dataframe(spark, [make_report("2020-12-31", 1)]).write.parquet(
        f"{tmp_path}/2020"
    )
    make_dataframe(spark, [make_report("2019-12-31", 0)]).write.parquet(
        f"{tmp_path}/imported/in parts"
    )
    assert sorted_rows(lake.read().select("confirmed")) == [(0,), (1,), (2,), (3,)]
    filtered_df = lake.read([date(2020, 12, 31), date(2021, 1, 2)])
    assert sorted_rows(filtered_df.select("confirmed")) == [(1,), (3,)]


def test_incremental_run_loads_only_new_reports(spark, folders, tmp_path):
    raw_dir, lake_dir, _ = folders
    full_run.raw_to_serving(spark, *folders, RUN_DATE, database="daily")
    revision = make_revision(1, "2021-03-03", make_report("2021-03-01", 7))
    maintenance.merge_revisions(
        spark, lake_dir, make_dataframe(spark, [revision], REVISION_SCHEMA)
    )
    mtimes_before = parquet_file_mtimes(tmp_path / "lake")

    write_raw_report(Path(raw_dir), "02-28-2021.csv", line(5, time="2021-03-01 04:00"))
    write_raw_report(Path(raw_dir), "03-03-2021.csv", line(30, time="2021-03-04 04:00"))
    full_run.raw_to_serving(spark, *folders, date(2021, 3, 4), database="daily")
    assert mtimes_before.items() < parquet_file_mtimes(tmp_path / "lake").items()
    loaded_df = Lake(spark, lake_dir).read().select("confirmed", "revision_id")
    assert sorted_rows(loaded_df) == [(5, None), (7, 1), (25, None), (30, None)]


def test_report_arriving_after_its_revisions_is_loaded(spark, folders):
    raw_dir, source_dir, compacted_dir = folders
    extend_archive(spark, raw_dir, source_dir, RUN_DATE)
    for revision_id, day in enumerate(["2021-02-27", "2021-02-28", "2021-02-28"]):
        revision = make_revision(
            revision_id, "2021-03-03", make_report(day, 6 + revision_id)
        )
        maintenance.merge_revisions(
            spark, source_dir, make_dataframe(spark, [revision], REVISION_SCHEMA)
        )
    maintenance.compact_lake(spark, source_dir, compacted_dir)
    assert (
        date(2021, 2, 28)
        in extend_archive(spark, raw_dir, compacted_dir, RUN_DATE).missing_days
    )

    superseded_line = line(5)
    unrevised_line = line(3, "South")
    write_raw_report(Path(raw_dir), "02-28-2021.csv", superseded_line, unrevised_line)
    load_result = extend_archive(spark, raw_dir, compacted_dir, RUN_DATE)
    assert (
        load_result.loaded_days == [date(2021, 2, 28)]
        and date(2021, 2, 27) in load_result.missing_days
    )
    loaded_df = Lake(spark, compacted_dir).read(load_result.loaded_days)
    actual_df = loaded_df.select("province_state", "confirmed", "revision_id")
    assert sorted_rows(actual_df) == [("North", 8, 2), ("South", 3, None)]
    assert extend_archive(spark, raw_dir, compacted_dir, RUN_DATE).loaded_days == []


def test_expired_days_are_not_reloaded(spark, folders, tmp_path):
    raw_dir, lake_dir, retained_dir = folders
    write_raw_report(Path(raw_dir), "01-05-2021.csv", line(1, time="2021-01-06 04:00"))
    write_raw_report(Path(raw_dir), "01-06-2021.csv", line(2, time="2021-01-07 04:00"))
    extend_archive(spark, raw_dir, lake_dir, RUN_DATE)
    maintenance.expire_lake(spark, lake_dir, retained_dir, RUN_DATE)
    maintenance.compact_lake(
        spark, retained_dir, compacted_dir := str(tmp_path / "compacted")
    )

    write_raw_report(Path(raw_dir), "02-28-2021.csv", line(5, time="2021-03-01 04:00"))
    assert extend_archive(spark, raw_dir, compacted_dir, RUN_DATE).loaded_days == [
        date(2021, 2, 28)
    ]
    assert sorted_rows(Lake(spark, compacted_dir).read().select("confirmed")) == [
        (2,),
        (5,),
        (10,),
        (25,),
    ]


def test_refresh_accepts_relative_output_path(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.overwrite(make_dataframe(spark, [make_report("2021-01-05", 5)]))
    output_dir = os.path.relpath(tmp_path / "my tables")
    tables = refresh_serving(
        spark, lake.root, output_dir, RUN_DATE, database="relative"
    )
    assert [table.count() for table in tables.values()] == [1, 1, 1, 1]
    assert sorted(os.listdir(output_dir)) == sorted(tables)


def test_legacy_yearly_layout_supports_serving_but_not_ingestion(spark, folders):
    raw_dir, lake_dir, output_dir = folders
    for year, confirmed in ((2020, 4), (2021, 10)):
        columns = f"{confirmed} AS Confirmed, timestamp '{year}-02-01 23:00:00Z' AS Last_Update"
        spark.sql(f"SELECT 'Avalon' AS Country_Region, {columns}").write.parquet(
            f"{lake_dir}/{year}"
        )
    tables = refresh_serving(spark, lake_dir, output_dir, RUN_DATE, database="older")
    assert sorted_rows(tables[DAILY_CASES_TABLE]) == [
        ("", "Avalon", date(2021, 2, 1), 6, None)
    ]
    with pytest.raises(ValueError, match="not filed by report date"):
        full_run.raw_to_serving(spark, raw_dir, lake_dir, output_dir, RUN_DATE)


def test_refresh_raises_on_missing_lake_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh_serving(spark, str(tmp_path / "laek"), str(tmp_path / "out"), RUN_DATE)


def test_register_external_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="no external table"):
        register_external_table(spark, "precious", str(tmp_path))
    assert spark.table("precious").count() == 3


def test_pipeline_retries_stage_and_resumes_after_failure(spark, folders, monkeypatch):
    failures = [OSError("made-up outage")] * 3
    original_ingest_day = full_run.ingest_day

    def flaky_ingest(*args):
        load_result = original_ingest_day(*args)
        if failures:
            raise failures.pop()
        return load_result

    def run_pipeline():
        options = {"database": "chain", "retries": 1, "retry_delay_seconds": 0}
        return full_run.raw_to_serving(spark, *folders, RUN_DATE, **options)

    monkeypatch.setattr(full_run, "ingest_day", flaky_ingest)
    with pytest.raises(OSError):
        run_pipeline()
    assert not spark.catalog.databaseExists("chain")
    assert run_pipeline() == ["daily_load", "refresh"]
    assert run_pipeline() == ["refresh"]
    assert sorted_rows(spark.table(f"chain.{CASE_TOTALS_TABLE}")) == [
        ("10.5,20.25", "North", 25)
    ]
    assert spark.table(f"chain.{HISTORY_TABLE}").count() == 2


def test_cli_ingests_reports_and_runs_sql(spark, folders):
    raw_dir, lake_dir, output_dir = folders
    path_args = ["--raw", raw_dir, "--lake", lake_dir]
    cli.main(
        [
            "backfill",
            *path_args,
            "--start",
            "2021-03-01",
            "--end",
            "2021-03-01",
            "--strict",
        ]
    )
    cli.main(["daily", *path_args, "--run-date", "2021-03-03"])
    statement = "SELECT diff FROM cases WHERE last_update >= :since"
    options = [
        "--view",
        "cases",
        "--parameters",
        "since=2021-03-03",
        "--result",
        output_dir,
    ]
    cli.main(["sql", "--lake", lake_dir, "--statement", statement, *options])
    assert sorted_rows(spark.read.parquet(output_dir)) == [(15,)]


def test_cli_daily_job_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily", "--raw", "raw", "--lake", "lake"])
    assert "--run-date" in capsys.readouterr().err
