"""Tests that lake maintenance jobs are crash-safe and idempotent."""

from datetime import date

import pytest
from pyspark.sql.functions import day, lit

from epitally.operators.history import full_history
from epitally.plans import maintenance
from epitally.plans.quarantine import quarantine_bad_lines
from epitally.queries.definitions import build_sql_definition
from epitally.queries.inputs import load_deliveries
from epitally.schema import REVISION_SCHEMA
from epitally.sources.files import FileSystem
from epitally.sources.lake import Lake
from epitally.sources.tables import table_path
from tests.compare import assert_same_rows, sorted_rows, run_sql
from tests.feeds import (
    make_dataframe,
    make_report,
    make_revision,
    parquet_file_mtimes,
    table,
)

MERGED_ROWS = [(1, "North", 1), (2, "North", 20), (2, "South", 3)]


@pytest.fixture
def lake(spark, tmp_path):
    rows = [
        make_report("2021-03-01", 1),
        *[make_report("2021-03-02", 2)] * 2,
        make_report("2021-03-02", 3, province_state="South"),
        make_report("2021-03-03", 4),
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.overwrite(make_dataframe(spark, rows))
    return lake


@pytest.fixture
def revisions(spark):
    rows = [
        make_revision(1, "2021-04-01", make_report("2021-03-02", 20)),
        make_revision(2, "2021-04-01", make_report("2021-03-03", 0), withdrawn=True),
    ]
    return make_dataframe(spark, rows, REVISION_SCHEMA)


def content(lake):
    return sorted_rows(
        lake.read().select(day("report_date"), "province_state", "confirmed")
    )


def test_merge_is_idempotent_and_skips_unaffected_partitions(
    spark, lake, revisions, tmp_path
):
    unaffected_partition = (
        tmp_path / "lake" / "report_year=2021" / "report_date=2021-03-01"
    )
    mtimes_before = parquet_file_mtimes(unaffected_partition)
    for _ in range(2):
        maintenance.merge_revisions(spark, lake.root, revisions)
        assert content(lake) == MERGED_ROWS
    assert parquet_file_mtimes(unaffected_partition) == mtimes_before
    assert not parquet_file_mtimes(tmp_path / "lake" / "_rewrites")


@pytest.mark.parametrize("crash_on", ["2021-03-02", "2021-03-03", "_finished"])
def test_merge_recovers_all_rows_after_crash_during_partition_swap(
    spark, lake, revisions, monkeypatch, crash_on
):
    original_rename = FileSystem.rename

    def failing_rename(fs, source, target):
        """Fail after moving a partition out of the lake, or just before marking the rewrite finished."""
        if not target.endswith("_finished"):
            original_rename(fs, source, target)
        if target.endswith(crash_on):
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "rename", failing_rename)
        maintenance.merge_revisions(spark, lake.root, revisions)
    assert ((2, "South", 3) not in content(lake)) == crash_on.endswith("03-02")
    with pytest.raises(RuntimeError, match="must be run again"):
        Lake.existing(spark, lake.root)

    lake.finish_rewrites()
    assert content(Lake.existing(spark, lake.root)) == MERGED_ROWS
    maintenance.merge_revisions(spark, lake.root, revisions)
    assert content(lake) == MERGED_ROWS


def test_merge_writes_once_and_backs_up_replaced_partitions(
    spark, lake, revisions, tmp_path, monkeypatch
):
    write_calls, original_write = [], Lake._write
    monkeypatch.setattr(
        Lake, "_write", lambda *args: write_calls.append(args) or original_write(*args)
    )
    maintenance.merge_revisions(spark, lake.root, revisions)
    assert len(write_calls) == 1
    (backup_path,) = (tmp_path / "lake" / "_replaced").iterdir()
    assert [row[2] for row in content(Lake(spark, str(backup_path)))] == [2, 2, 3, 4]


def test_compaction_is_idempotent(spark, lake, tmp_path):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    maintenance.compact_lake(spark, lake.root, first_path)
    maintenance.compact_lake(spark, first_path, second_path)
    copies_df = Lake(spark, second_path).read().select("confirmed", "copies")
    assert sorted_rows(copies_df) == [(1, 1), (2, 2), (3, 1), (4, 1)]
    assert len(parquet_file_mtimes(tmp_path / "twice")) == 3


def test_compaction_raises_on_row_mismatch(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(
        maintenance, "collapse_copies", lambda df: df.replace("South", "North")
    )
    with pytest.raises(maintenance.RowMismatchError):
        maintenance.compact_lake(spark, lake.root, str(tmp_path / "compacted"))


@pytest.mark.parametrize("target", ["lake", "lake/", "lake/inner", "."])
def test_rejects_overlapping_source_and_target_paths(spark, lake, tmp_path, target):
    with pytest.raises(ValueError, match="must lie apart"):
        maintenance.compact_lake(spark, lake.root, f"{tmp_path}/{target}")


def test_retention_preserves_increments_of_retained_rows(spark, hostile_feed, tmp_path):
    source_path = table_path(hostile_feed, "lake_reports")
    first_path = tmp_path / "1"
    second_path = tmp_path / "2"
    maintenance.expire_lake(spark, source_path, str(first_path), date(2021, 7, 1))
    maintenance.expire_lake(spark, str(first_path), str(second_path), date(2021, 7, 1))
    retained_df = Lake(spark, str(second_path)).read()
    assert_same_rows(retained_df, Lake(spark, str(first_path)).read())
    retention_filter = "last_update >= timestamp_ntz '2021-06-01'"
    expected_df = full_history(spark.read.parquet(source_path)).filter(retention_filter)
    assert_same_rows(full_history(retained_df).filter(retention_filter), expected_df)


def test_relabelling_preserves_all_rows(spark, lake, tmp_path):
    renames_df = table(
        spark, [("Avalon", "B"), ("B", "C")], "old_name string, new_name string"
    )
    maintenance.relabel_countries(spark, lake.root, str(tmp_path / "new"), renames_df)
    expected_df = lake.read().withColumn("country_region", lit("C"))
    assert_same_rows(Lake(spark, str(tmp_path / "new")).read(), expected_df)


def test_every_current_line_is_either_quarantined_or_accepted(
    spark, hostile_feed, tmp_path
):
    accepted_df, quarantined_df = quarantine_bad_lines(
        *load_deliveries(spark, hostile_feed), str(tmp_path)
    )
    stored_ids_df = (
        quarantined_df.select("line_id").distinct().union(accepted_df.select("line_id"))
    )
    expected_sql = f"SELECT line_id FROM ({build_sql_definition('conformed_lines')}) WHERE is_current"
    assert_same_rows(stored_ids_df, run_sql(expected_sql, hostile_feed))
    assert (tmp_path / "verdict=accepted").is_dir() and (
        tmp_path / "verdict=quarantined"
    ).is_dir()
