"""Tests for the case history and dashboard datasets, using a small hand-verified series."""

from datetime import date, datetime

import pytest

from epitally.operators import serving
from epitally.functions.dates import calendar_days
from epitally.operators.history import (
    cumulative_to_increment,
    full_history,
    project_observations,
)
from epitally.plans.stored_history import StoredHistory
from epitally.sources.tables import read_table
from tests.compare import assert_same_rows, physical_plan, sorted_rows
from tests.feeds import INT_MAX, make_dataframe, make_report, parquet_file_mtimes

AS_OF = date(2021, 7, 1)
# Province, country, timestamp, cumulative count, coordinates, and expected increment.
SERIES = [
    ("North", "Avalon", "2021-01-01 05:00", 100, (10.5, 20.25), 100),
    ("North", "Avalon", "2021-01-02 00:00", 110, (10.5, 20.25), 10),
    ("North", "Avalon", "2021-01-03 05:00", 105, (10.5, 20.25), -5),
    ("North", "Avalon", "2021-01-04 05:00", 105, (10.5, 20.25), 0),
    ("North", "Avalon", "2021-01-09 05:00", 120, (10.5, 20.25), 15),
    ("North", "Avalon", None, 999, (10.5, 20.25), None),
    (None, "Borea", "2021-03-01 05:00", 40, (-5.0, 30.0), 40),
    (None, "Borea", "2021-03-02 05:00", None, (-5.0, 30.0), None),
    (None, "Borea", "2021-03-03 05:00", 50, (-5.0, 30.0), None),
    (None, "Borea", "2021-07-02 05:00", 57, (-5.0, 30.0), 7),
    ("Ship", "Avalon", "2021-02-01 05:00", 7, (None, None), 7),
    ("Camp", "Borea", "2021-02-02 05:00", 30, (None, None), 23),
    ("East", "Avalon", "2021-04-01 05:00", 3, (1.5, None), 3),
    ("South", "Borea", "2021-04-02 05:00", 8, (None, 1.5), 5),
    ("West", "Avalon", "2020-12-01 05:00", 9, (2.5, 3.5), 9),
]


@pytest.fixture
def reports(spark):
    rows = (
        make_report(
            "2021-01-01",
            count,
            province_state=province,
            country_region=country,
            last_update=timestamp and datetime.fromisoformat(timestamp),
            lat=lat,
            long_=long_,
        )
        for province, country, timestamp, count, (lat, long_), _ in SERIES
    )
    return make_dataframe(spark, rows)


def test_computes_increment_for_each_timestamped_row(reports):
    expected = [(datetime.fromisoformat(row[2]), row[5]) for row in SERIES if row[2]]
    assert_same_rows(full_history(reports).select("last_update", "diff"), expected)


def test_totals_sum_positive_increments_since_cutoff(reports):
    assert sorted_rows(serving.recent_case_totals(full_history(reports), AS_OF)) == [
        ("", "Camp", 23),
        ("", "Ship", 7),
        ("-5.0,30.0", "Borea", 47),
        ("1.5", "East", 3),
        ("1.5", "South", 5),
        ("10.5,20.25", "North", 25),
    ]


def test_heatmap_excludes_incomplete_coordinates(reports):
    totals_df = serving.recent_case_totals(full_history(reports), AS_OF)
    assert sorted_rows(serving.case_heatmap(totals_df)) == [
        (-5.0, 30.0, 47),
        (10.5, 20.25, 25),
    ]


def test_location_filter_preserves_increments(reports):
    daily_df = serving.recent_daily_cases(full_history(reports), AS_OF)
    histogram_df = serving.daily_case_histogram(daily_df, AS_OF, location="South")
    assert sorted_rows(histogram_df) == [("South", date(2021, 4, 2), 5)]
    incidence_df = serving.current_incidence(reports, location="Camp")
    assert sorted_rows(incidence_df.select("province_state", "diff")) == [("Camp", 23)]


def test_first_increment_is_null_when_default_is_none(spark):
    df = make_dataframe(
        spark, [make_report("2021-01-01", 10), make_report("2021-01-02", 15)]
    )
    increments_df = cumulative_to_increment(project_observations(df), default=None)
    assert sorted_rows(increments_df.select("confirmed", "diff")) == [
        (10, None),
        (15, 5),
    ]


def test_timestamp_tie_assigns_increment_to_earlier_report(spark):
    timestamp = datetime(2021, 1, 9, 5)
    rows = [
        make_report(day, 120, last_update=timestamp)
        for day in ("2021-01-10", "2021-01-09")
    ]
    increments_df = cumulative_to_increment(
        project_observations(make_dataframe(spark, rows))
    )
    assert [
        diff for _, diff in sorted_rows(increments_df.select("report_date", "diff"))
    ] == [120, 0]


def test_increment_is_null_on_overflow(spark):
    df = make_dataframe(
        spark, [make_report("2021-01-01", -5), make_report("2021-01-02", INT_MAX)]
    )
    assert sorted_rows(full_history(df).select("confirmed", "diff")) == [
        (-5, -5),
        (INT_MAX, None),
    ]


@pytest.mark.usefixtures("tiny_segments")
def test_history_uses_column_pruned_sample_then_one_scan_and_one_shuffle(
    spark, data_root, monkeypatch
):
    lake_df = read_table(spark, data_root / "sf0.001", "lake_reports")
    samples = []
    to_arrow = type(lake_df).toArrow
    monkeypatch.setattr(
        type(lake_df), "toArrow", lambda df: samples.append(df) or to_arrow(df)
    )
    monkeypatch.setattr(
        type(lake_df), "count", lambda df: pytest.fail("The lake was counted")
    )
    plan = physical_plan(full_history(lake_df))
    (sample_plan,) = map(physical_plan, samples)
    assert not any(
        name in sample_plan for name in ("deaths", "incident_rate", "fatality")
    )
    assert "_segment" in plan
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(last_update)]" in plan
    assert "loaded_at" not in plan


@pytest.mark.usefixtures("tiny_segments")
def test_incremental_update_matches_full_rebuild(spark, hostile_feed, tmp_path):
    lake_df = read_table(spark, hostile_feed, "lake_reports")
    first_df, second_df = lake_df.randomSplit([2.0, 1.0], seed=5)
    history = StoredHistory(spark, str(tmp_path))
    history.rebuild(first_df)
    history.add(second_df)
    assert_same_rows(history.read(), full_history(lake_df))

    mtimes_before = parquet_file_mtimes(tmp_path)
    assert (
        history.add(second_df.repartition(3)).isEmpty()
        and history.add(first_df).isEmpty()
    )
    assert parquet_file_mtimes(tmp_path) == mtimes_before


def test_stores_new_row_with_existing_load_timestamp(spark, tmp_path):
    history = StoredHistory(spark, str(tmp_path))
    loaded_at = datetime(2021, 4, 1)
    history.add(
        make_dataframe(spark, [make_report("2021-03-20", 30, loaded_at=loaded_at)])
    )
    changes_df = history.add(
        make_dataframe(spark, [make_report("2021-03-01", 10, loaded_at=loaded_at)])
    )
    actual_df = changes_df.select("confirmed", "diff", "copies_change")
    assert sorted_rows(actual_df) == [(10, 10, 1), (30, 20, 1), (30, 30, -1)]
    assert sorted_rows(history.read().select("confirmed", "diff")) == [
        (10, 10),
        (30, 20),
    ]


def test_incremental_update_reads_only_affected_week_partitions(spark, tmp_path):
    days = calendar_days(date(2021, 2, 28), date(2021, 3, 30))
    rows = [
        make_report(day, n * n, lat=lat)
        for n, day in enumerate(days)
        for lat in (1.0, 2.0)
    ]
    # The March 13 report has a Sunday timestamp, so the next row falls in the next week's partition.
    late_rows = [row for row in rows if row["report_date"] == date(2021, 3, 13)]
    history = StoredHistory(spark, str(tmp_path))
    history.rebuild(
        make_dataframe(spark, [row for row in rows if row not in late_rows])
    )

    unaffected_files = {
        path: path.read_bytes()
        for path in (tmp_path / "rows").rglob("*.parquet")
        if path.parent.name not in ("week=2021-03-08", "week=2021-03-15")
    }
    for path in unaffected_files:
        path.write_bytes(
            b"made-up damage, which would fail any job that opened the file"
        )
    assert history.add(make_dataframe(spark, late_rows)).count() == 6
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert len(unaffected_files) == 3
    assert_same_rows(history.read(), full_history(make_dataframe(spark, rows)))


def test_add_filters_returned_changes_but_stores_all_rows(spark, tmp_path):
    existing_rows = [make_report("2021-03-02", 20), make_report("2021-03-20", 50)]
    late_rows = [make_report("2021-03-01", 5), make_report("2021-03-19", 45)]
    history = StoredHistory(spark, str(tmp_path))
    history.rebuild(make_dataframe(spark, existing_rows))
    changes_df = history.add(
        make_dataframe(spark, late_rows),
        "late",
        date(2021, 3, 21),
        ["confirmed", "diff"],
    )
    assert sorted_rows(changes_df) == [(45, 25, 1), (50, 5, 1), (50, 30, -1)]
    assert_same_rows(
        history.read(), full_history(make_dataframe(spark, existing_rows + late_rows))
    )
