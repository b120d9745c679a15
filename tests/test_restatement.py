"""Tests for restating increments by week in one shuffle that also partitions them for writing."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from epitally.functions.dates import week_start
from epitally.operators.history import (
    HISTORY_COLUMNS,
    full_history,
    project_observations,
)
from epitally.operators.restatement import (
    compute_closing_counts,
    compute_opening_counts,
    restate_increments,
)
from epitally.operators.serving import compute_point_in_time_totals
from epitally.session import session_settings
from tests.compare import assert_same_rows, physical_plan, sorted_rows
from tests.feeds import timestamp_at, make_daily_reports, make_dataframe, make_report


@pytest.fixture
def lake(spark):
    counts = [1, 2, 4, 4, 3, None, 9, 12, *[...] * 14, 30, 31]
    return make_dataframe(
        spark,
        [
            row
            for n in range(12)
            for row in make_daily_reports(counts, lat=float(n % 10))
        ],
    )


def restate_lake(lake):
    df = project_observations(lake).withColumns(
        {
            "week": week_start("last_update"),
            "is_new": lit(True),
            "diff": lit(None).cast("int"),
        }
    )
    closing_df = compute_closing_counts(df)
    return restate_increments(
        df, compute_opening_counts(closing_df.limit(0), closing_df).drop("is_reopened")
    )


def test_small_week_is_shuffled_to_single_partition(spark, lake):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        restated_pdf = (
            restate_lake(lake).withColumn("task", spark_partition_id()).toPandas()
        )
    assert set(restated_pdf.groupby("week").task.nunique()) == {1}


@pytest.mark.usefixtures("tiny_segments")
def test_segmented_restatement_matches_full_history(lake):
    assert_same_rows(restate_lake(lake).select(*HISTORY_COLUMNS), full_history(lake))


def test_point_in_time_totals_sort_only_required_columns(spark):
    first_run = date(2021, 3, 5)
    second_run = date(2021, 3, 9)
    rows = [
        *make_daily_reports([10, 15], deaths=2),
        make_report("2021-03-02", 15, deaths=1, loaded_at=timestamp_at(second_run)),
    ]
    observations_df = project_observations(
        make_dataframe(spark, rows), keep=["loaded_at"]
    )
    totals_df = compute_point_in_time_totals(observations_df, [first_run, second_run])
    assert not any(
        "deaths" in plan_line
        for plan_line in physical_plan(totals_df).split("\n")
        if "Sort" in plan_line
    )
    assert sorted_rows(totals_df.select("run_date", "monthly_cases")) == [
        (first_run, 15),
        (second_run, 15),
    ]
