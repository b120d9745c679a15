"""Tests that the development triangle keeps rows per task bounded as the lake grows."""

from datetime import date

from pyspark.sql.functions import spark_partition_id

from epitally.models.triangle import (
    ROWS_PER_TASK_SETTING,
    build_count_versions,
    build_development_triangle,
)
from epitally.schema import REVISION_SCHEMA
from epitally.session import session_settings
from tests.compare import physical_plan, sorted_rows
from tests.feeds import make_daily_reports, make_dataframe, make_report

AS_OF = date(2021, 4, 1)


def test_partition_size_stays_bounded_as_lake_grows(spark):
    for n_places in (200, 800):
        lake_df = make_dataframe(
            spark,
            [
                row
                for n in range(n_places)
                for row in make_daily_reports(range(5), lat=n / 10)
            ],
        )
        with session_settings(spark, {ROWS_PER_TASK_SETTING: "200"}):
            versions_df = build_count_versions(
                lake_df, make_dataframe(spark, [], REVISION_SCHEMA), AS_OF
            )
        partition_ids = (
            versions_df.withColumn("task", spark_partition_id()).toPandas().task
        )
        assert len(partition_ids) == 5 * n_places
        assert partition_ids.value_counts().max() <= 2 * 200


def test_signed_zero_coordinates_map_to_same_place(spark):
    lake_df = make_dataframe(
        spark,
        [
            make_report("2021-03-01", 10, lat=0.0),
            make_report("2021-03-02", 14, lat=-0.0),
        ],
    )
    triangle_df = build_development_triangle(
        lake_df, make_dataframe(spark, [], REVISION_SCHEMA), AS_OF, max_age=1
    )
    actual_df = triangle_df.where("reported > 0").select("report_date", "reported")
    assert sorted_rows(actual_df) == [(date(2021, 3, 2), 4)]


def test_daily_windows_reuse_sort_order(spark):
    lake_df = make_dataframe(spark, make_daily_reports([1, 2]))
    revisions_df = make_dataframe(spark, [], REVISION_SCHEMA)
    plan_lines = physical_plan(
        build_development_triangle(lake_df, revisions_df, AS_OF, max_age=2)
    ).splitlines()
    assert (
        sum(
            "- Sort [" in plan_line and "long_" in plan_line for plan_line in plan_lines
        )
        <= 2 + 5
    )
