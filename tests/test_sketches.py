"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from epitally.analytics.sketches import (
    QUANTILES,
    active_places,
    heavy_hitter_locations,
    place_sketches,
)
from epitally.queries import estimates
from epitally.queries.definitions import build_sql_definition
from tests.compare import sorted_rows, run_sql


def test_approx_active_places_within_error_bounds(spark, any_feed):
    estimated = sorted_rows(estimates.approx_active_places(spark, any_feed))
    exact = sorted_rows(run_sql(build_sql_definition("exact_active_places"), any_feed))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_place_sketches_merge_at_high_cardinality(spark):
    reports_df = spark.range(200_000).selectExpr(
        "'Avalon' AS country_region",
        "string(id % 150000) AS province_state",
        "double(NULL) AS lat",
        "double(NULL) AS long_",
        "date '2021-01-01' + int(id / 100000) * 27 AS report_date",
    )
    first_row, second_row = sorted_rows(active_places(place_sketches(reports_df)))
    assert first_row[2:] == pytest.approx((100_000, 100_000), rel=0.03)
    assert second_row[2:] == pytest.approx((100_000, 150_000), rel=0.03)


def test_approx_case_quantiles_within_rank_error_bounds(spark, any_feed):
    increments_sql = f"""
        SELECT date_trunc('month', last_update)::DATE, list(diff ORDER BY diff)
        FROM ({build_sql_definition("full_history")}) WHERE diff > 0 GROUP BY ALL
    """
    increments_by_month = dict(sorted_rows(run_sql(increments_sql, any_feed)))
    estimated = sorted_rows(estimates.approx_case_quantiles(spark, any_feed))
    assert [row[:2] for row in estimated] == [
        (month, len(values)) for month, values in increments_by_month.items()
    ]
    for month, n_values, *quantile_values in estimated:
        for probability, value in zip(QUANTILES.values(), quantile_values):
            assert value in increments_by_month[month]
            assert (
                bisect_left(increments_by_month[month], value)
                <= (probability + 0.005) * n_values + 1
            )
            assert (
                bisect_right(increments_by_month[month], value)
                >= (probability - 0.005) * n_values - 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    daily_df = spark.range(100_000).selectExpr(
        "'1.0,2.0' AS coordinates",
        "nullif(string(id), '0') AS province_state",
        "CASE id WHEN 0 THEN 5000 WHEN 1 THEN 600 WHEN 2 THEN 400 ELSE 1 END AS cases",
    )
    assert sorted_rows(heavy_hitter_locations(daily_df)) == [
        (None, 5000, 105_997),
        ("1", 600, 105_997),
    ]
