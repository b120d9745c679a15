"""Test the nowcast backtest: targets, scoring and the absence of look-ahead leakage."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, to_date

from epitally.models.backtest import backtest_nowcast, score_backtest
from epitally.models.nowcast import nowcast_recent_cases
from epitally.queries.definitions import build_sql_definition
from epitally.queries.estimates import nowcast_backtest
from epitally.schema import REVISION_SCHEMA
from epitally.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows
from tests.feeds import (
    timestamp_at,
    make_daily_reports,
    make_dataframe,
    make_report,
    make_revision,
)

START_DATE = date(2021, 3, 1)


@pytest.fixture
def sample(spark, data_root):
    table_names = ("lake_reports", "report_revisions")
    return [read_table(spark, str(data_root / "sf0.001"), name) for name in table_names]


def test_targets_match_sql_and_nowcast_outperforms_baseline(spark, any_feed, tmp_path):
    backtest_df = nowcast_backtest(spark, any_feed, out=str(tmp_path))
    assert_matches_sql(
        backtest_df.select(backtest_df.columns[:5]),
        build_sql_definition("backtest_targets"),
        any_feed,
    )
    valid_intervals_df = backtest_df.filter(
        "0 <= lower AND lower <= estimate AND estimate <= upper"
    )
    assert valid_intervals_df.count() == backtest_df.count()
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert scores_df.count() == 2 * (7 + 1)
    baseline, nowcast = scores_df.filter("age_days IS NULL").orderBy("method").collect()
    if nowcast.n_rows >= 10_000:
        assert (
            nowcast.rmse <= 0.9 * baseline.rmse
            and nowcast.range_score <= 0.7 * baseline.range_score
        )
        assert 0.85 <= nowcast.coverage <= 0.95


def test_estimator_inputs_do_not_leak_future_data(sample):
    def echo_inputs(cells, settled):
        assert not {"latest", "final_cases"} & set(cells.columns)
        column_mapping = {"estimate": "awaited", "lower": "scale", "upper": "n_places"}
        return cells.withColumns(
            {name: col(column) for name, column in column_mapping.items()}
        )

    (reports_df, revisions_df), cutoff_date = sample, date(2021, 4, 10)
    full_df = backtest_nowcast(
        reports_df, revisions_df, START_DATE, date(2021, 5, 31), echo_inputs
    )
    reports_df = reports_df.filter(to_date("loaded_at") <= cutoff_date)
    revisions_df = revisions_df.filter(to_date("issued_at") <= cutoff_date)
    truncated_df = backtest_nowcast(
        reports_df, revisions_df, START_DATE, cutoff_date, echo_inputs
    )
    full_df = full_df.filter(col("as_of") <= cutoff_date)
    assert_same_rows(full_df.drop("final_cases"), truncated_df.drop("final_cases"))


def test_first_backtest_day_matches_live_nowcast(sample):
    backtest_df = backtest_nowcast(*sample, START_DATE, START_DATE).select(
        "country_region", "date", "estimate"
    )
    live_nowcast = nowcast_recent_cases(*sample, START_DATE, days=7)
    live_nowcast = set(
        sorted_rows(
            live_nowcast.select("country_region", "report_date", "nowcast_cases")
        )
    )
    assert live_nowcast and live_nowcast <= set(sorted_rows(backtest_df))


def test_custom_estimator_scores_match_hand_computed_values(spark):
    def predict_reported_plus_one(cells, settled):
        reported = col("reported")
        return cells.withColumns(
            {"estimate": reported + 1, "lower": reported, "upper": reported + 4}
        )

    as_of = date(2021, 3, 4)
    reports = [
        *make_daily_reports([10, ..., 19]),
        make_report("2021-03-02", 13, loaded_at=timestamp_at(date(2021, 3, 9))),
    ]
    revisions_df = make_dataframe(
        spark,
        [make_revision(1, "2021-03-20", make_report("2021-03-03", 20))],
        REVISION_SCHEMA,
    )
    backtest_df = backtest_nowcast(
        make_dataframe(spark, reports),
        revisions_df,
        as_of,
        as_of,
        predict_reported_plus_one,
        days=2,
    )
    assert sorted_rows(backtest_df.drop("as_of", "country_region")) == [
        (date(2021, 3, 2), 0, 3, 1, 0, 4),
        (date(2021, 3, 3), 9, 7, 10, 9, 13),
    ]
    scores = (
        score_backtest(backtest_df)
        .filter("method = 'nowcast' AND age_days IS NULL")
        .first()
    )
    rmse = math.hypot(math.log(2 / 4), math.log(11 / 8)) / math.sqrt(2)
    interval_score = (math.log(5) + math.log(14 / 10) + 20 * math.log(10 / 8)) / 2
    assert scores[2:] == pytest.approx((2, rmse, interval_score, 0.5))
