"""Tests for the models, using held-out weeks and synthetic curves with known ground truth."""

import math
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from epitally.analytics.daily import daily_place_series
from epitally.analytics.steady import smooth_daily_cases
from epitally.models import forecast, nowcast, shapes
from epitally.models.reproduction import reproduction_number, compute_serial_interval
from epitally.models.trend_changes import detect_trend_changes, smooth_weekly_cases
from epitally.queries import estimates
from epitally.queries.definitions import build_sql_definition
from epitally.schema import PLACE_KEY, REVISION_SCHEMA
from epitally.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows, run_sql
from tests.feeds import timestamp_at, make_dataframe, make_report, make_revision

START = date(2021, 1, 1)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def test_forecast_outperforms_naive_baseline(spark, sample, tmp_path):
    predictions_df = estimates.forecast_next_week(spark, sample, folder=str(tmp_path))
    assert_matches_sql(
        predictions_df.drop("forecast"),
        build_sql_definition("forecast_examples"),
        sample,
    )
    labelled_pdf = predictions_df.toPandas().dropna(subset="actual")

    def rmsle(predicted):
        return math.sqrt(
            ((np.log1p(predicted) - np.log1p(labelled_pdf.actual)) ** 2).mean()
        )

    assert len(labelled_pdf) >= 1000
    assert rmsle(labelled_pdf.forecast) < 0.92 * rmsle(labelled_pdf.cases)
    backtest = spark.read.parquet(f"{tmp_path}/backtest").first()
    assert backtest.model_error == pytest.approx(rmsle(labelled_pdf.forecast))


def test_surge_classifier_exceeds_auc_threshold(spark, sample, tmp_path):
    predictions_df = estimates.predict_surge(spark, sample, folder=str(tmp_path))
    assert_matches_sql(
        predictions_df.drop("probability"),
        build_sql_definition("surge_examples"),
        sample,
    )
    labelled_pdf = predictions_df.where("surged IS NOT NULL").toPandas()
    pos_scores = labelled_pdf.probability[labelled_pdf.surged]
    neg_scores = labelled_pdf.probability[~labelled_pdf.surged]
    auc = (pos_scores.to_numpy()[:, None] > neg_scores.to_numpy()).mean()
    assert auc > 0.75
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_forecast_does_not_leak_future_data(spark, sample, tmp_path):
    reports_df = read_table(spark, sample, "lake_reports").where("confirmed >= 0")
    cutoff = estimates.TRAINING_END
    masked_confirmed = when(col("report_date") > cutoff, 0).otherwise(col("confirmed"))
    forecasts = []
    for input_df in (reports_df, reports_df.withColumn("confirmed", masked_confirmed)):
        forecast.train_forecast(input_df, cutoff, str(tmp_path / "model"))
        predictions_df = forecast.forecast_next_week(
            input_df, cutoff, str(tmp_path / "model")
        )
        forecasts.append(
            [
                row[-1]
                for row in sorted_rows(predictions_df.where(col("week_end") == cutoff))
            ]
        )
    assert forecasts[0] and forecasts[0] == pytest.approx(forecasts[1])


def test_predictions_stay_in_range_on_sparse_noisy_data(spark, hostile_feed):
    predictions_df = estimates.forecast_next_week(spark, hostile_feed)
    assert_matches_sql(
        predictions_df.drop("forecast"),
        build_sql_definition("forecast_examples"),
        hostile_feed,
    )
    assert all(0 <= row[-1] < math.inf for row in sorted_rows(predictions_df))
    predictions_df = estimates.predict_surge(spark, hostile_feed)
    assert_matches_sql(
        predictions_df.drop("probability"),
        build_sql_definition("surge_examples"),
        hostile_feed,
    )
    assert all(0 <= row[-1] <= 1 for row in sorted_rows(predictions_df))


def test_clusters_are_compact_and_converged(spark, sample):
    series_df = daily_place_series(read_table(spark, sample, "lake_reports"))
    clustered_df = shapes.cluster_shapes(shapes.compute_curve_shapes(series_df, START))
    clustered_pdf = clustered_df.toPandas()
    points = np.stack(clustered_pdf["shape"])
    labels = clustered_pdf.cluster.to_numpy()
    _, sizes, centres = map(
        np.array, zip(*sorted_rows(shapes.compute_cluster_centres(clustered_df)))
    )
    assert list(sizes) == list(np.bincount(labels)) and len(sizes) == 6
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances.min(axis=1).sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_every_place_with_a_curve_shape_is_clustered(spark, any_feed):
    clustered_df = estimates.cluster_curve_shapes(spark, any_feed)
    assert_matches_sql(
        clustered_df.drop("cluster"), build_sql_definition("shaped_places"), any_feed
    )


def test_nowcast_accuracy_and_coverage_on_held_out_days(spark, sample):
    reports_df = read_table(spark, sample, "lake_reports")
    revisions_df = read_table(spark, sample, "report_revisions")
    final_df = spark.createDataFrame(
        run_sql(build_sql_definition("final_country_cases"), sample)
    )
    first_df, second_df = (
        nowcast.nowcast_recent_cases(reports_df, revisions_df, as_of)
        for as_of in (date(2021, 3, 18), date(2021, 4, 28))
    )
    daily_pdf = (
        first_df.union(second_df)
        .join(final_df, ["country_region", "report_date"])
        .toPandas()
    )
    assert daily_pdf.nowcast_cases.between(
        daily_pdf.low_cases, daily_pdf.high_cases
    ).all()
    assert (
        0.85
        < daily_pdf.latest.between(daily_pdf.low_cases, daily_pdf.high_cases).mean()
        < 0.98
    )
    recent_log_pdf = np.log1p(
        daily_pdf[daily_pdf.age_days == 1][
            ["latest", "nowcast_cases", "reported_cases"]
        ]
    )
    errors = recent_log_pdf.sub(recent_log_pdf.latest, axis=0).abs().mean()
    assert errors.nowcast_cases < 0.7 * errors.reported_cases


def test_triangle_latest_values_match_merged_lake_increments(spark, any_feed):
    tables = [
        read_table(spark, any_feed, name)
        for name in ("lake_reports", "report_revisions")
    ]
    triangle_df = nowcast.build_development_triangle(
        *tables, date(2030, 1, 1), max_age=1
    )
    final_rows = sorted_rows(
        run_sql(build_sql_definition("final_country_cases"), any_feed)
    )
    latest_df = triangle_df.where("latest > 0").select(
        "country_region", "report_date", "latest"
    )
    assert sorted_rows(latest_df) == [row for row in final_rows if row[2]]


def test_nowcast_counts_cases_after_long_reporting_gap(spark):
    days = [START + timedelta(days=n) for n in range(200)]
    rows = [make_report(day, 10 * n) for n, day in enumerate(days)]
    rows += [
        make_report(days[n], count, lat=1.0) for n, count in ((183, 100), (199, 1600))
    ]
    rows += [make_report(days[n], count, lat=2.0) for n, count in ((0, 1), (199, 8))]
    nowcast_df = nowcast.nowcast_recent_cases(
        make_dataframe(spark, rows),
        make_dataframe(spark, [], REVISION_SCHEMA),
        days[-1] + timedelta(days=1),
        days=2,
    )
    assert sorted_rows(nowcast_df.select("age_days", "reported_cases")) == [
        (1, 1517),
        (2, 10),
    ]


def test_nowcast_corrects_for_consistent_reporting_delay(spark):
    days = [START + timedelta(days=n) for n in range(70)]
    on_time_rows = [make_report(day, 10 * n) for n, day in enumerate(days)]
    late_rows = [
        make_report(day, 30 * n, lat=None, loaded_at=timestamp_at(day, 78))
        for n, day in enumerate(days)
    ]
    future_revisions = [make_revision(1, "2021-12-01", make_report(days[-1], 10**6))]
    nowcast_df = nowcast.nowcast_recent_cases(
        make_dataframe(spark, on_time_rows + late_rows),
        make_dataframe(spark, future_revisions, REVISION_SCHEMA),
        as_of=days[-1] + timedelta(days=1),
        days=3,
    )
    actual_df = nowcast_df.select("age_days", "reported_cases", "nowcast_cases")
    assert sorted_rows(actual_df) == [(1, 10, 40), (2, 10, 40), (3, 40, 40)]


def test_triangle_reflects_late_rows_revisions_and_withdrawals(spark):
    rows = [
        make_report("2021-03-01", 100),
        make_report("2021-03-02", 110, loaded_at=timestamp_at(date(2021, 3, 5))),
        make_report("2021-03-03", 125),
    ]
    revisions = [
        make_revision(1, "2021-03-06", make_report("2021-03-03", 130)),
        make_revision(2, "2021-03-07", make_report("2021-03-02", 0), withdrawn=True),
    ]
    triangle_df = nowcast.build_development_triangle(
        make_dataframe(spark, rows),
        make_dataframe(spark, revisions, REVISION_SCHEMA),
        date(2021, 3, 7),
        max_age=14,
    )
    actual_df = triangle_df.where("report_date = '2021-03-03'").select(
        "age_days", "reported", "latest"
    )
    assert sorted_rows(actual_df) == [
        (1, 25, 30),
        (2, 15, 30),
        (3, 20, 30),
        (4, 30, 30),
    ]


def test_detects_trend_changes_and_ignores_reporting_artifacts(spark):
    rng = np.random.default_rng(4)
    day = np.arange(200)
    steady = 200 * np.exp(0.005 * day)
    peak = 2000 * np.exp(-0.04 * abs(day - 100))

    def make_series(
        name, daily_rate, report_days=day, offset=0, update_days=day, count_days=day
    ):
        totals = (np.cumsum(rng.poisson(daily_rate)) + offset)[update_days][count_days]
        return [
            make_report(
                START + timedelta(days=int(n)),
                int(totals[n]),
                province_state=name,
                last_update=timestamp_at(START, 24 * int(update_days[n])),
            )
            for n in report_days
        ]

    rows = [
        *make_series("peak", peak),
        *make_series("peak, reported weekly", peak, report_days=day[::7]),
        *make_series("trough", 50 * np.exp(0.04 * abs(day - 100))),
        *make_series("turns weekly", steady, report_days=[*day[:100], *day[100::7]]),
        *make_series("pauses", steady, report_days=[*day[:90], *day[115:]]),
        *make_series(
            "goes stale",
            steady,
            update_days=np.where((day > 90) & (day < 115), 90, day),
        ),
        *make_series("rests on weekends", steady * (day % 7 < 5)),
        *make_series("dumps a backlog", steady, offset=9000 * (day >= 100)),
        *make_series("corrects downwards", steady, offset=-9000 * (day >= 100)),
        *make_series("slips a digit", steady, offset=250_000 * (day == 100)),
        *make_series("counts more kinds of cases", steady * np.where(day < 100, 1, 2)),
        *make_series("peak, counted weekly", peak, count_days=day - day % 7),
        *make_series("peak, counted twice a week", peak, count_days=day - day % 7 % 4),
        *make_series(
            "freezes", steady, count_days=np.where((day > 90) & (day < 115), 90, day)
        ),
        *make_series("freezes for good", steady, count_days=np.minimum(day, 100)),
        *make_series(
            "pauses in a boom",
            9 * np.exp(0.04 * day),
            report_days=[*day[:90], *day[130:]],
        ),
    ]
    changes_df = detect_trend_changes(make_dataframe(spark, rows))
    actual = sorted_rows(changes_df.select("province_state", "kind", "change_date"))
    assert [row[:2] for row in actual] == [
        ("peak", "peaked"),
        ("peak, counted twice a week", "peaked"),
        ("peak, counted weekly", "peaked"),
        ("peak, reported weekly", "peaked"),
        ("trough", "rebounded"),
    ]
    assert all(abs((row[2] - START).days - 100) <= 3 for row in actual)
    weekly_df = smooth_weekly_cases(make_dataframe(spark, rows)).where(
        "province_state LIKE 'peak%'"
    )
    day_70_cases = (
        weekly_df.where(col("date") == START + timedelta(days=70)).toPandas().cases
    )
    assert list(day_70_cases) == pytest.approx([peak[67:74].sum()] * 4, rel=0.05)


def test_trend_changes_are_consistent_with_sample_feed_counts(spark, sample):
    changes_pdf = estimates.detect_trend_changes(spark, sample).toPandas()
    daily_rows = sorted_rows(run_sql(build_sql_definition("spread_gap_cases"), sample))
    totals = {row[:5]: row[-2] for row in daily_rows}

    def is_accelerating(change):
        place_key = [
            None if value != value else value for value in change[: len(PLACE_KEY)]
        ]
        dates = [change.change_date + timedelta(days=n) for n in (-21, -7, 7, 21)]
        before, around, after = np.diff([totals[(*place_key, day)] for day in dates])
        return before * after > around**2

    growth_increased = (
        changes_pdf.weekly_factor_after > changes_pdf.weekly_factor_before
    )
    assert len(changes_pdf) > 100
    assert (
        growth_increased
        == list(map(is_accelerating, changes_pdf.itertuples(index=False)))
    ).mean() > 0.9


def test_smoothing_preserves_case_totals(spark, any_feed):
    smoothed_df = smooth_daily_cases(read_table(spark, any_feed, "lake_reports"))
    total_cases = F.round(F.sum(zeroifnull("cases") + col("undated_cases")))
    expected = []
    daily_rows = sorted_rows(
        run_sql(build_sql_definition("spread_gap_cases"), any_feed)
    )
    for place_key, group in groupby(daily_rows, key=lambda row: row[:4]):
        daily_cases = [row[-1] for row in group]
        expected.append((*place_key, len(daily_cases), sum(daily_cases), 0))
    actual_df = smoothed_df.groupBy(*PLACE_KEY).agg(
        F.count("*"), total_cases, count_if(col("cases") < 0)
    )
    assert_same_rows(actual_df, expected)


def test_smoothed_cases_match_hand_computed_values(spark):
    curves = {
        "dump": [0, 5, 10, 15, 120, 125, 130, 135],
        "correction": [50, 55, 60, 65, 30, 35, 40, 45],
        "frozen": [0, 5, 10, 10, 10, 25, 30, 30],
        "quiet": [7, 7, 7, 7, 7, 12, 17, 22],
    }
    rows = [
        make_report(START + timedelta(days=n), count, province_state=name)
        for name, counts in curves.items()
        for n, count in enumerate(counts)
    ]
    smoothed_pdf = (
        smooth_daily_cases(make_dataframe(spark, rows))
        .orderBy("date")
        .toPandas()
        .fillna(-1)
    )
    by_province = smoothed_pdf.groupby("province_state")
    assert by_province.cases.apply(list).to_dict() == {
        "dump": [-1, 5, 5, 5, 5, 5, 5, 5],
        "correction": [-1, 5, 5, 5, 5, 5, 5, 5],
        "frozen": [-1, 5, 5, 5, 5, 5, 5, -1],
        "quiet": [-1, 0, 0, 0, 0, 5, 5, 5],
    }
    undated_totals = by_province.undated_cases.sum().to_dict()
    assert undated_totals == {"dump": 100, "correction": -40, "frozen": 0, "quiet": 0}


def test_reproduction_number_of_flat_curve_is_robust_to_anomalies(spark):
    day = np.arange(120)
    totals = 5000 + np.cumsum(np.random.default_rng(1).poisson(400, len(day)))
    curves = {
        "tenfold day": totals * np.where(day == 60, 10, 1),
        "zero day": totals * (day != 60),
        "two tenfold days": totals * np.where(day // 2 == 30, 10, 1),
        "tenfold last day": totals * np.where(day == 119, 10, 1),
        "dump": totals + 30_000 * (day >= 60),
        "correction": totals - 9000 * (day >= 60),
        "frozen": totals[np.where((day > 50) & (day < 75), 50, day)],
        "weekly": totals[day - day % 7],
    }
    rows = [
        make_report(START + timedelta(days=n), int(count), province_state=name)
        for name, counts in curves.items()
        for n, count in enumerate(counts)
    ]
    rt_values = (
        reproduction_number(make_dataframe(spark, rows)).toPandas().reproduction_number
    )
    assert len(rt_values) == 100 * len(curves)
    assert rt_values.between(0.9, 1.1).all()


def test_long_reporting_gap_does_not_inflate_reproduction_number(spark):
    rows = [make_report(START + timedelta(days=n), 3 * n) for n in range(30)]
    rows.append(make_report(START + timedelta(days=200), 50_000))
    assert (
        reproduction_number(make_dataframe(spark, rows))
        .toPandas()
        .reproduction_number.max()
        < 1.3
    )
    assert smooth_daily_cases(
        make_dataframe(spark, rows)
    ).toPandas().cases.sum() == pytest.approx(50_000)


def test_reproduction_number_under_exponential_growth(spark):
    growth_rate = 0.05
    rows = [
        make_report(START + timedelta(days=n), round(1e5 * math.exp(growth_rate * n)))
        for n in range(60)
    ]
    weights = np.array(compute_serial_interval())
    expected = 1 / (weights * np.exp(-growth_rate * np.arange(1, 15))).sum()
    actual = sorted_rows(reproduction_number(make_dataframe(spark, rows)))
    assert len(actual) == 60 - 20
    for *_, rt, low, high in actual:
        assert rt == pytest.approx(expected, rel=1e-3)
        assert low < expected < high < 1.02 * low


def test_reproduction_numbers_match_reference_convolution(spark, hostile_feed):
    expected = []
    daily_rows = sorted_rows(
        smooth_daily_cases(read_table(spark, hostile_feed, "lake_reports"))
    )
    for place_key, group in groupby(daily_rows, key=lambda row: row[:4]):
        first, *rest = (row[4:6] for row in group)
        dates, cases = zip((first[0], 0), *(row for row in rest if row[1] is not None))
        infectiousness = np.convolve(cases, [0, *compute_serial_interval()])
        for n in range(20, len(dates)):
            week_cases = sum(cases[n - 6 : n + 1])
            week_infectiousness = infectiousness[n - 6 : n + 1].sum()
            if week_infectiousness >= 12:
                rt = (week_cases + 1) / (week_infectiousness + 0.2)
                expected.append(
                    (*place_key, dates[n], pytest.approx(week_cases, abs=0.501), rt)
                )
    actual_df = estimates.reproduction_number(spark, hostile_feed)
    assert_same_rows(actual_df.drop("low", "high"), expected)
