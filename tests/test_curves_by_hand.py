"""Test each curve and rate query on small synthetic inputs against hand-computed values."""

import math
from datetime import date, datetime
from itertools import accumulate

from tests.compare import assert_same_rows
from tests.feeds import (
    HEADER,
    INT_MAX,
    make_daily_reports,
    make_delivery_tables,
    line,
    make_report,
)


def test_compute_place_increments(ask):
    reports = make_daily_reports([-5, ..., INT_MAX, None, 3]) + make_daily_reports(
        [9, 9], lat=None
    )
    reports += [
        make_report("2021-03-02", 7, lat=None),
        make_report("2021-03-02", 1, last_update=None),
    ]
    assert ask("place_increments", "lat seq new_cases gap_days", reports) == [
        (None, 1, None, None),
        (None, 2, -2, 1),
        (None, 3, 2, 0),
        (10.5, 1, None, None),
        (10.5, 2, INT_MAX + 5, 2),
        (10.5, 3, None, 1),
        (10.5, 4, None, 1),
    ]


def test_refresh_catch_up(ask):
    late_report = make_report("2021-06-01", 140, loaded_at=datetime(2021, 6, 30, 23))
    reports = [
        make_report("2020-12-27", 100),
        make_report("2021-06-27", 130),
        late_report,
    ]
    assert ask(
        "refresh_catch_up", "day(run_date) monthly_cases previous_cases", reports
    ) == [
        (1, 40, 40),
        (25, 100, None),
        (26, 100, 100),
        (28, 30, None),
        (29, 30, 30),
        (30, 40, 30),
    ]


def test_daily_place_series(ask):
    reports = (
        make_daily_reports([10, ..., -1])
        + make_daily_reports([7])
        + [make_report("2021-03-04", 8, deaths=2)]
    )
    reports += [
        make_report("2021-03-05", 12, deaths=-1),
        make_report("2021-03-06", 12, deaths=5),
    ]
    columns = "day(date) reported confirmed deaths new_cases new_deaths"
    assert ask("daily_place_series", columns, reports) == [
        (1, True, 10, None, 0, 0),
        (2, False, 10, None, 0, 0),
        (3, False, 10, None, 0, 0),
        (4, True, 8, 2, -2, 0),
        (5, True, 12, 2, 4, 0),
        (6, True, 12, 5, 0, 3),
    ]


def test_seven_day_average(ask):
    reports = make_daily_reports([0] * 8 + [14] * 7 + [35])
    assert ask(
        "seven_day_average", "day(date) cases_7d average_7d week_ratio", reports
    ) == [
        *((day, None, None, None) for day in range(1, 8)),
        (8, 0, 0, None),
        *((day, 14, 2, None) for day in range(9, 16)),
        (16, 21, 3, 1.5),
    ]


def test_spread_gap_cases(ask):
    reports = make_daily_reports([0, ..., ..., 10, ..., 7])
    expected = [(1, 0, 0), (2, 3, 3), (3, 6, 3), (4, 10, 4), (5, 8, -2), (6, 7, -1)]
    assert (
        ask("spread_gap_cases", "day(date) estimate spread_cases", reports) == expected
    )


def test_repair_cumulative_counts(ask):
    reports = make_daily_reports([10, 200, 30, ..., 40, 50, 35, 36])
    expected = [
        (1, 10, 0),
        (2, 30, 20),
        (3, 36, 6),
        *((day, 36, 0) for day in (5, 6, 7, 8)),
    ]
    assert (
        ask("repair_cumulative_counts", "day(date) repaired repaired_new", reports)
        == expected
    )


def test_district_daily_cases(ask):
    tables = make_delivery_tables(
        ("03-01-2021.csv", HEADER, line(5), line(7), line(9).replace("Town", " ")),
        ("03-02-2021.csv", HEADER, line(-1)),
        ("03-04-2021.csv", HEADER, line(6).replace("Town", '" Town "')),
    )
    columns = "district day(report_date) confirmed new_cases gap_days"
    expected = [("Town", 1, 7, None, None), ("Town", 4, 6, -1, 3)]
    assert ask("district_daily_cases", columns, **tables) == expected


def test_doubling_time(ask):
    reports = make_daily_reports([50, 99, 100, 40, ..., 101]) + make_daily_reports(
        [100, 199], lat=1.0
    )
    expected = [(1, None, None), (2, None, None), (3, 1, 2), (6, 5, 1)]
    assert (
        ask("doubling_time", "day(date) day(half_date) doubling_days", reports)
        == expected
    )


def test_case_spikes(ask):
    reports = make_daily_reports(accumulate([0, *[10] * 21, 60, 61, -40, -41]))
    reports += make_daily_reports(accumulate([0, *[10] * 20, 1000]), lat=1.0)
    reports += make_daily_reports([*range(22), ..., 1000], lat=2.0)
    columns = "day(date) new_cases typical spread direction"
    assert ask("case_spikes", columns, reports) == [
        (24, 61, 10, 0, "up"),
        (26, -41, 10, 0, "down"),
    ]


def test_outbreak_waves(ask):
    # One case per day for eight days elevates the 7-day total for 14 days; for seven days, only 13.
    reports = make_daily_reports(accumulate([0] * 30 + [1] * 8 + [0] * 30))
    reports += make_daily_reports(accumulate([0] * 30 + [1] * 7 + [0] * 30), lat=1.0)
    columns = "wave_no start_date end_date peak_date peak_cases_7d cases"
    expected = [(1, date(2021, 3, 31), date(2021, 4, 13), date(2021, 4, 6), 7, 8)]
    assert ask("outbreak_waves", columns, reports) == expected


def test_monthly_case_rollup(ask):
    reports = [make_report("2021-02-27", 10), make_report("2021-04-01", 25)]
    reports += make_daily_reports([5, 3], "2021-02-27", province_state=None)
    levels = [("country", None), ("province", "North"), ("world", None)]
    columns = "month(month_start) level province_state cases n_places"
    assert ask("monthly_case_rollup", columns, reports) == [
        (2, "country", None, -2, 2),
        (2, "province", None, -2, 1),
        (2, "province", "North", 0, 1),
        (2, "world", None, -2, 2),
        *((3, *level, 0, 0) for level in levels),
        *((4, *level, 15, 1) for level in levels),
    ]


def test_country_daily_totals(ask):
    reports = (
        make_daily_reports([60, ..., 70])
        + make_daily_reports([30, 40], lat=1.0)
        + make_daily_reports([1, 11, 12], country_region=None)
    )
    columns = "day(date) confirmed new_cases n_places n_reported day_rank outbreak_day"
    assert ask("country_daily_totals", f"country_region {columns}", reports) == [
        (None, 1, 1, 0, 1, 1, 1, None),
        (None, 2, 11, 10, 1, 1, 1, None),
        (None, 3, 12, 1, 1, 1, 2, None),
        ("Avalon", 1, 90, 0, 2, 2, 1, None),
        ("Avalon", 2, 100, 10, 2, 1, 1, 0),
        ("Avalon", 3, 70, 10, 1, 1, 1, 1),
    ]


def test_case_death_delay(ask):
    cases = [7 * n * n % 11 for n in range(35)]
    deaths = accumulate([0] * 5 + [n * n for n in cases])
    reports = [
        row | {"deaths": n}
        for row, n in zip(make_daily_reports(accumulate(cases)), deaths)
    ]
    reports += make_daily_reports(accumulate(cases), country_region=None, deaths=3)
    rows = ask(
        "case_death_delay",
        "country_region delay_days n_pairs round(correlation,9)",
        reports,
    )
    assert len(rows) == 2 * 29
    assert {("Avalon", 5, 30, 1), ("Avalon", 6, 29, None), (None, 0, 35, None)} <= set(
        rows
    )
    assert all(abs(row[3]) < 0.9 for row in rows if row[0] and row[1] < 5)


def test_top_rising_places(ask):
    weekly_cases = {
        None: (1, 4),
        "A": (0, 3),
        "B": (2, 9),
        "C": (5, 7),
        "a": (1, 2),
        "D": (1, 2),
    }
    weekly_cases |= {"fell before": (-1, 50), "level": (3, 3)}
    reports = [
        make_report(date(2021, 3, day), total, province_state=name)
        for name, cases in weekly_cases.items()
        for day, total in zip((7, 14, 21), accumulate(cases, initial=100))
    ]
    expected = [(1, "B", 7), (2, None, 3), (3, "A", 3), (4, "C", 2), (5, "D", 1)]
    assert ask("top_rising_places", "position province_state rise", reports) == expected


def test_fit_growth_trend(ask):
    doubling_counts = [2**n for n in range(21)]
    reports = make_daily_reports(doubling_counts, "2021-06-10") + make_daily_reports(
        doubling_counts, "2021-06-11", lat=1.0
    )
    reports += make_daily_reports(range(0, 900, 10), "2021-05-01", lat=2.0)
    columns = "n_days weekly_factor fitted_cases_7d projected_cases_7d"
    expected = [(14, 128.0, 2.0**20 - 2**13, 2.0**27 - 2**20), (28, 1.0, 70.0, 70.0)]
    assert_same_rows(ask("growth_trend_fit", columns, reports), expected)


def test_fill_missing_rates(ask):
    rates = {-1: None, 0: None, 10: 10.0, 20: 10.0, 30: None, 40: math.inf}
    reports = [
        make_report("2021-03-01", n, incident_rate=rate, deaths=3)
        for n, rate in rates.items()
    ]
    reports += [
        make_report("2021-03-01", 50, lat=None, case_fatality_ratio=0.5, deaths=3)
    ]
    columns = "confirmed population incident_rate case_fatality_ratio rate_filled ratio_filled"
    assert ask("fill_missing_rates", columns, reports) == [
        (-1, 150_000, None, None, False, False),
        (0, 150_000, 0, None, True, False),
        (10, 150_000, 10, 30, False, True),
        (20, 150_000, 10, 15, False, True),
        (30, 150_000, 20, 10, True, True),
        (40, 150_000, math.inf, 7.5, False, True),
        (50, None, None, 0.5, False, False),
    ]


def test_country_incidence(ask):
    rows = [(1.0, 10, 99.0), (1.0, 20, 5.0), (1.0, 20, 10.0), (2.0, 60, 30.0)]
    rows += [(3.0, 5, 0.0), (4.0, 5, math.nan), (5.0, 0, 1.0)]
    reports = [
        make_report("2021-03-01", n, lat=lat, incident_rate=rate)
        for lat, n, rate in rows
    ]
    columns = "n_places confirmed population incident_rate"
    assert ask("country_incidence", columns, reports) == [(2, 80, 400_000, 20)]


def test_place_risk_levels(ask):
    rates_by_place = {
        "a": {"06-23": 0.0, "06-30": 49.5},
        "b": {"06-16": 0.0, "06-24": 7.0, "06-30": 100.0},
        "c": {"06-10": 0.0, "06-17": 200.0, "07-02": 201.0},
        "d": {"06-09": 0.0, "06-16": 5.0},
        "e": {"06-01": math.nan, "06-30": 1.0},
        "f": {"06-30": -1.0},
    }
    reports = [
        make_report(f"2021-{day}", 1, province_state=name, incident_rate=rate)
        for name, rates in rates_by_place.items()
        for day, rate in rates.items()
    ]
    assert ask(
        "place_risk_levels", "province_state weekly_incidence advice", reports
    ) == [
        ("a", 49.5, "go_out"),
        ("b", 50, "wear_mask"),
        ("c", 200, "stay_home"),
        ("d", 5, "unknown"),
        ("e", None, "unknown"),
    ]


def test_lookup_incidence_as_of(ask):
    rows = [
        (1, 5.0, "A"),
        (1, 7.0, "B"),
        (1, 7.0, None),
        (2, 1.0, "Z"),
        (3, math.nan, "Z"),
    ]
    reports = [
        make_report(date(2021, 3, d), 1, incident_rate=r, country_region=c)
        for d, r, c in rows
    ]
    reports += make_daily_reports(
        [1], province_state=None, country_region="Ýs", incident_rate=9.0
    )
    requests = [
        ("North", 2, 5),
        (" NORTH ", 2, 6),
        *((n, 9, 0) for n in ("north", "ýS", "Ys", None)),
    ]
    lookups = [
        {
            "lookup_id": lookup_id,
            "place_name": name,
            "asked_at": datetime(2021, 3, day, hour),
        }
        for lookup_id, (name, day, hour) in enumerate(requests)
    ]
    columns = "lookup_id country_region day(report_date) incident_rate"
    assert ask(
        "lookup_incidence_as_of", columns, reports, dashboard_lookups=lookups
    ) == [
        (0, None, None, None),
        (1, None, 1, 7),
        (2, "Z", 2, 1),
        (3, "Ýs", 1, 9),
        (4, None, None, None),
        (5, None, None, None),
    ]
