"""Test each audit on small synthetic inputs against hand-computed values: boundaries, ties and nulls."""

import math
from datetime import date, datetime

from tests.feeds import (
    HEADER,
    timestamp_at,
    make_daily_reports,
    make_delivery_tables,
    line,
    make_report,
)

DAY = date(2021, 3, 1)


def test_validate_deliveries(ask):
    tables = make_delivery_tables(
        ("03-01-2021.csv", HEADER, line(1), line(1), "", " ", "a,b", line(2) + ",x"),
        ("03-01-2021.csv.gz", HEADER, line(1, province='"A, B"')),
        ("03-02-2021.csv", None, "x"),
        ("03-03-2021.csv", HEADER, "", ""),
        ("02-30-2021.csv", HEADER),
    )
    columns = (
        "file_id status n_missing_columns n_lines n_blank n_short n_long n_repeated"
    )
    assert ask("validate_deliveries", columns, **tables) == [
        (1, "superseded", 0, 6, 2, 1, 1, 1),
        (2, "ok", 0, 1, 0, 0, 0, 0),
        (3, "rejected", 9, 1, 0, 0, 1, 0),
        (4, "empty", 0, 2, 2, 0, 0, 0),
        (5, "not_report", None, 0, 0, 0, 0, 0),
    ]


def test_row_count_audit(ask):
    tables = make_delivery_tables(
        ("12-31-2020.csv", HEADER, line(1, time="")),
        ("03-01-2021.csv", HEADER, line(1), line("28.0", time="3/1/21 9:45"), ",,,"),
        ("03-02-2021.csv", HEADER, line(5).replace("20.25", "east")),
        ("03-03-2021.csv", HEADER),
    )
    expected = [(2020, 1, 1, 0, 0, 1, 1), (2021, 2, 4, 2, 1, 2, 2)]
    assert ask("row_count_audit", "*", **tables) == expected


def test_source_column_coverage(ask):
    tables = make_delivery_tables(
        ("03-01-2021.csv", "Confirmed,Superseded", "1,x", " ,", "3"),
        ("03-01-2021.csv", "Confirmed", "4,surplus", ""),
        ("03-05-2021.csv", "Confirmed,Without lines"),
        ("notes.txt", "No report", "5"),
    )
    last_date = date(2021, 3, 5)
    assert ask("source_column_coverage", "*", **tables) == [
        ("Confirmed", "confirmed", DAY, last_date, 2, 4, 3),
        ("Superseded", None, DAY, DAY, 1, 3, 1),
        ("Without lines", None, last_date, last_date, 1, 0, 0),
    ]


def test_redelivery_changes(ask):
    tables = make_delivery_tables(
        ("03-01-2021.csv", HEADER, *map(line, [1, 3, 5, "n/a", 7], "AABCD")),
        ("03-01-2021.csv", "nonsense", line(99, "A")),
        ("03-01-2021.csv", HEADER, *map(line, [3, 6, "", 9], "ABCE")),
        ("03-02-2021.csv", HEADER, line(1)),
    )
    columns = "file_id province_state change old_confirmed new_confirmed"
    assert ask("redelivery_changes", columns, **tables) == [
        (3, "B", "changed", 5, 6),
        (3, "D", "removed", 7, None),
        (3, "E", "added", None, 9),
    ]


def test_reconcile_raw_and_lake(ask):
    tables = make_delivery_tables(
        ("03-01-2021.csv", HEADER, *map(line, [1, 3, 5, "n/a", 7], "AABCD"))
    )
    reports = [
        make_report(DAY, n, province_state=name)
        for n, name in zip([3, 6, None, 1], "ABCE")
    ]
    daily_rows = ask(
        "reconcile_raw_and_lake",
        "*",
        [*reports, make_report("2021-03-02", 1)],
        **tables,
    )
    assert len(daily_rows) == 345 + 181
    assert [row for row in daily_rows if row[1:] != (0,) * 6] == [
        (DAY, 5, 4, 1, 1, 2, 1),
        (date(2021, 3, 2), 0, 1, 0, 1, 0, 0),
    ]


def test_lake_column_profile(ask):
    rates = [math.nan, math.nan, math.inf, 2.5, None]
    reports = [
        make_report("2021-03-31", n, incident_rate=rate)
        for n, rate in enumerate(rates, -1)
    ]
    reports[0]["province_state"] = ""
    rows = ask("lake_column_profile", "*", [*reports, make_report("2021-04-01", 9)])
    march_profile = {row[1]: row[2:] for row in rows if row[0] == DAY}
    assert len(rows) == 2 * 9
    assert march_profile["province_state"] == (5, 0, 2, None, None)
    assert march_profile["confirmed"] == (5, 0, 5, -1, 3)
    assert march_profile["deaths"] == (5, 5, 0, None, None)
    assert march_profile["incident_rate"] == (5, 1, 3, 2.5, 2.5)


def test_find_implausible_reports(ask):
    cases = {
        -1: (dict(deaths=0), "deaths_exceed_cases", "negative_count"),
        1: (dict(country_region=None), "no_country"),
        2: (dict(deaths=-1), "negative_count"),
        3: (dict(deaths=3),),
        4: (dict(lat=0.0, long_=0.0), "bad_point"),
        5: (dict(lat=None), "bad_point"),
        6: (dict(lat=None, long_=None, last_update=None),),
        7: (dict(lat=90.0, long_=-180.0),),
        8: (dict(last_update=timestamp_at(DAY, 48)), "bad_time"),
        9: (dict(last_update=timestamp_at(DAY, 47.9)),),
        10: (dict(last_update=datetime(2020, 1, 21, 23)), "bad_time"),
        100: (dict(deaths=2, case_fatality_ratio=2.02), "ratio_mismatch"),
        200: (dict(deaths=2, case_fatality_ratio=1.005),),
        300: (dict(deaths=2, case_fatality_ratio=math.nan),),
    }
    reports = [
        make_report(DAY, count, **overrides) for count, (overrides, *_) in cases.items()
    ]
    expected = [(count, rule) for count, (_, *rules) in cases.items() for rule in rules]
    assert ask("implausible_reports", "confirmed rule", reports * 2) == sorted(
        expected * 2
    )


def test_find_reporting_gaps(ask):
    # The March 4 report is missing for every place.
    reports = make_daily_reports(
        [1, 1, 1, ..., *[1] * 8], lat=1.0
    ) + make_daily_reports([1, 1], "2021-03-11", lat=2.0)
    reports += make_daily_reports([1, ..., ..., ..., ..., None, ..., ..., 1])
    columns = "day(gap_start) day(gap_end) n_missed day(resumed_on)"
    assert ask("reporting_gaps", columns, reports) == [(2, 5, 3, 6), (10, 12, 3, None)]


def test_feed_freshness(ask):
    update_hours = [(1, 5), (2, None), (3, 5), (4, 4), (5, 5), (5, None), (5, 1)]
    reports = [
        make_report(f"2021-03-0{day}", 1, last_update=h and timestamp_at(DAY, h))
        for day, h in update_hours
    ]
    columns = "day(report_date) n_new n_updated n_stale n_untimed hour(oldest_update)"
    assert ask("feed_freshness", columns, reports) == [
        (1, 1, 0, 0, 0, 5),
        (2, 0, 0, 0, 1, None),
        (3, 0, 0, 1, 0, 5),
        (4, 0, 0, 1, 0, 4),
        (5, 0, 1, 0, 0, 5),
    ]


def test_shared_key_audit(ask):
    reports = make_daily_reports(
        [10, ..., ..., 12], province_state="Ship", lat=None, long_=None
    )
    reports += make_daily_reports(
        [..., 100, 105], province_state="Camp", lat=None, long_=None
    )
    # A null province is filled with the country, so this series has one label.
    reports += make_daily_reports([1], province_state=None) + make_daily_reports(
        [..., 2], province_state="Avalon"
    )
    assert ask("shared_key_audit", "*", reports) == [("", 2, 4, 2, 10 + 90 + 5, 90)]


def test_correction_overstatement(ask):
    reports = make_daily_reports(
        [100, 50, 60, 55, 70, 65, None, 1], "2020-12-30"
    ) + make_daily_reports([1, 1, 2], lat=1.0)
    expected = [("10.5,20.25", "North", 10 + 15, 2, 10, 15, 5, datetime(2021, 1, 3, 4))]
    assert ask("correction_overstatement", "*", reports) == expected


def test_opening_balance_audit(ask):
    # The lookback window starts on January 2, when the January 1 report is timestamped.
    reports = (
        make_daily_reports([100, 110], "2020-12-31")
        + make_daily_reports([500, 520, 510, 515], "2021-01-01", lat=1.0) * 2
    )
    reports += make_daily_reports([0, 9], lat=2.0) + make_daily_reports(
        [None, 5, 8], lat=3.0
    )
    reports += make_daily_reports([7], lat=4.0) + make_daily_reports(
        [30], lat=4.0, province_state="Zed"
    )
    assert ask("opening_balance_audit", "*", reports) == [
        ("1.0,20.25", "North", datetime(2021, 1, 2, 4), 500, 500 + 20 + 5),
        ("4.0,20.25", "North", datetime(2021, 3, 2, 4), 7, 7),
    ]
