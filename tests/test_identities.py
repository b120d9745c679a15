"""Tests for case totals across coordinate changes and renames, with hand-computed expected values."""

from tests.feeds import make_daily_reports

TOTALS_COLUMNS = "head_province_state head_lat monthly_cases"


def test_moved_and_renamed_place_continues_from_last_non_null_count(ask):
    rows = [
        *make_daily_reports([100, 110, None], "2020-12-20"),
        *make_daily_reports([115, 120], "2021-03-01", lat=10.505),
        *make_daily_reports(
            [118, 125], "2021-03-03", lat=10.505, province_state="Renamed"
        ),
    ]
    assert ask("stitched_case_totals", TOTALS_COLUMNS, rows) == [
        ("Renamed", 10.505, 5 + 5 + 7)
    ]


def test_predecessor_series_is_selected_by_recency_then_distance(ask):
    rows = [
        *make_daily_reports([1], "2020-12-01", lat=10.5101),
        *make_daily_reports([20], "2020-12-02", lat=10.5),
        *make_daily_reports([30], "2020-12-02", lat=10.515),
        *make_daily_reports([100, 101], "2021-03-01", lat=10.51),
        # This series overlaps the last day of the one above, so that one is not its predecessor.
        *make_daily_reports([1000], "2021-03-02", lat=10.501),
    ]
    assert ask("stitched_case_totals", TOTALS_COLUMNS, rows) == [
        ("North", 10.501, 70 + 1 + 980)
    ]


def test_places_without_valid_coordinates_are_not_merged_or_relabelled(ask):
    rows = [
        *make_daily_reports([5, 9, 9], province_state="Ship", lat=None, long_=None),
        *make_daily_reports(
            [2], "2021-04-01", province_state=None, lat=None, long_=None
        )
        * 2,
        *make_daily_reports([0, None, 4], province_state="Camp", lat=0.0, long_=0.0),
    ]
    assert ask("stitched_case_totals", TOTALS_COLUMNS, rows) == [
        (None, None, 2),
        ("Ship", None, 9),
    ]
