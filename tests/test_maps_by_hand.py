"""Tests for the map queries on synthetic points, with hand-computed expected values."""

from tests.feeds import make_daily_reports, make_report


def test_heatmap_tiles(ask):
    points = [(-0.1, 0.1, 5), (-0.3, 0.2, 7), (0.0, 0.0, 9), (1.0, None, 9)]
    # Saturday's report has a Sunday timestamp, which still falls in the week of March 1.
    rows = [
        make_report("2021-03-06", cases, lat=lat, long_=long_)
        for lat, long_, cases in points
    ]
    assert ask(
        "heatmap_tiles", "zoom day(week_start) cell_y cell_x cases n_points", rows
    ) == [
        *((zoom, 1, -1, 0, 12, 2) for zoom in range(3)),
        (3, 1, -2, 0, 7, 1),
        (3, 1, -1, 0, 5, 1),
    ]


def test_resolve_place_identities(ask):
    # 0.017 degrees of latitude is 1,890 metres; 0.019 degrees is 2,113 metres.
    rows = (
        make_daily_reports([1])
        + make_daily_reports([1, 1], lat=10.517)
        + make_daily_reports([1], lat=10.481)
    )
    rows += make_daily_reports([1, 1, 1], lat=10.517, province_state="Renamed")
    rows += make_daily_reports([1], lat=20.0, province_state=None) + make_daily_reports(
        [1], lat=20.0, province_state="A"
    )
    rows += make_daily_reports([1], lat=0.0, long_=0.0)
    columns = "lat province_state head_lat head_province_state n_members"
    assert ask("stitch_places", columns, rows) == [
        (10.481, "North", 10.481, "North", 1),
        (10.5, "North", 10.517, "Renamed", 3),
        (10.517, "North", 10.517, "Renamed", 3),
        (10.517, "Renamed", 10.517, "Renamed", 3),
        (20, None, 20, None, 2),
        (20, "A", 20, None, 2),
    ]


def test_point_label_history(ask):
    rows = make_daily_reports([1, 1, ..., ..., 1]) + make_daily_reports(
        [..., 1, ..., 1], province_state=None
    )
    rows += [make_report("2021-03-06", 1, country_region=None)]
    columns = "version province_state day(valid_from) day(valid_to) n_dates"
    expected = [(1, "North", 1, 2, 1), (2, None, 2, 5, 2), (3, "North", 5, None, 1)]
    assert ask("point_label_history", columns, rows) == expected


def test_suggest_map_points(ask):
    valid_points = [(10.5, 120.0), (30.0, 40.0), (30.0, 40.0)]
    invalid_points = [(120.0, 10.5), (10.5, None), (None, 120.0), (0.0, 0.0)]
    rows = [
        make_report("2021-03-01", 1, lat=lat, long_=long_)
        for lat, long_ in valid_points + invalid_points
    ]
    rows += make_daily_reports([1], lat=99.0, province_state="Unknown")
    assert ask(
        "suggest_map_points", "lat evidence suggested_lat suggested_long", rows
    ) == [
        (None, "same_long", 10.5, 120),
        (0, "same_labels", 30, 40),
        (10.5, "same_lat", 10.5, 120),
        (99, None, None, None),
        (120, "swapped", 10.5, 120),
    ]
