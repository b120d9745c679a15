"""CSV header layouts the feed has used over time. Supporting a new one only takes a new entry."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Layout:
    """Mapping of canonical columns to headers, effective from ``first_day`` until the next layout.

    Canonical columns missing from ``headers`` are null in reports with this layout.
    """

    first_day: date
    headers: Mapping[str, str]


_SLASHED_HEADERS = {
    "province_state": "Province/State",
    "country_region": "Country/Region",
    "last_update": "Last Update",
    "confirmed": "Confirmed",
    "deaths": "Deaths",
}
_UNDERSCORED_HEADERS = {
    "province_state": "Province_State",
    "country_region": "Country_Region",
    "last_update": "Last_Update",
    "confirmed": "Confirmed",
    "deaths": "Deaths",
    "lat": "Lat",
    "long_": "Long_",
}

COUNTS_ONLY = Layout(date(2020, 1, 22), _SLASHED_HEADERS)
WITH_COORDINATES = Layout(
    date(2020, 3, 1), {**_SLASHED_HEADERS, "lat": "Latitude", "long_": "Longitude"}
)
UNDERSCORED = Layout(date(2020, 3, 22), _UNDERSCORED_HEADERS)
WITH_RATES = Layout(
    date(2020, 5, 29),
    {
        **_UNDERSCORED_HEADERS,
        "incident_rate": "Incidence_Rate",
        "case_fatality_ratio": "Case-Fatality_Ratio",
    },
)
LATEST = Layout(
    date(2020, 11, 9),
    {
        **_UNDERSCORED_HEADERS,
        "incident_rate": "Incident_Rate",
        "case_fatality_ratio": "Case_Fatality_Ratio",
    },
)

LAYOUTS = (COUNTS_ONLY, WITH_COORDINATES, UNDERSCORED, WITH_RATES, LATEST)
FIRST_REPORT_DAY = COUNTS_ONLY.first_day

# Every column of a report in the latest layout, in the usual order.
LATEST_FULL_HEADER = (
    "Area_Code",
    "District",
    "Province_State",
    "Country_Region",
    "Last_Update",
    "Lat",
    "Long_",
    "Confirmed",
    "Deaths",
    "Recovered",
    "Remark",
    "Incident_Rate",
    "Case_Fatality_Ratio",
)


def known_header_aliases(layouts: Sequence[Layout] = LAYOUTS) -> dict[str, set[str]]:
    """Map each canonical column to all of its header names across the layouts."""
    aliases: dict[str, set[str]] = {}
    for layout in layouts:
        for column, header in layout.headers.items():
            aliases.setdefault(column, set()).add(header)
    return aliases
