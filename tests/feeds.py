"""Small test feeds. All places, counts and corrupted values are synthetic."""

import gzip
import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.functions.dates import calendar_days
from epitally.layouts import LATEST_FULL_HEADER
from epitally.schema import LOADED_REPORT_SCHEMA, PLACE_KEY, REPORT_COLUMNS
from epitally.sources.tables import TABLE_SCHEMAS

HEADER = ",".join(LATEST_FULL_HEADER)
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)


def timestamp_at(day: date, hour: float = 0) -> datetime:
    return datetime(day.year, day.month, day.day) + timedelta(hours=hour)


def make_report(day: date | str, confirmed: int | None, **overrides: object) -> dict:
    """Build a lake row for North, Avalon, updated and loaded on the morning after ``day``."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "report_date": day,
        "province_state": "North",
        "country_region": "Avalon",
        "last_update": timestamp_at(day, 28),
        "confirmed": confirmed,
        "lat": 10.5,
        "long_": 20.25,
        "loaded_at": timestamp_at(day, 30),
        **overrides,
    }


def make_daily_reports(
    counts: Iterable[object], start_date: str = "2021-03-01", **overrides: object
) -> list[dict]:
    """Build one report per day from ``start_date`` (a Monday by default); ``...`` skips a day."""
    daily_counts = (
        (date.fromisoformat(start_date) + timedelta(n), count)
        for n, count in enumerate(counts)
    )
    return [
        make_report(day, count, **overrides)
        for day, count in daily_counts
        if count is not ...
    ]


def make_delivery_tables(*files: tuple) -> dict[str, list[dict]]:
    """Build delivery tables from ``(name, header, *lines)`` tuples, with file IDs from 1 and equal ``landed_at``."""
    landed_at = datetime(2021, 7, 1)
    return {
        "report_files": [
            {
                "file_id": file_id,
                "file_name": name,
                "header_line": header,
                "landed_at": landed_at,
            }
            for file_id, (name, header, *_) in enumerate(files, 1)
        ],
        "report_lines": [
            {
                "line_id": 100 * file_id + line_index,
                "file_id": file_id,
                "line_text": text,
            }
            for file_id, (_, _, *lines) in enumerate(files, 1)
            for line_index, text in enumerate(lines)
        ],
    }


def make_revision(
    revision_id: int, issued: str, row: dict, withdrawn: bool = False
) -> dict:
    issued_at = datetime.fromisoformat(issued)
    return {
        **row,
        "revision_id": revision_id,
        "issued_at": issued_at,
        "withdrawn": withdrawn,
    }


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = LOADED_REPORT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_dataframe(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def line(
    confirmed: object, province: str = "North", time: str = "2021-03-02 04:00:00"
) -> str:
    """Build a CSV line matching ``HEADER``."""
    return f"001,Town,{province},Avalon,{time},10.5,20.25,{confirmed},0,0,,1.5,0.0"


def write_raw_report(
    raw_dir: Path, name: str, *lines: str, header: str = HEADER
) -> Path:
    """Write a report directly to its year directory, simulating a manual upload."""
    path = raw_dir / name[6:10] / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{text}\n" for text in (header, *lines)).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return path


def parquet_file_mtimes(folder: Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``folder`` to its modification time."""
    return {
        str(p.relative_to(folder)): p.stat().st_mtime_ns
        for p in folder.rglob("*.parquet")
    }


def write_feed(folder: Path, **tables: list[dict]) -> Path:
    """Write all source tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return folder


def write_dirty_feed(folder: Path) -> Path:
    """Write a feed with every kind of data quality issue; a third of the lake duplicates one row."""
    rng = random.Random(7)
    lake = _make_dirty_lake_rows(rng)
    files, lines = _make_dirty_deliveries(rng)
    renames = {
        "Avalon": "Borea",
        "Borea": "Zed",
        "Zed": "Ýs",
        "Ýs": "Zed",
        "": "",
        "Old": "New",
    }
    return write_feed(
        folder,
        report_files=files,
        report_lines=lines,
        clean_rows=[
            *(
                {"report_year": 2020 + n % 2, **_make_dirty_text_row(rng)}
                for n in range(300)
            ),
            {"report_year": 2020},
            {
                "report_year": 2021,
                "province_state": "two\nlines\r\nand\rmore",
                "lat": "1\n",
            },
            {"report_year": 2021, **{name: name for name in REPORT_COLUMNS}},
        ],
        lake_reports=lake
        + make_daily_reports(
            [800, 790, 830], "2021-06-20", province_state="New", lat=-40.0
        ),
        report_revisions=_make_dirty_revisions(rng, lake),
        dashboard_lookups=_make_dirty_lookups(rng),
        country_renames=[
            {"old_name": old, "new_name": new} for old, new in renames.items()
        ],
    )


_PLACES = [
    ("Avalon", "North", 10.5, 20.25),
    ("Avalon", "North", 10.51, 20.25),
    ("Avalon", "north ", 10.6, 20.3),
    ("Borea", "North", 10.5, 20.25),
    ("Borea", None, -5.0, 30.0),
    ("Borea", "Camp", None, None),
    ("Avalon", "Ship", None, None),
    (None, None, None, None),
    ("", "", 0.0, 0.0),
    ("Ýs", "East", 1.5, None),
    ("Ýs", "South", None, 1.5),
    ("Ýs", "\U00010400", 64.0, 179.95),
    ("Ýs", "\uffee", 64.0, -179.95),
    (None, "Pole", 90.0, 10.0),
    (None, "Pole", 89.99, -170.0),
    ("Old", 'Say "hi", then', 0.0001, 411.0),
]
_LABELS = [
    "North",
    " padded\t",
    "a, b",
    'say "hi"',
    "back\\slash\\",
    "#1",
    " É ",
    "",
    None,
]
_TIMES = [
    *(
        "2021-03-02 04:00:00",
        "2021-03-02T04:05",
        " 2021-03-14 02:30:00 ",
        "2021-02-28",
        None,
    ),
    *(
        "2021-02-30",
        "2021-03-02 24:00",
        "2021-03-02 04:00:00Z",
        "0000-01-01",
        "2021-3-2",
        "",
    ),
    *(
        "1/22/2020 17:00",
        "3/22/20 9:45",
        "02/29/99 0:00",
        "13/1/20 1:00",
        "1/2/20 24:00",
        "1/2/20",
    ),
    *("2021", "04:00:00"),
]
_COUNTS = [
    "120",
    "007",
    "+5",
    "-3",
    "28.0",
    "1,000",
    str(INT_MAX),
    "2147483648",
    "٣",
    "",
    None,
]
_NUMBERS = [
    "10.5",
    "-.5",
    "2.",
    "1.5E0",
    "1e999",
    "NaN",
    "1d",
    "0x10",
    "#DIV/0!",
    " 7 ",
    ".",
    None,
]


def _make_dirty_text_row(rng: random.Random) -> dict:
    pools = [
        _LABELS,
        _LABELS,
        _TIMES,
        _COUNTS,
        _COUNTS,
        _NUMBERS,
        _NUMBERS,
        _NUMBERS,
        _NUMBERS,
    ]
    return {name: rng.choice(pool) for name, pool in zip(REPORT_COLUMNS, pools)}


def _make_dirty_lake_rows(rng: random.Random) -> list[dict]:
    days = [
        *calendar_days(date(2020, 12, 26), date(2021, 1, 3)),
        *calendar_days(date(2021, 5, 1), date(2021, 6, 9)),
        *calendar_days(date(2021, 6, 12), date(2021, 6, 30)),
    ]
    rows = []
    for place_index, key_values in enumerate(_PLACES):
        place, total = dict(zip(PLACE_KEY, key_values)), 0
        for day_index, day in enumerate(days):
            total += int(
                (place_index + 1) * 20 * (1.1 + math.sin(day_index / 8 + place_index))
            )
            if place_index % 5 == 3 and 20 < day_index < 27 or rng.random() < 0.05:
                continue
            rates = {
                "incident_rate": total / rng.choice([3, 4]),
                "case_fatality_ratio": 2.0,
            }
            corruptions = [
                {"confirmed": rng.choice([None, 0, -7, total * 10, INT_MAX, INT_MIN])},
                {"deaths": rng.choice([None, -1, INT_MAX])},
                {"last_update": rng.choice([None, datetime(1970, 1, 1)])},
                {
                    "last_update": rng.choice(
                        [timestamp_at(day, 9000), timestamp_at(day, -44)]
                    )
                },
                {"incident_rate": rng.choice([None, math.nan, math.inf, 0.0, -1.0])},
                {"case_fatality_ratio": rng.choice([None, math.nan, -math.inf])},
                {
                    "loaded_at": rng.choice(
                        [
                            timestamp_at(day, 150),
                            datetime(2021, 6, 27, 6),
                            timestamp_at(day, -9),
                        ]
                    )
                },
            ]
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                row = make_report(day, total, deaths=total // 50, **place, **rates)
                rows.append(
                    row | (rng.choice(corruptions) if rng.random() < 0.25 else {})
                )
    rows += [make_report("2021-06-26", 9000, incident_rate=9.5)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_dirty_revisions(rng: random.Random, lake: list[dict]) -> list[dict]:
    targets = rng.sample(lake, 30) + [
        make_report("2021-06-10", 1),
        make_report("2019-01-01", 1),
    ]
    revisions = [
        make_revision(
            revision_id,
            f"2021-06-{rng.randint(27, 30)}",
            {**rng.choice(targets), "confirmed": rng.choice([revision_id, None])},
            withdrawn=rng.random() < 0.3,
        )
        for revision_id in range(80)
    ]
    full_day_rows = [row for row in lake if row["report_date"] == date(2021, 5, 2)]
    withdrawals = [
        make_revision(100 + n, "2021-07-01", row, True)
        for n, row in enumerate(full_day_rows)
    ]
    return revisions + revisions[:10] + withdrawals


def _make_dirty_lookups(rng: random.Random) -> list[dict]:
    names = [
        "North",
        "North",
        " NORTH ",
        "borea",
        "ýS",
        "East",
        "",
        " ",
        None,
        "Nowhere",
    ]
    points = [place[2:] for place in _PLACES] + [
        (10.505, 20.25),
        (64.1, 180.0),
        (math.nan, 1.0),
    ]
    return [
        {
            "lookup_id": lookup_id,
            "asked_at": timestamp_at(date(2020, 12, 20), 6 * rng.randrange(780)),
            "place_name": rng.choice(names),
            **dict(zip(("lat", "long_"), rng.choice(points))),
        }
        for lookup_id in range(200)
    ]


def _make_dirty_deliveries(rng: random.Random) -> tuple[list[dict], list[dict]]:
    early_header = "Province/State,Country/Region,Last Update,Confirmed,Deaths"
    no_rates_header = HEADER.removesuffix(",Incident_Rate,Case_Fatality_Ratio")
    legacy_rates_header = f"{no_rates_header},Incidence_Rate,Case-Fatality_Ratio"
    # File name, header, landing time offset in hours, line count.
    deliveries = [
        ("01-21-2020.csv", early_header, 0, 3),
        ("01-22-2020.csv", f"\ufeff{early_header}", 0, 9),
        ("02-29-2020.csv.gz", f"{early_header},Latitude,Longitude", 0, 9),
        ("03-01-2020.csv", early_header, 0, 9),
        ("03-21-2020.csv", f"Longitude,{early_header},Latitude", 0, 9),
        ("03-22-2020.csv.gz", no_rates_header, 0, 9),
        ("05-28-2020.csv", f"{no_rates_header},Confirmed", 0, 9),
        ("05-29-2020.csv", legacy_rates_header, 0, 9),
        ("11-08-2020.csv", HEADER, 0, 9),
        ("11-09-2020.csv.gz", f'"{HEADER}"'.replace(",", '","'), 0, 9),
        ("03-01-2021.csv", HEADER, 5, 30),
        ("03-01-2021.csv.gz", f"\ufeff{HEADER}", 5, 200),
        ("03-01-2021.csv", HEADER, 1, 30),
        ("03-02-2021.csv", HEADER, 1, 20),
        ("03-02-2021.csv", legacy_rates_header, 9, 20),
        ("03-03-2021.csv.gz", HEADER, 0, 20),
        ("03-03-2021.csv.gz", HEADER, 9, 0),
        ("03-04-2021.csv", None, 2, 4),
        ("03-05-2021.csv.gz", "", 2, 0),
        ("03-06-2021.csv", ",".join(reversed(LATEST_FULL_HEADER)), 3, 20),
        ("03-07-2021.csv", " COUNTRY/region ,last_update,confirmed,LATITUDE,Lat", 3, 9),
        ("06-10-2021.csv", HEADER, 4, 20),
        ("06-30-2021.csv", HEADER, 4, 20),
        ("07-05-2022.csv", HEADER, 4, 5),
        ("02-30-2021.csv", HEADER, 4, 3),
        ("03-08-2021.csv\n", HEADER, 4, 3),
        ("../03-09-2021.csv", HEADER, 4, 3),
        ("part-00001.03-10-2021.csv", HEADER, 4, 3),
    ]
    index_by_prefix = {
        "prov": 0,
        "dist": 0,
        "coun": 1,
        "last": 2,
        "conf": 3,
        "deat": 4,
        "lat": 5,
    }
    index_by_prefix |= {"lati": 5, "long": 6, "inci": 7, "case": 8}

    def format_field(name: str, values: list[str | None]) -> str:
        column_index = index_by_prefix.get(name.strip('\ufeff" ').lower()[:4])
        filler = rng.choice(["", "001", 'long, "quoted" ' * 900])
        text = filler if column_index is None else values[column_index] or ""
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    files = []
    lines = [(999, "a line of no known file")]
    for file_id, (name, header, hours, n_lines) in enumerate(deliveries, start=-2):
        landed_at = timestamp_at(date(2021, 7, 1), hours)
        files.append(
            {
                "file_id": file_id,
                "file_name": name,
                "header_line": header,
                "landed_at": landed_at,
            }
        )
        for _ in range(n_lines):
            values = list(_make_dirty_text_row(rng).values())
            fields = [
                format_field(column, values) for column in (header or HEADER).split(",")
            ]
            full_line = ",".join(fields)
            bad_lines = [
                "",
                " \t",
                ",,,",
                HEADER,
                ",".join(fields[:3]),
                f"{full_line},x,y",
                lines[-1][1],
            ]
            lines.append(
                (file_id, rng.choice(bad_lines) if rng.random() < 0.25 else full_line)
            )
    line_rows = [
        {"line_id": 3 * line_index, "file_id": file_id, "line_text": text}
        for line_index, (file_id, text) in enumerate(lines)
    ]
    rng.shuffle(line_rows)
    return files, line_rows
