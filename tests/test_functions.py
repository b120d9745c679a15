"""Test column expressions on synthetic values, including deliberately malformed input."""

import csv
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from epitally.functions.dates import report_date
from epitally.functions.geo import distance_metres, is_valid_point
from epitally.functions.hashing import row_hash
from epitally.functions.locations import coordinate_key
from epitally.functions.numbers import floor_divide
from epitally.functions.parsing import (
    parse_double,
    parse_int,
    parse_iso_time,
    parse_slash_time,
)
from epitally.functions.text import csv_fields, trimmed
from tests.feeds import table


def evaluate(spark, expression, rows, schema):
    return [row[0] for row in table(spark, rows, schema).select(expression).collect()]


TEXT_CASES = {
    trimmed: {
        "x": "x",
        "\t a b \x00": "a b",
        "\u00a0é\u00a0": "\u00a0é\u00a0",
        **dict.fromkeys(["", "  ", None]),
    },
    parse_int: {
        "007": 7,
        "+5": 5,
        "-2147483648": -(2**31),
        **dict.fromkeys(["28.0", "1,000", "3000000000", "n/a", "1e3", "٣", "-", "5\n"]),
    },
    parse_double: {
        "1.5E0": 1.5,
        "-.5": -0.5,
        "2.": 2.0,
        **dict.fromkeys(
            ["#DIV/0!", "1.5%", "12,5", "NaN", "Infinity", "1e999", "1d", "."]
        ),
    },
    parse_iso_time: {
        "2020-02-01T19:43:03": datetime(2020, 2, 1, 19, 43, 3),
        "2021-03-14 02:30": datetime(2021, 3, 14, 2, 30),
        "2020-02-29": datetime(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "2020", "2020-04-01 24:00", "2020-04-01 10:00:00Z"]
        ),
    },
    parse_slash_time: {
        "1/22/2020 17:00": datetime(2020, 1, 22, 17),
        "3/22/20 9:45": datetime(2020, 3, 22, 9, 45),
        "12/31/99 0:00": datetime(2099, 12, 31),
        **dict.fromkeys(["2/30/20 1:00", "3/22/20", "3/22/020 9:45", "3/22/20 9:5"]),
    },
    report_date: {
        "01-22-2020.csv": date(2020, 1, 22),
        "12-31-2021.csv.gz": date(2021, 12, 31),
        **dict.fromkeys(
            ["02-30-2020.csv", "copy of 12-01-2020.csv", "03-15-2021.csv.1"]
        ),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_parses_valid_text_and_returns_null_otherwise(spark, function):
    cases = TEXT_CASES[function]
    results = evaluate(
        spark, function(col("text")), [(text,) for text in cases], "text string"
    )
    assert dict(zip(cases, results)) == cases


def test_csv_fields_match_stdlib_reader(spark):
    many_quotes = '"' + '""a,' * 20_000 + '"'
    records = [
        "a,b",
        ",,",
        '"a,b",c',
        '"say ""hi""",""',
        '"""",x\\',
        "a, b ,",
        f"x,{many_quotes}",
    ]
    fields = evaluate(
        spark, csv_fields(col("text")), [(r,) for r in records], "text string"
    )
    assert fields == list(csv.reader(records))


def test_coordinate_key_skips_nulls(spark):
    points = [(-5.0, 30.25), (1.5, None), (None, 1.5), (None, None), (0.0001, 1e7)]
    keys = evaluate(spark, coordinate_key(), points, "lat double, long_ double")
    assert keys == ["-5.0,30.25", "1.5", "1.5", "", "1.0E-4,1.0E7"]


def test_is_valid_point(spark):
    points = [
        (90.0, -180.0),
        (0.0, 1.0),
        (0.0, 0.0),
        (90.1, 0.0),
        (1.0, None),
        (float("nan"), 1.0),
    ]
    valid = evaluate(spark, is_valid_point(), points, "lat double, long_ double")
    assert valid == [True, True, False, False, False, False]


def test_distance_across_antimeridian_and_pole(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (0.0, 0.0, 0.0, 180.0),
    ]
    distance = distance_metres(*map(col, "abcd"))
    metres = evaluate(spark, distance, pairs, "a double, b double, c double, d double")
    assert metres == [111_195, 111_195, 20_015_087]


def test_floor_divide_rounds_towards_negative_infinity(spark):
    pairs = [(7, 2), (-7, 2), (-6, 3), (2**60 + 1, 3)]
    results = evaluate(spark, floor_divide(col("a"), col("b")), pairs, "a long, b int")
    assert results == [a // b for a, b in pairs]


def test_row_hash_distinguishes_null_positions(spark):
    hashes = evaluate(
        spark, row_hash(["a", "b"]), [("x", None), (None, "x")], "a string, b string"
    )
    assert len(set(hashes)) == 2
