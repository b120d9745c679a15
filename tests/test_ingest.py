"""Tests for landing and ingestion: file selection, load reports, and rerun behaviour."""

import gzip
import os
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from epitally import layouts
from epitally.operators.deliveries import validate_headers_by_alias
from epitally.plans import ingest
from epitally.schema import REPORT_COLUMNS
from epitally.session import session_settings
from epitally.sources.lake import Lake
from epitally.sources.landing import land_deliveries
from epitally.sources.raw_zone import MAX_UNSPLIT_BYTES_SETTING, scan_csv
from epitally.sources.year_folders import (
    read_clean_zone,
    read_typed_zone,
    scan_typed_csv,
    write_clean_zone,
    write_typed_zone,
)
from epitally.streaming.ingest import ingest_new_reports
from tests.compare import sorted_rows
from tests.feeds import HEADER, write_raw_report, line, parquet_file_mtimes, table

MARCH = {day: date(2021, 3, day) for day in range(1, 9)}
FILE_SCHEMA = (
    "file_id long, file_name string, header_line string, landed_at timestamp_ntz"
)
LINE_SCHEMA = "line_id long, file_id long, line_text string"


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw zone"


@pytest.fixture
def lake(tmp_path):
    return tmp_path / "lake"


def counts(spark, lake):
    return sorted_rows(Lake(spark, str(lake)).read().select("report_date", "confirmed"))


def land_file(spark, raw, file_id, file_name, hour, *lines, header=HEADER):
    files_df = table(
        spark, [(file_id, file_name, header, datetime(2021, 3, 9, hour))], FILE_SCHEMA
    )
    line_rows = [(line_id, file_id, text) for line_id, text in enumerate(lines)]
    return land_deliveries(
        files_df, table(spark, line_rows[::-1], LINE_SCHEMA), str(raw)
    )


def test_landing_preserves_file_name_and_line_order(spark, raw):
    lines = [line(n) for n in range(50)] + ["", " é "]
    assert land_file(spark, raw, 7, "03-01-2021.csv.gz", 5, *lines) == 1
    assert land_file(spark, raw, 7, "03-01-2021.csv.gz", 5, *lines) == 0
    assert [path.name for path in raw.iterdir()] == ["2021"]
    landed_path = raw / "2021" / "20210309T050000.000000_7" / "03-01-2021.csv.gz"
    assert gzip.decompress(landed_path.read_bytes()).decode().splitlines() == [
        HEADER,
        *lines,
    ]


@pytest.mark.usefixtures("tiny_segments")
def test_large_delivery_is_split_into_part_files_and_fully_loaded(spark, raw, lake):
    lines = [line(n) for n in range(200)]
    land_file(spark, raw, 1, "03-01-2021.csv", 5, *lines)
    parts = [path.read_text().splitlines() for path in sorted(raw.rglob("*.csv"))]
    assert len(parts) > 8
    assert {part[0] for part in parts} == {HEADER}
    assert [text for part in parts for text in part[1:]] == lines
    ingest.backfill(spark, str(raw), str(lake), MARCH[1], MARCH[1])
    assert counts(spark, lake) == [(MARCH[1], n) for n in range(200)]


def test_backfill_reports_missing_days_and_rejected_files(spark, raw, lake):
    write_raw_report(raw, "03-01-2021.csv", line(1), "", line(1))
    write_raw_report(
        raw, "03-03-2021.csv.gz", line(3), header=HEADER.replace("Deaths", "Dead")
    )
    write_raw_report(raw, "03-04-2021.csv").write_bytes(b"")

    with pytest.raises(ingest.IncompleteFeedError, match="Missing: 2021-03-02"):
        ingest.backfill(spark, str(raw), str(lake), MARCH[1], MARCH[4], strict=True)
    assert not lake.exists()

    report = ingest.backfill(spark, str(raw), str(lake), MARCH[1], MARCH[4])
    assert report.loaded_days == [MARCH[1]]
    assert report.missing_days == [MARCH[2]]
    assert [file.report_date for file in report.rejected_files] == [MARCH[3], MARCH[4]]
    assert report.rejected_files[0].reason == "header lacks Deaths"
    assert report.rows_per_year == {2021: 2}


def test_incremental_load_matches_full_reload(spark, raw, lake):
    start_date = date(2020, 12, 31)
    end_date = date(2021, 1, 1)
    write_raw_report(raw, "12-31-2020.csv.gz", line(1))
    write_raw_report(raw, "01-01-2021.csv", line(2))
    ingest.backfill(spark, str(raw), str(lake), start_date, start_date)
    ingest.ingest_day(spark, str(raw), str(lake), date(2021, 1, 2))
    incremental_rows = sorted_rows(Lake(spark, str(lake)).read())
    ingest.backfill(spark, str(raw), str(lake), start_date, end_date)
    assert sorted_rows(Lake(spark, str(lake)).read()) == incremental_rows
    assert counts(spark, lake) == [(start_date, 1), (end_date, 2)]
    assert (lake / "report_year=2020" / "report_date=2020-12-31").is_dir()


def test_daily_load_overwrites_only_target_partition(spark, raw, lake):
    write_raw_report(raw, "03-01-2021.csv", line(1))
    write_raw_report(raw, "03-02-2021.csv", line(2))
    ingest.backfill(spark, str(raw), str(lake), MARCH[1], MARCH[2])
    mtimes_before = parquet_file_mtimes(
        lake / "report_year=2021" / "report_date=2021-03-01"
    )

    def reload_day(*lines, header=HEADER):
        write_raw_report(raw, "03-02-2021.csv", *lines, header=header)
        ingest.ingest_day(spark, str(raw), str(lake), MARCH[3])
        return counts(spark, lake)[1:]

    assert reload_day(line(5), line(6)) == [(MARCH[2], 5), (MARCH[2], 6)]
    assert reload_day(line(9), header="nonsense") == [(MARCH[2], 5), (MARCH[2], 6)]
    assert reload_day() == []
    assert (
        parquet_file_mtimes(lake / "report_year=2021" / "report_date=2021-03-01")
        == mtimes_before
    )


def test_gap_backfill_reads_only_files_for_missing_days(spark, raw, lake):
    write_raw_report(raw, "03-01-2021.csv.gz", line(1))
    ingest.ingest_day(spark, str(raw), str(lake), MARCH[2])
    # Corrupt the file so that the job fails if it is read.
    write_raw_report(raw, "03-01-2021.csv.gz").write_bytes(b"no gzip")
    write_raw_report(raw, "03-02-2021.csv", line(2))
    write_raw_report(raw, "03-03-2021.csv")

    report = ingest.backfill_missing_days(
        spark, str(raw), str(lake), MARCH[4], start=MARCH[1]
    )
    assert (report.loaded_days, report.missing_days) == (
        [MARCH[2]],
        [MARCH[3], MARCH[4]],
    )
    assert counts(spark, lake) == [(MARCH[1], 1), (MARCH[2], 2)]


def test_slash_format_timestamps_are_parsed_only_when_enabled(spark, raw, lake):
    write_raw_report(raw, "03-01-2021.csv", line(1, time="3/1/21 9:45"))
    for slash_times, expected in ((False, None), (True, datetime(2021, 3, 1, 9, 45))):
        ingest.backfill(
            spark, str(raw), str(lake), MARCH[1], MARCH[1], slash_times=slash_times
        )
        assert Lake(spark, str(lake)).read().first().last_update == expected


def test_yearly_clean_and_typed_zone_loads_are_idempotent(spark, raw, tmp_path):
    clean_path = str(tmp_path / "clean")
    typed_path = str(tmp_path / "typed")
    write_raw_report(raw, "12-31-2020.csv", line(" 007 "))
    write_raw_report(raw, "01-01-2021.csv", line("28.0"), line(3))
    for years, expected in (([2020, 2021], {2020: 1, 2021: 2}), ([2021], {2021: 2})):
        assert (
            ingest.normalize_reports(spark, str(raw), clean_path, years).rows_per_year
            == expected
        )
        ingest.type_clean_zone(spark, clean_path, typed_path, years)
    clean_df = read_clean_zone(spark, clean_path).select("confirmed")
    assert sorted_rows(clean_df) == [("007",), ("28.0",), ("3",)]
    assert sorted_rows(read_typed_zone(spark, typed_path).select("confirmed")) == [
        (None,),
        (3,),
        (7,),
    ]


def test_rerun_clears_year_with_no_accepted_rows(spark, raw, tmp_path):
    clean_path = str(tmp_path / "clean")
    typed_path = str(tmp_path / "typed")
    write_raw_report(raw, "12-31-2020.csv", line(1))
    for header, years, expected in [(HEADER, [2020, 2021], 1), ("nonsense", [2021], 0)]:
        write_raw_report(raw, "01-01-2021.csv", line(2), header=header)
        report = ingest.normalize_reports(spark, str(raw), clean_path, years)
        ingest.type_clean_zone(spark, clean_path, typed_path)
        assert report.rows_per_year[2021] == expected
    assert sorted_rows(read_clean_zone(spark, clean_path).select("confirmed")) == [
        ("1",)
    ]
    assert sorted_rows(read_typed_zone(spark, typed_path).select("confirmed")) == [(1,)]


def test_loads_lines_with_any_number_of_fields(spark, raw, lake):
    write_raw_report(
        raw,
        "03-01-2021.csv",
        line(1) + "," * 50_000,
        f"\0{line(2)}",
        f"#{line(3)}",
        HEADER,
    )
    ingest.backfill(spark, str(raw), str(lake), MARCH[1], MARCH[1])
    assert counts(spark, lake) == [(MARCH[1], n) for n in (None, 1, 2, 3)]


def test_large_gzip_file_is_repartitioned_before_parsing(spark, raw):
    write_raw_report(raw, "03-01-2021.csv.gz", *map(line, range(200)))
    with session_settings(spark, {MAX_UNSPLIT_BYTES_SETTING: "100"}):
        df, _ = ingest.scan_days(spark, str(raw), [MARCH[1]])
    actual = sorted_rows(df.select(col("confirmed").cast("int"), spark_partition_id()))
    assert [confirmed for confirmed, _ in actual] == list(range(200))
    assert len({partition_id for _, partition_id in actual}) == 8


def test_batches_can_be_appended_to_a_year(spark, raw, tmp_path):
    clean_path = str(tmp_path / "clean")
    typed_path = str(tmp_path / "typed")
    write_raw_report(
        raw, "03-01-2021.csv", "North,Avalon,2021-03-02,7,x", header="any,names,will,do"
    )
    batch_df = read_clean_zone(spark, f"{raw}/2021").fillna({"report_year": 2021})
    for _ in range(2):
        write_clean_zone(batch_df, clean_path, append=True)
        write_typed_zone(scan_typed_csv(spark, clean_path), typed_path, append=True)
    assert (
        sorted_rows(read_typed_zone(spark, typed_path).select("confirmed", "deaths"))
        == [(7, None)] * 3
    )


def test_header_validation_accepts_custom_aliases(spark):
    header = "Nation,Last_Update,Confirmed"
    files_df = table(spark, [(1, "03-01-2021.csv", header, None)], FILE_SCHEMA)
    assert validate_headers_by_alias(files_df).first().missing_columns == [
        "country_region"
    ]
    aliases = layouts.known_header_aliases()
    aliases["country_region"].add("nation")
    assert validate_headers_by_alias(files_df, aliases).first().missing_columns == []


def test_rejects_reordered_header(spark, raw):
    write_raw_report(raw, "03-01-2021.csv", line(1))
    reordered_header = HEADER.replace("Confirmed,Deaths", "Deaths,Confirmed")
    write_raw_report(raw, "03-02-2021.csv", line(2), header=reordered_header)

    df, rejected_files = ingest.scan_year_folder(spark, str(raw), 2021)
    assert sorted_rows(df.select("area_code", "confirmed")) == [("001", "1")]
    assert [file.file_name for file in rejected_files] == ["03-02-2021.csv"]
    with pytest.raises(ingest.IncompleteFeedError):
        ingest.scan_year_folder(spark, str(raw), 2021, strict=True)
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_csv(spark, f"{raw}/2021/*").collect()


def test_every_layout_conforms_to_the_same_nine_columns(spark, raw):
    for layout in layouts.LAYOUTS:
        headers = dict(reversed(layout.headers.items()), unused="Recovered")
        file_name = f"{layout.first_day:%m-%d-%Y}.csv.gz"
        write_raw_report(
            raw, file_name, ",".join(headers), header=",".join(headers.values())
        )
    df, _ = ingest.scan_days(
        spark, str(raw), [layout.first_day for layout in layouts.LAYOUTS]
    )
    expected = [(*REPORT_COLUMNS[:n], *[None] * (9 - n)) for n in (5, 7, 7, 9, 9)]
    assert sorted_rows(df.select(*REPORT_COLUMNS)) == expected


def test_streaming_ingest_keeps_latest_accepted_delivery(spark, raw, lake, tmp_path):
    def run_ingest():
        rejected_files = ingest_new_reports(
            spark, str(raw), str(lake), str(tmp_path / "progress")
        )
        return [file.file_id for file in rejected_files]

    land_file(spark, raw, 1, "03-01-2021.csv", 5, line(10))
    assert run_ingest() == []
    mtimes_before = parquet_file_mtimes(lake)

    land_file(spark, raw, 2, "03-01-2021.csv", 4, line(20))
    land_file(spark, raw, 3, "03-01-2021.csv", 6, line(30), header="nonsense")
    land_file(spark, raw, 4, "notes.txt", 6, "no report")
    assert run_ingest() == [3]
    assert run_ingest() == []
    assert parquet_file_mtimes(lake) == mtimes_before

    land_file(spark, raw, 5, "03-01-2021.csv.gz", 5, line(50))
    os.utime(write_raw_report(raw, "03-02-2021.csv", line(60)), (1e9, 1e9))
    run_ingest()
    assert counts(spark, lake) == [(MARCH[1], 50), (MARCH[2], 60)]
    assert len(list(raw.rglob("03-0*"))) == 5
