"""The raw zone: CSV files as delivered, plain or gzipped, with one directory per year.

A report can be placed directly in its year directory. The landing time of such a standalone file is
its modification time::

    raw/2021/06-30-2021.csv

To keep multiple deliveries with the same file name, each gets a directory named after its landing
time and file ID. A very large delivery is split into parts, each with the same header::

    raw/2021/20210701T051500.000000_417/06-30-2021.csv.gz
    raw/2021/20210701T051500.000000_417/part-00001.06-30-2021.csv.gz
"""

import re
from collections.abc import Collection
from datetime import date, datetime
from posixpath import dirname

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, substring_index

from epitally.functions.dates import report_names
from epitally.functions.text import csv_fields, is_blank
from epitally.session import get_shuffle_partitions
from epitally.sources.files import FileSystem, batched_listing, parallel_map

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"header": "true", "quote": '"', "escape": '"'}

# Gzip is not splittable. Lines are repartitioned before parsing if a gzip file exceeds this size.
MAX_UNSPLIT_BYTES_SETTING = "spark.epitally.maxUnsplitBytes"
DEFAULT_MAX_UNSPLIT_BYTES = 32 << 20

# Unlike the text reader, the CSV reader skips each file's header. Using two Unicode noncharacters
# as the delimiter keeps the remaining lines intact.
_WHOLE_LINE_CSV_OPTIONS = {"header": "true", "sep": "\ufdd0\ufdd1", "quote": "\ufdd2"}
_LANDED_AT_FORMAT = "%Y%m%dT%H%M%S.%f"
_DELIVERY_FOLDER_PATTERN = re.compile(r".*/(\d{8}T\d{6}\.\d{6})_(-?\d+)")
_PART_PREFIX_PATTERN = re.compile(r"^part-\d+\.")
_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")
_LISTING_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "header_line": pa.string(),
        "landed_at": pa.timestamp("us"),
        "paths": pa.list_(pa.string()),
    }
)


def delivery_folder(year: int, landed_at: datetime, file_id: int) -> str:
    """Return a delivery's directory, relative to the raw zone root."""
    return f"{year}/{landed_at:{_LANDED_AT_FORMAT}}_{file_id}"


def part_name(file_name: str, part_number: int) -> str:
    """Return the file name for one part of a delivery. The first part keeps the original name."""
    return f"part-{part_number:05d}.{file_name}" if part_number else file_name


def file_key(path: Column | str) -> Column:
    """Return a file's parent directory and name as a join key independent of the path prefix."""
    return substring_index(path, "/", -2)


def list_files_for_years(
    fs: FileSystem, root: str, years: Collection[int]
) -> list[str]:
    """List the files in the raw zone, skipping year directories not in ``years``."""
    names = [name for name in fs.children(root) if not name.startswith(("_", "."))]
    selected_names = [
        name for name in names if not name.isdecimal() or int(name) in years
    ]
    return fs.data_files(*(f"{root}/{_escape_glob(name)}" for name in selected_names))


def list_deliveries(
    spark: SparkSession, root: str, days: Collection[date], *, in_any_year: bool = False
) -> DataFrame:
    """Return one row per report delivery for ``days``, with its header line and ``paths``.

    Only the first line of each matching delivery is read, and no other file is opened. Both the
    report's year and the following year are searched, since it may have arrived in either. With
    ``in_any_year``, all years are searched.
    """
    fs = FileSystem(spark, root)
    expected_names = {name for day in days for name in report_names(day)}
    paths_by_delivery: dict[tuple[str, str], list[str]] = {}
    years = (
        range(10_000) if in_any_year else {day.year + n for day in days for n in (0, 1)}
    )
    for path in list_files_for_years(fs, root, years):
        folder, name = path.rsplit("/", 1)
        if _DELIVERY_FOLDER_PATTERN.fullmatch(folder):
            name = _PART_PREFIX_PATTERN.sub("", name)
        if name in expected_names:
            paths_by_delivery.setdefault((folder, name), []).append(path)

    def read_metadata(
        delivery_key: tuple[str, str], fallback_id: int
    ) -> dict[str, object]:
        folder, name = delivery_key
        paths = paths_by_delivery[delivery_key]
        if match := _DELIVERY_FOLDER_PATTERN.fullmatch(folder):
            landed_at = datetime.strptime(match[1], _LANDED_AT_FORMAT)
            file_id = int(match[2])
        else:
            landed_at = fs.modified_at(paths[0])
            file_id = fallback_id
        return {
            "file_id": file_id,
            "file_name": name,
            "header_line": fs.first_line(paths[0]),
            "landed_at": landed_at,
            "paths": paths,
        }

    # Standalone files have no file ID, so they get negative synthetic IDs.
    deliveries = parallel_map(
        read_metadata, paths_by_delivery, range(-len(paths_by_delivery), 0)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(deliveries, _LISTING_SCHEMA),
        "file_id long, file_name string, header_line string, landed_at timestamp_ntz,"
        " paths array<string>",
    )


def scan_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse the non-blank lines of ``deliveries`` into ``fields``, joined with delivery metadata.

    All files are read in a single scan regardless of their headers, and a line may have any number
    of fields. The listing is safe to broadcast: it has one row per file, like the file index that
    Spark already holds for the scan.
    """
    spark = deliveries.sparkSession
    paths_df = deliveries.withColumn("path", explode("paths")).drop("paths")
    listing = paths_df.toArrow()
    paths = listing["path"].to_pylist()
    with batched_listing(spark):
        reader = spark.read.schema("line_text string").options(
            **_WHOLE_LINE_CSV_OPTIONS
        )
        lines = reader.csv(list(map(_escape_glob, paths)))
    lines = lines.select(file_key("_metadata.file_path").alias("file"), "line_text")
    if _has_large_gzip(spark, paths):
        lines = lines.repartition(get_shuffle_partitions(spark))
    files = spark.createDataFrame(listing, paths_df.schema).withColumn(
        "file", file_key("path")
    )
    return (
        lines.filter(~is_blank(col("line_text")))
        .select("file", csv_fields(col("line_text")).alias("fields"))
        .join(broadcast(files), "file")
        .drop("file", "path")
    )


def scan_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files, directories or glob patterns into string columns named by the header.

    All files must have the same header. A mismatch fails the scan instead of misaligning columns.
    """
    return spark.read.options(**CSV_DIALECT).csv(paths, enforceSchema=False)


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


def _has_large_gzip(spark: SparkSession, paths: list[str]) -> bool:
    """Return whether any standalone gzip file exceeds the size limit.

    Delivery directories are skipped because large deliveries are split into parts when they land.
    """
    gzip_paths = [
        p
        for p in paths
        if p.endswith(".gz") and not _DELIVERY_FOLDER_PATTERN.fullmatch(dirname(p))
    ]
    if not gzip_paths:
        return False
    max_bytes = int(
        spark.conf.get(MAX_UNSPLIT_BYTES_SETTING, None) or DEFAULT_MAX_UNSPLIT_BYTES
    )
    return (
        max(parallel_map(FileSystem(spark, gzip_paths[0]).size, gzip_paths)) > max_bytes
    )
