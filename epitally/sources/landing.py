"""Write deliveries from the file and line tables to the raw zone as CSV files."""

import re
import uuid
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from epitally.functions.dates import report_date
from epitally.operators.segments import (
    SEGMENT,
    SegmentBoundaries,
    find_segment_boundaries,
)
from epitally.session import get_shuffle_partitions
from epitally.sources.files import FileSystem, parallel_map
from epitally.sources.raw_zone import delivery_folder, list_files_for_years, part_name

# Exclude file names that allow path traversal, are hidden, or could be mistaken for a part file.
_SAFE_NAME_PATTERN = re.compile(r"(?!part-)[A-Za-z0-9][A-Za-z0-9 ._()-]{0,199}")
_UNSAFE_NAME_PLACEHOLDER = "unsafe-name"


def land_deliveries(files: DataFrame, lines: DataFrame, root: str) -> int:
    """Write each delivery in ``files`` to the raw zone and return the number of new deliveries.

    Each file contains its ``header_line`` followed by its ``lines`` ordered by ``line_id``, and is
    gzipped if its name ends in ``.gz``. Executors write to a hidden staging directory, then each
    delivery is moved into place with a single rename. Readers never see a partial delivery, and
    existing deliveries are never modified.
    """
    fs = FileSystem(files.sparkSession, root)
    deliveries = _find_pending_deliveries(fs, files, root)
    staging_dir = f"{root}/_landing-{uuid.uuid4().hex}"
    staged_parts: dict[int, list[str]] = {}
    boundaries = find_segment_boundaries(
        lines.filter(_build_delivery_filter(deliveries.values())),
        ["file_id"],
        ["line_id"],
    )
    for codec, is_gzipped in (("none", False), ("gzip", True)):
        if batch := [
            d for d in deliveries.values() if d.file_name.endswith(".gz") == is_gzipped
        ]:
            text_df = _build_file_parts(
                files.filter(_build_delivery_filter(batch)),
                lines.filter(_build_delivery_filter(batch)),
                boundaries,
            )
            text_df.write.partitionBy("file_id", "part").text(
                f"{staging_dir}/{codec}", compression=codec
            )
            staged_parts |= _list_parts_by_file(fs, f"{staging_dir}/{codec}")

    def publish(folder: str, delivery: Row) -> None:
        _publish_delivery(
            fs, staged_parts[delivery.file_id], delivery.file_name, f"{root}/{folder}"
        )

    for year in {delivery.year for delivery in deliveries.values()}:
        fs.make_folder(f"{root}/{year}")
    parallel_map(publish, deliveries, deliveries.values())
    fs.remove_staging(staging_dir)
    return len(deliveries)


def _find_pending_deliveries(
    fs: FileSystem, files: DataFrame, root: str
) -> dict[str, Row]:
    """Return deliveries not yet landed, keyed by directory. Non-reports use their landing year."""
    year = coalesce(F.year(report_date(col("file_name"))), F.year("landed_at"))
    listing = files.select(
        "file_id", "file_name", "landed_at", year.alias("year")
    ).collect()
    paths = list_files_for_years(fs, root, {row.year for row in listing})
    existing_folders = {"/".join(path.split("/")[-3:-1]) for path in paths}
    by_folder = {
        delivery_folder(row.year, row.landed_at, row.file_id): row for row in listing
    }
    return {
        folder: row
        for folder, row in by_folder.items()
        if folder not in existing_folders
    }


def _build_delivery_filter(deliveries: Iterable[Row]) -> str:
    """Build an IN predicate on ``file_id``. Unlike a join, it lets the scan skip other files."""
    file_ids = ", ".join(str(delivery.file_id) for delivery in deliveries)
    return f"file_id IN ({file_ids})" if file_ids else "false"


def _build_file_parts(
    files: DataFrame, lines: DataFrame, boundaries: SegmentBoundaries | None
) -> DataFrame:
    """Return each file's lines in order, splitting files too large for one task into parts."""
    parts = files.select("file_id", lit(0).alias("part"))
    if boundaries:
        lines = boundaries.assign(lines).withColumnRenamed(SEGMENT, "part")
        parts = parts.union(
            lines.filter(col("part") > 0).select("file_id", "part").distinct()
        )
    else:
        lines = lines.withColumn("part", lit(0))
    # Headers have a null line_id, so they sort first within each part.
    headers = parts.join(files, "file_id").select(
        "file_id", "part", coalesce("header_line", lit("")).alias("line_text")
    )
    return (
        lines.select("file_id", "part", "line_id", "line_text")
        .unionByName(headers, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(files.sparkSession), "file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_id")
        .drop("line_id")
    )


def _list_parts_by_file(fs: FileSystem, staging_dir: str) -> dict[int, list[str]]:
    """Map each file ID to its ordered part files, based on the ``file_id=/part=`` directories."""

    def parse_ids(path: str) -> list[int]:
        return [int(name.split("=")[1]) for name in path.split("/")[-3:-1]]

    paths = sorted(fs.data_files(staging_dir), key=parse_ids)
    return {
        file_id: list(parts)
        for file_id, parts in groupby(paths, lambda path: parse_ids(path)[0])
    }


def _publish_delivery(
    fs: FileSystem, parts: list[str], file_name: str, target_dir: str
) -> None:
    safe_name = (
        file_name
        if _SAFE_NAME_PATTERN.fullmatch(file_name)
        else _UNSAFE_NAME_PLACEHOLDER
    )
    staging_dir = parts[0].rsplit("/", 1)[0]
    for part_number, path in enumerate(parts):
        fs.rename(path, f"{staging_dir}/{part_name(safe_name, part_number)}")
    fs.rename(staging_dir, target_dir)
