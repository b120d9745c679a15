"""Incrementally ingest reports that have landed in the raw zone since the last run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from epitally.functions.dates import report_date
from epitally.layouts import FIRST_REPORT_DAY
from epitally.operators.conform import conform_fields
from epitally.operators.deliveries import (
    validate_headers_by_date,
    get_current_deliveries,
    is_accepted,
)
from epitally.plans.ingest import RejectedFile, to_lake_rows, report_rejected
from epitally.sources.files import FileSystem, batched_listing
from epitally.sources.lake import Lake, collect_report_days
from epitally.sources.raw_zone import file_key, list_deliveries, scan_deliveries
from epitally.streaming.runner import drain, disable_max_file_age
from epitally.workspace import materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def ingest_new_reports(
    spark: SparkSession,
    raw: str,
    lake: str,
    checkpoint: str,
    *,
    since: date = FIRST_REPORT_DAY,
    files_per_batch: int | None = None,
) -> list[RejectedFile]:
    """Load the reports that have landed since the last run and return the rejected files.

    The stream is used only for file discovery and never reads or deletes files. Each date gets its
    latest accepted delivery regardless of discovery order; rejected or older deliveries have no
    effect. Files overwritten in place are not detected; reload their dates with ``ingest_day``.
    Reports dated before ``since`` are ignored.
    """
    FileSystem(spark, raw).make_folder(raw)
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_date = report_date(substring_index("path", "/", -1))
    new_reports = (
        disable_max_file_age(reader)
        .load(raw, recursiveFileLookup=True)
        .select(file_key("path").alias("file"), file_date.alias("report_date"))
        .filter(col("report_date") >= since)
    )
    rejected: list[RejectedFile] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = materialize(
            validate_headers_by_date(
                list_deliveries(
                    spark, raw, collect_report_days(batch_df), in_any_year=True
                )
            )
            .withColumn("file", file_key(col("paths")[0]))
            .join(batch_df.select("file", lit(True).alias("is_new")), "file", "left")
            .drop("file")
        )
        deliveries_to_load = get_current_deliveries(
            deliveries.filter(is_accepted())
        ).filter("is_new")
        rows = to_lake_rows(conform_fields(scan_deliveries(deliveries_to_load)))
        Lake(spark, lake).replace_days(rows, collect_report_days(deliveries_to_load))
        rejected.extend(
            report_rejected(deliveries.filter(col("is_new") & ~is_accepted()))
        )

    with batched_listing(spark):
        drain(new_reports, checkpoint, process_batch)
    return sorted(rejected)
