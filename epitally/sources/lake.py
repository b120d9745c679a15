"""The lake: typed Parquet, partitioned by year and report date.

Every write replaces whole report date partitions. The date comes from the file name, never from
``last_update``, since overwriting by event time would delete rows loaded from other reports.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import compress
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from epitally.schema import LOADED_REPORT_SCHEMA
from epitally.sources.files import (
    FileSystem,
    batched_listing,
    gathered_by,
    parallel_map,
)
from epitally.sources.swaps import FolderSwaps

# The report columns plus optional metadata: the revision that produced the row, the number of
# copies it represents, and whether it was kept past retention as the baseline of its series.
LAKE_SCHEMA = StructType(
    [
        *LOADED_REPORT_SCHEMA,
        StructField("revision_id", LongType()),
        StructField("copies", LongType()),
        StructField("is_baseline", BooleanType()),
    ]
)
_PARTITION_COLUMNS = ("report_year", "report_date")
# Marker file in a date partition that received revisions before its report was loaded.
_AWAITS_REPORT = "_awaits_report"
# Marker file in the lake root that stores the earliest retained date once older dates have expired.
_RETAINED_FROM = "_retained_from"
VERSIONS_FOLDER = "_versions"


class Lake:
    """A Parquet table under ``root``. Columns missing from a file are read as null.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._fs = FileSystem(spark, root)
        self._swaps = FolderSwaps(spark, root)

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Lake":
        """Open a lake that must exist and be consistent, for jobs that publish what they read."""
        lake = cls(spark, root)
        if not lake._fs.exists(root):
            raise FileNotFoundError(f"There is no lake at {root}")
        if lake._fs.exists(f"{root}/{VERSIONS_FOLDER}"):
            raise ValueError(
                f"{root} keeps versions, and must be read as a VersionedLake"
            )
        if lake._swaps.unfinished():
            raise RuntimeError(
                f"A job is rewriting {root}, or has stopped and must be run again"
            )
        return lake

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``. A lake that does not exist reads as empty.

        Unpartitioned Parquet files in plain year directories or directly in ``root`` are also read,
        even alongside date partitions. Of the date partitions, only the requested ones are listed.
        """
        entries = self._entries()
        unpartitioned = [
            f"{self.root}/{name}" for name in entries if not _is_year_partition(name)
        ]
        if days is None:
            partitioned = [
                f"{self.root}/{name}" for name in entries if _is_year_partition(name)
            ]
        else:
            partitioned = [
                f"{self.root}/{day_partition_path(day)}"
                for day in self.filed_days() & set(days)
            ]
        if entries and not any(
            _is_year_partition(name) or name.isdigit() for name in entries
        ):
            unpartitioned = [self.root]

        def read_parquet(paths: list[str], **options: object) -> DataFrame:
            reader = self.spark.read.schema(LAKE_SCHEMA).options(**options)
            return reader.parquet(*paths).select(*LAKE_SCHEMA.names)

        with batched_listing(self.spark):
            dfs = [read_parquet(partitioned, basePath=self.root)] if partitioned else []
            if unpartitioned or not partitioned:
                dfs.append(
                    read_parquet(
                        unpartitioned, recursiveFileLookup=unpartitioned != [self.root]
                    )
                )
        df = reduce(DataFrame.union, dfs)
        return df if days is None else df.filter(report_date_in(days))

    def filed_days(self) -> set[date]:
        """Return the dates of all loaded or revised partitions, including empty ones."""
        year_dirs = [
            f"{self.root}/{name}"
            for name in self._entries()
            if _is_year_partition(name)
        ]
        specs = (
            name.partition("=")
            for path in year_dirs
            for name in self._fs.children(path)
        )
        return {
            date.fromisoformat(day)
            for column, _, day in specs
            if column == "report_date"
        }

    def days_awaiting_report(self, days: Collection[date]) -> set[date]:
        """Return the dates in ``days`` that have been revised but never loaded."""
        days = list(days)
        markers = [
            f"{self.root}/{day_partition_path(day)}/{_AWAITS_REPORT}" for day in days
        ]
        return set(compress(days, parallel_map(self._fs.exists, markers)))

    def retained_from(self) -> date:
        """Return the earliest retained date, or ``date.min`` if no reports have expired."""
        marker = f"{self.root}/{_RETAINED_FROM}"
        if not self._fs.exists(marker):
            return date.min
        return date.fromisoformat(self._fs.first_line(marker))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire lake with ``df``."""
        self._write(df, "static")

    def succeed(
        self, source: "Lake", df: DataFrame, retained_from: date = date.min
    ) -> None:
        """Like ``overwrite``, but carry over the retention and pending markers of ``source``."""
        self.overwrite(df)
        self._await_reports(source.days_awaiting_report(self.filed_days()))
        if (cutoff_date := max(retained_from, source.retained_from())) > date.min:
            self._fs.write_marker(
                f"{self.root}/{_RETAINED_FROM}", cutoff_date.isoformat()
            )

    def replace_days(self, df: DataFrame, days: Collection[date]) -> dict[int, int]:
        """Overwrite the partitions for ``days`` with ``df`` and return the row count per year.

        Other partitions are untouched. A date in ``days`` with no rows is left empty.
        """
        self._require_filed_by_date()
        self._fs.make_folder(self.root)
        self.finish_rewrites()
        return self._replace_days(df, days)

    def rewrite_days(
        self, df: DataFrame, days: Collection[date], reported: bool = False
    ) -> None:
        """Like ``replace_days``, for a DataFrame derived from the partitions it overwrites.

        Rows are written once to staging, then the partition directories are swapped. If the job is
        interrupted, ``finish_rewrites`` completes the swap; call it before reading the rows to
        rewrite. Dates never loaded stay marked as awaiting a report unless ``reported`` is true.
        """
        if not days:
            return
        self._require_filed_by_date()
        staging_dir = self._swaps.new_stage()
        staged = Lake(self.spark, staging_dir)
        staged.overwrite(df)
        if not reported:
            staged._await_reports(
                (set(days) - self.filed_days()) | self.days_awaiting_report(days)
            )
        self._swaps.swap_in(staging_dir, [day_partition_path(day) for day in days])

    def finish_rewrites(self) -> None:
        """Complete any rewrite left unfinished by an earlier job."""
        self._swaps.finish_all()

    def _await_reports(self, days: Collection[date]) -> None:
        markers = [
            f"{self.root}/{day_partition_path(day)}/{_AWAITS_REPORT}" for day in days
        ]
        parallel_map(self._fs.write_marker, markers)

    def _entries(self) -> list[str]:
        return [
            name
            for name in self._fs.children(self.root)
            if not name.startswith(("_", "."))
        ]

    def _require_filed_by_date(self) -> None:
        if not all(map(_is_year_partition, self._entries())):
            raise ValueError(
                f"{self.root} is not filed by report date, so no day can be replaced"
            )

    def _replace_days(self, df: DataFrame, days: Collection[date]) -> dict[int, int]:
        if not days:
            return {}
        years = sorted({day.year for day in days})
        metrics = self._write(
            df,
            "dynamic",
            collect_set("report_date").alias("days"),
            *(count_if(col("report_year") == year).alias(str(year)) for year in years),
        )
        empty_df = df.drop(*_PARTITION_COLUMNS).limit(0)
        for day in set(days) - set(metrics["days"]):
            partition_dir = f"{self.root}/{day_partition_path(day)}"
            if self._fs.exists(partition_dir):
                empty_df.write.mode("overwrite").parquet(partition_dir)
        return {year: metrics[str(year)] for year in years}

    def _write(
        self, df: DataFrame, overwrite_mode: str, *metrics: Column
    ) -> dict[str, Any]:
        """Write ``df`` and return the ``metrics`` observed during the write."""
        observation = Observation()
        with_year_df = df.withColumn("report_year", F.year("report_date"))
        with gathered_by(with_year_df, "report_date") as output_df:
            writer = (
                output_df.observe(observation, *metrics) if metrics else output_df
            ).write
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", overwrite_mode
            )
            writer.partitionBy(*_PARTITION_COLUMNS).parquet(self.root)
        return observation.get if metrics else {}


def _is_year_partition(name: str) -> bool:
    return name.startswith("report_year=")


def day_partition_path(day: date) -> str:
    """Return the partition path for a report date, relative to the lake root."""
    return f"report_year={day.year}/report_date={day}"


def collect_report_days(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct report dates. The result is small: at most one per day."""
    return sorted(
        row.report_date for row in df.select("report_date").distinct().collect()
    )


def report_date_in(days: Collection[date]) -> Column:
    """Build a predicate for report dates in ``days``. On a lake it enables partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"report_date IN ({date_literals})") if date_literals else lit(False)
