"""A copy-on-write versioned lake that supports time travel and restore.

Each change writes only the affected report dates to a new directory. A version is a small manifest
that maps each date to its directory. The manifest is written last, so a failed job never affects
any version. Data is never overwritten, and a restore is a metadata-only operation.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.revisions import apply_revisions, get_latest_revisions
from epitally.plans.ingest import to_lake_rows, scan_days
from epitally.sources.files import FileSystem, batched_listing
from epitally.sources.lake import (
    LAKE_SCHEMA,
    VERSIONS_FOLDER,
    Lake,
    day_partition_path,
    collect_report_days,
)
from epitally.workspace import materialize


class VersionedLake:
    """A lake under ``root`` with versions numbered from 1. Supports only one writer at a time.

    Every write commits a new version and returns its number, even if no rows changed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._fs = FileSystem(spark, root)
        self._data = f"{root}/_data"
        self._versions = f"{root}/{VERSIONS_FOLDER}"

    def versions(self) -> list[int]:
        """Return all version numbers, oldest first."""
        return sorted(
            int(name) for name in self._fs.children(self._versions) if name.isdigit()
        )

    def read(
        self, version: int | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a version (latest by default). With ``days``, only those partitions are listed."""
        paths = [
            f"{self._data}/{change_dir}/{day_partition_path(day)}"
            for day, change_dir in self._folders(version).items()
            if days is None or day in days
        ]
        reader = self._spark.read.schema(LAKE_SCHEMA)
        with batched_listing(self._spark):
            df = reader.options(**{"basePath": self._data} if paths else {}).parquet(
                *paths
            )
        return df.select(*LAKE_SCHEMA.names)

    def overwrite(self, df: DataFrame) -> int:
        """Commit a version that replaces the entire lake with ``df``."""
        return self._commit(self._write(df))

    def load_days(self, raw: str, days: Collection[date]) -> int:
        """Replace each of ``days`` that has an accepted report in the raw zone."""
        df, report = scan_days(self._spark, raw, days)
        return self._replace_days(to_lake_rows(df), report.loaded_days)

    def merge_revisions(self, revisions: DataFrame) -> int:
        """Apply corrections to the latest version."""
        latest_revisions = materialize(get_latest_revisions(revisions))
        days = set(collect_report_days(latest_revisions))
        return self._replace_days(
            apply_revisions(self.read(days=days), latest_revisions), days
        )

    def restore(self, version: int, start: date, end: date) -> int:
        """Restore the dates from ``start`` through ``end`` to an earlier version."""
        if start > end:
            raise ValueError(f"The first date {start} is after the last date {end}")
        unchanged = {
            day: change_dir
            for day, change_dir in self._folders().items()
            if not start <= day <= end
        }
        restored = {
            day: change_dir
            for day, change_dir in self._folders(version).items()
            if start <= day <= end
        }
        return self._commit(unchanged | restored)

    def _replace_days(self, df: DataFrame, days: Collection[date]) -> int:
        unchanged = {
            day: change_dir
            for day, change_dir in self._folders().items()
            if day not in days
        }
        return self._commit(unchanged | (self._write(df) if days else {}))

    def _write(self, df: DataFrame) -> dict[date, str]:
        change_dir = f"change=c{uuid.uuid4().hex}"
        change_lake = Lake(self._spark, f"{self._data}/{change_dir}")
        change_lake.overwrite(df)
        return dict.fromkeys(change_lake.filed_days(), change_dir)

    def _folders(self, version: int | None = None) -> dict[date, str]:
        versions = self.versions()
        if version is not None and version not in versions:
            raise ValueError(f"{self._versions} has no version {version}")
        if not versions:
            return {}
        manifest = json.loads(
            self._fs.first_line(f"{self._versions}/{version or versions[-1]}")
        )
        return {
            date.fromisoformat(day): change_dir for day, change_dir in manifest.items()
        }

    def _commit(self, dirs_by_day: Mapping[date, str]) -> int:
        if not all(
            name.startswith(("_", ".")) for name in self._fs.children(self._root)
        ):
            raise ValueError(
                f"{self._root} holds a plain lake, which a version would hide"
            )
        version = max(self.versions(), default=0) + 1
        manifest = {
            day.isoformat(): change_dir
            for day, change_dir in sorted(dirs_by_day.items())
        }
        self._fs.write_marker(f"{self._versions}/{version}", json.dumps(manifest))
        return version
