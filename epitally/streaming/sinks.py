"""Idempotent Parquet sinks that provide exactly-once output even when a batch is retried."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from epitally.sources.files import FileSystem

_FOLDER_PREFIX = "batch="
_COMPLETION_MARKER = "_complete"


class AppendOnlyTable:
    """An append-only table with one directory per batch, which is overwritten on retry."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._fs = FileSystem(spark, root)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit one batch."""
        folder = self._folder(batch_id)
        rows.write.mode("overwrite").parquet(folder)
        self._fs.write_marker(f"{folder}/{_COMPLETION_MARKER}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read committed batches, optionally only those ``before`` a batch ID; None if none exist."""
        names = [
            name
            for name in self._fs.children(self._root)
            if name.startswith(_FOLDER_PREFIX)
        ]
        batch_ids = sorted(int(name.removeprefix(_FOLDER_PREFIX)) for name in names)
        folders = [
            self._folder(batch_id)
            for batch_id in batch_ids
            if before is None or batch_id < before
        ]
        # A batch starts only after the previous one commits, so only the last can be incomplete.
        if folders and not self._fs.exists(f"{folders[-1]}/{_COMPLETION_MARKER}"):
            folders.pop()
        return self._spark.read.parquet(*folders) if folders else None

    def read_batch(self, batch_id: int) -> DataFrame | None:
        """Read one batch, or return None if it is not committed."""
        folder = self._folder(batch_id)
        is_committed = self._fs.exists(f"{folder}/{_COMPLETION_MARKER}")
        return self._spark.read.parquet(folder) if is_committed else None

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/{_FOLDER_PREFIX}{batch_id}"


class SnapshotTable:
    """A table that is fully overwritten by each batch.

    Writes alternate between two directories. A batch reads the last committed one and overwrites
    the other, so a failure always leaves a complete snapshot and old snapshots do not accumulate.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._fs = FileSystem(spark, root)
        self._folders = (f"{root}/a", f"{root}/b")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest snapshot, or the latest ``before`` a batch ID; None if there is none."""
        folder = self._latest(before)
        return self._spark.read.parquet(folder) if folder else None

    def note(self) -> str | None:
        """Return the note stored with the latest snapshot, or None if there is no snapshot."""
        folder = self._latest(None)
        return (
            folder
            and self._fs.first_line(f"{folder}/{_COMPLETION_MARKER}").partition(" ")[2]
        )

    def supersede(self, rows: DataFrame, note: str) -> None:
        """Write the next snapshot, for jobs that identify snapshots by note instead of batch ID."""
        self.replace(rows, max(self._complete(), default=-1) + 1, note)

    def replace(self, rows: DataFrame, batch_id: int, note: str = "") -> None:
        """Write and commit ``rows`` as the full snapshot for ``batch_id``."""
        previous_folder = self._latest(before=batch_id)
        folder = next(folder for folder in self._folders if folder != previous_folder)
        rows.write.mode("overwrite").parquet(folder)
        self._fs.write_marker(f"{folder}/{_COMPLETION_MARKER}", f"{batch_id} {note}")

    def upsert(self, rows: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Upsert a batch, replacing existing rows that match on ``keys``."""
        if (existing := self.read(before=batch_id)) is not None:
            combined = rows.withColumn("_is_new", lit(True)).unionByName(
                existing.withColumn("_is_new", lit(False))
            )
            latest_row = max_by(struct(*rows.columns), "_is_new").alias("newest")
            rows = combined.groupBy(*keys).agg(latest_row).select("newest.*")
        self.replace(rows, batch_id)

    def _complete(self) -> dict[int, str]:
        markers = {folder: f"{folder}/{_COMPLETION_MARKER}" for folder in self._folders}
        return {
            int(self._fs.first_line(marker).split()[0]): folder
            for folder, marker in markers.items()
            if self._fs.exists(marker)
        }

    def _latest(self, before: int | None) -> str | None:
        committed = self._complete()
        batch_ids = [
            batch_id for batch_id in committed if before is None or batch_id < before
        ]
        return committed[max(batch_ids)] if batch_ids else None
