"""Replace a set of table directories with data derived from those same directories.

New data is written once to a staging directory and then renamed into place. A marker file lists the
directories during the swap, so the next job can complete it if it is interrupted. No data is
deleted: like old object versions in a bucket, replaced directories stay under ``_replaced`` until
the table's owner removes them.
"""

import uuid
from collections.abc import Collection
from posixpath import dirname

from pyspark.sql import SparkSession

from epitally.sources.files import FileSystem, parallel_map


class FolderSwaps:
    """Manage directory swaps for the table under ``root``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._fs = FileSystem(spark, root)
        self._rewrites = f"{root}/_rewrites"

    def new_stage(self) -> str:
        """Return a unique staging path. Data written there must mirror the table's layout."""
        return f"{self._rewrites}/{uuid.uuid4().hex}"

    def swap_in(self, staging_dir: str, paths: Collection[str]) -> None:
        """Replace ``paths`` with their staged versions. Paths missing from staging end up empty."""
        self._fs.write_marker(f"{staging_dir}/_pending", ",".join(paths))
        self._finish(staging_dir)
        self._fs.remove_staging(staging_dir)

    def unfinished(self) -> list[str]:
        """Return the staging directories whose swap has started but not completed."""
        staging_dirs = (
            f"{self._rewrites}/{name}" for name in self._fs.children(self._rewrites)
        )
        return [path for path in staging_dirs if self._fs.exists(f"{path}/_pending")]

    def finish_all(self) -> None:
        """Complete any interrupted swaps. Call this before reading the data to be replaced."""
        for staging_dir in self.unfinished():
            self._finish(staging_dir)

    def _finish(self, staging_dir: str) -> None:
        fs = self._fs
        backup_dir = f"{self._root}/_replaced/{staging_dir.rsplit('/', 1)[1]}"
        paths = fs.first_line(f"{staging_dir}/_pending").split(",")
        for parent in set(map(dirname, paths)):
            fs.make_folder(f"{self._root}/{parent}")
            fs.make_folder(f"{backup_dir}/{parent}")

        def swap(path: str) -> None:
            # Create the backup first, even if it is only an empty directory, so that a retry
            # never mistakes the new data for the old.
            if not fs.exists(f"{backup_dir}/{path}"):
                self._move(f"{self._root}/{path}", f"{backup_dir}/{path}")
            if not fs.exists(f"{self._root}/{path}"):
                self._move(f"{staging_dir}/{path}", f"{self._root}/{path}")

        parallel_map(swap, paths)
        fs.rename(f"{staging_dir}/_pending", f"{staging_dir}/_finished")

    def _move(self, source: str, target: str) -> None:
        if self._fs.exists(source):
            self._fs.rename(source, target)
        else:
            self._fs.make_folder(target)
