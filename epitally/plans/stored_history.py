"""A stored history that is brought up to date from newly loaded rows instead of being rebuilt."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, equal_null, lit
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from epitally.functions.dates import week_start
from epitally.functions.hashing import row_hash
from epitally.operators.history import (
    HISTORY_COLUMNS,
    OBSERVATION_COLUMNS,
    SERIES_ORDER,
    cumulative_to_increment,
    project_observations,
)
from epitally.operators.restatement import (
    compute_closing_counts,
    compute_net_changes,
    compute_opening_counts,
    restate_increments,
)
from epitally.schema import LOADED_REPORT_SCHEMA
from epitally.sources.catalog import overwrite_dataset
from epitally.sources.files import FileSystem, batched_listing, gathered_by
from epitally.sources.swaps import FolderSwaps
from epitally.workspace import materialize

_SERIES_WEEK_FIELDS = [
    StructField("coordinates", StringType()),
    StructField("week", DateType()),
]
_OBSERVATION_FIELDS = [LOADED_REPORT_SCHEMA[name] for name in SERIES_ORDER]
_SCHEMAS = {
    "rows": StructType(
        [*_SERIES_WEEK_FIELDS, *_OBSERVATION_FIELDS, StructField("diff", IntegerType())]
    ),
    "closings": StructType([*_SERIES_WEEK_FIELDS, LOADED_REPORT_SCHEMA["confirmed"]]),
}


class StoredHistory:
    """The history stored under ``root``, partitioned by the week of ``last_update``.

    Alongside ``rows``, it stores weekly closing counts per series and a log of processed batches
    (``arrivals``). All three are committed together, even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._fs = FileSystem(spark, root)
        self._swaps = FolderSwaps(spark, root)

    def read(self, since: date = date.min, until: date = date.max) -> DataFrame:
        """Return the same rows as ``full_history`` over all stored or added reports.

        With ``since`` or ``until``, only week partitions that overlap the date range are read.
        """
        weeks = _filter_overlapping_weeks(self._weeks("rows"), since, until)
        return self._read("rows", weeks).select(*HISTORY_COLUMNS)

    def observations(self) -> DataFrame:
        """Return all stored rows as cumulative observations, without increments."""
        return self._read("rows").select(*OBSERVATION_COLUMNS)

    def arrivals(self) -> list[str]:
        """Finish any interrupted update, then return the IDs of all processed batches."""
        self._swaps.finish_all()
        return self._fs.children(f"{self._root}/arrivals")

    def rebuild(self, reports: DataFrame, arrival_id: str | None = None) -> None:
        """Rebuild the history from ``reports``, overwriting any existing data."""
        self._swaps.finish_all()
        observations = _to_observations(reports)
        staging_dir = self._swaps.new_stage()
        staged = StoredHistory(self._spark, staging_dir)
        staged._write("rows", cumulative_to_increment(observations.drop("loaded_at")))
        staged._write("closings", compute_closing_counts(staged._read("rows")))
        self._fs.write_marker(
            f"{staging_dir}/arrivals/{arrival_id or _compute_fingerprint(observations)}"
        )
        self._swaps.swap_in(staging_dir, ["rows", "closings", "arrivals"])

    def add(
        self,
        reports: DataFrame,
        arrival_id: str | None = None,
        since: date = date.min,
        columns: Sequence[str] = HISTORY_COLUMNS,
    ) -> DataFrame:
        """Add a batch of lake rows and return the changed history rows with ``copies_change``.

        Replaying a batch is a no-op. Batches are identified by ``arrival_id``, which defaults to a
        fingerprint of their rows. Only week partitions with new or changed rows are read and
        rewritten; for other weeks, only the closing counts are read.

        ``since`` and ``columns`` do not affect what is stored. They limit the returned changes to
        weeks ending on or after ``since`` and to ``columns``, which must include ``diff``.
        """
        processed_ids = self.arrivals()
        staging_dir = self._swaps.new_stage()
        batch_df = overwrite_dataset(
            _to_observations(reports), f"{staging_dir}/arrived"
        )
        arrival_id = arrival_id or _compute_fingerprint(batch_df)
        batch_weeks = _collect_weeks(batch_df)
        if arrival_id in processed_ids or not batch_weeks:
            self._fs.remove_staging(staging_dir)
            return self.read(until=date.min).withColumn(
                "copies_change", lit(0).cast("long")
            )

        batch_df = batch_df.drop("loaded_at").withColumn("is_new", lit(True))

        def union_with_batch(weeks: Collection[date]) -> DataFrame:
            stored_df = self._read("rows", weeks).withColumn("is_new", lit(False))
            return stored_df.unionByName(batch_df, allowMissingColumns=True)

        staged = StoredHistory(self._spark, staging_dir)
        staged._write("closings", compute_closing_counts(union_with_batch(batch_weeks)))
        opening_counts = compute_opening_counts(
            self._read("closings"), staged._read("closings")
        )
        opening_counts = overwrite_dataset(opening_counts, f"{staging_dir}/openings")
        affected_weeks = _collect_weeks(opening_counts.filter("is_reopened"))

        opening_counts = opening_counts.filter(col("week").isin(affected_weeks)).drop(
            "is_reopened"
        )
        restated_df = restate_increments(
            union_with_batch(affected_weeks), opening_counts
        )
        # Write is_new and old_diff too, so changes can be detected without a second sort.
        restated_df.write.partitionBy("week").parquet(f"{staging_dir}/rows")
        with batched_listing(self._spark):
            restated_df = self._spark.read.schema(restated_df.schema).parquet(
                f"{staging_dir}/rows"
            )
        in_range_df = restated_df.filter(
            col("week").isin(_filter_overlapping_weeks(affected_weeks, since))
        )
        changed_df = in_range_df.filter(col("is_new") | ~equal_null("diff", "old_diff"))
        changed_df = materialize(changed_df.select(*columns, "is_new", "old_diff"))

        self._fs.write_marker(f"{staging_dir}/arrivals/{arrival_id}")
        changed_partitions = [f"rows/week={week}" for week in affected_weeks]
        changed_partitions += [f"closings/week={week}" for week in batch_weeks]
        self._swaps.swap_in(
            staging_dir, [*changed_partitions, f"arrivals/{arrival_id}"]
        )
        return compute_net_changes(changed_df, columns)

    def _weeks(self, table: str) -> set[date]:
        name_parts = (
            name.partition("=") for name in self._fs.children(f"{self._root}/{table}")
        )
        return {
            date.fromisoformat(week)
            for column, _, week in name_parts
            if column == "week"
        }

    def _read(self, table: str, weeks: Collection[date] | None = None) -> DataFrame:
        table_path = f"{self._root}/{table}"
        stored_weeks = self._weeks(table)
        paths = [
            f"{table_path}/week={week}"
            for week in stored_weeks
            if weeks is None or week in weeks
        ]
        reader = self._spark.read.schema(_SCHEMAS[table])
        with batched_listing(self._spark):
            return reader.options(**{"basePath": table_path} if paths else {}).parquet(
                *paths
            )

    def _write(self, table: str, df: DataFrame) -> None:
        with gathered_by(df.select(*_SCHEMAS[table].names), "week") as partitioned_df:
            partitioned_df.write.partitionBy("week").parquet(f"{self._root}/{table}")


def _to_observations(reports: DataFrame) -> DataFrame:
    observations = project_observations(reports, keep=["loaded_at"])
    return observations.withColumn("week", week_start("last_update"))


def _collect_weeks(df: DataFrame) -> list[date]:
    return [row.week for row in df.select("week").distinct().collect()]


def _filter_overlapping_weeks(
    weeks: Collection[date], since: date, until: date = date.max
) -> list[date]:
    return [
        week for week in weeks if since - week < timedelta(weeks=1) and week <= until
    ]


def _compute_fingerprint(observations: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows."""
    checksum = F.sum(row_hash(observations.columns).cast("decimal(19,0)"))
    return observations.agg(concat_ws("_", count("*"), checksum)).first()[0]
