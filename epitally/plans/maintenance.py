"""Lake maintenance jobs: corrections, compaction, retention and relabelling.

Only the merge runs in place. The other jobs write a new lake and leave the source unchanged, so
the output can be validated before cutting over and dropping the old lake.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from epitally.functions.hashing import row_hash
from epitally.operators.renames import resolve_renames, with_current_names
from epitally.operators.retention import collapse_copies, expire_with_baseline
from epitally.operators.revisions import apply_revisions, get_latest_revisions
from epitally.schema import DATED_REPORT_COLUMNS
from epitally.sources.files import absolute_path
from epitally.sources.lake import Lake, collect_report_days
from epitally.workspace import materialize

RETENTION_DAYS = 30


class RowMismatchError(RuntimeError):
    """Raised when the rows of a rewritten lake do not match its source."""


def merge_revisions(spark: SparkSession, lake: str, revisions: DataFrame) -> None:
    """Merge corrections into the lake in place. Only dates that have revisions are rewritten."""
    table = Lake(spark, lake)
    table.finish_rewrites()
    latest_revisions = materialize(get_latest_revisions(revisions))
    days = collect_report_days(latest_revisions)
    table.rewrite_days(apply_revisions(table.read(days), latest_revisions), days)


def compact_lake(spark: SparkSession, source: str, target: str) -> None:
    """Collapse duplicates from retried appends into a new lake and verify no data was lost."""
    source_lake, target_lake = _open_source_and_target(spark, source, target)
    source_df = source_lake.read()
    target_lake.succeed(source_lake, collapse_copies(source_df))
    expected = compute_fingerprint(source_df)
    actual = compute_fingerprint(target_lake.read())
    if expected != actual:
        raise RowMismatchError(
            f"{source} holds {expected}, but {target} holds {actual}"
        )


def expire_lake(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date,
    days: int = RETENTION_DAYS,
) -> None:
    """Write the last ``days`` days to a new lake, plus one older baseline row per series."""
    source_lake, target_lake = _open_source_and_target(spark, source, target)
    cutoff = as_of - timedelta(days=days)
    target_lake.succeed(
        source_lake,
        expire_with_baseline(source_lake.read().drop("is_baseline"), cutoff),
        cutoff,
    )


def relabel_countries(
    spark: SparkSession, source: str, target: str, renames: DataFrame
) -> DataFrame:
    """Write a new lake with current country names and return a summary of the name mapping."""
    source_lake, target_lake = _open_source_and_target(spark, source, target)
    source_df = source_lake.read()
    name_mapping = resolve_renames(renames)
    renamed_df = with_current_names(source_df, name_mapping).withColumn(
        "country_region", col("current_name")
    )
    target_lake.succeed(source_lake, renamed_df.select(*source_df.columns))
    label_stats = source_df.groupBy("country_region").agg(
        count("*").alias("n_rows"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    return with_current_names(label_stats, name_mapping).select(
        "country_region", "current_name", "n_steps", "n_rows", "first_date", "last_date"
    )


def compute_fingerprint(rows: DataFrame) -> Row:
    """Return the report count and the sum of row hashes, both weighted by ``copies``.

    Lakes with equal fingerprints contain the same reports with the same duplicate counts.
    The rows do not need to be shuffled.
    """
    copies = coalesce("copies", lit(1))
    checksum = F.sum(row_hash(DATED_REPORT_COLUMNS).cast("decimal(19,0)") * copies)
    return rows.agg(
        F.sum(copies).alias("n_reports"), checksum.alias("checksum")
    ).first()


def _open_source_and_target(
    spark: SparkSession, source: str, target: str
) -> tuple[Lake, Lake]:
    first_path, second_path = sorted(
        f"{absolute_path(spark, path)}/" for path in (source, target)
    )
    if second_path.startswith(first_path):
        raise ValueError(f"The target {target} must lie apart from the source {source}")
    return Lake.existing(spark, source), Lake(spark, target)
