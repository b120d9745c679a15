"""Apply a stream of revisions to the lake, handling out-of-order and duplicate delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when, zeroifnull

from epitally.operators.joins import join_null_safe
from epitally.operators.lookups import join_lookup
from epitally.operators.revisions import (
    REVISION_KEY,
    REVISION_ORDER,
    apply_revisions,
    get_latest_revisions,
)
from epitally.sources.lake import Lake, report_date_in, collect_report_days
from epitally.streaming.runner import drain
from epitally.streaming.sinks import AppendOnlyTable
from epitally.workspace import materialize


def apply_revision_stream(
    revisions: DataFrame, lake: str, store: str
) -> DataFrame | None:
    """Merge each batch into the lake and return the outcome for every key revised so far.

    A ledger under ``store`` records all applied revisions, including withdrawals. A revision is
    applied only if it is newer than its key's ledger entries, so stale ones never undo newer ones.
    """
    spark = revisions.sparkSession
    table = Lake(spark, lake)
    ledger = AppendOnlyTable(spark, f"{store}/ledger")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.finish_rewrites()
        # Write the ledger first, and only once: it counts lake rows that the merge removes.
        if ledger.read_batch(batch_id) is None:
            ledger.append(
                _filter_newer_than_ledger(
                    batch_df, ledger.read(before=batch_id), table
                ),
                batch_id,
            )
        new_revisions = ledger.read_batch(batch_id)
        days = collect_report_days(new_revisions)
        table.rewrite_days(apply_revisions(table.read(days), new_revisions), days)

    drain(revisions, f"{store}/checkpoint", merge_batch)
    applied = ledger.read()
    return (
        None if applied is None else _classify_outcomes(get_latest_revisions(applied))
    )


def _filter_newer_than_ledger(
    batch_df: DataFrame, ledger: DataFrame | None, lake: Lake
) -> DataFrame:
    """Return the batch's latest revision per key if it is newer than the ledger's.

    ``old_rows`` is the key's row count in the lake before any revision was applied.
    """
    latest_revisions = materialize(get_latest_revisions(batch_df))
    days = collect_report_days(latest_revisions)
    matched_rows = join_lookup(
        lake.read(days),
        latest_revisions.select(*REVISION_KEY),
        REVISION_KEY,
        "left_semi",
    )
    latest_revisions = join_null_safe(
        latest_revisions,
        matched_rows.groupBy(*REVISION_KEY).count(),
        REVISION_KEY,
        "left",
    )
    latest_revisions = latest_revisions.withColumn(
        "old_rows", zeroifnull("count")
    ).drop("count")
    if ledger is None:
        return latest_revisions
    ledger = ledger.filter(report_date_in(days))
    last_applied = ledger.groupBy(*REVISION_KEY).agg(
        F.max(struct(*REVISION_ORDER)).alias("standing"),
        F.max("old_rows").alias("original_rows"),
    )
    return (
        join_null_safe(latest_revisions, last_applied, REVISION_KEY, "left")
        .filter(isnull("standing") | (struct(*REVISION_ORDER) > col("standing")))
        .withColumn("old_rows", coalesce("original_rows", "old_rows"))
        .select(*latest_revisions.columns)
    )


def _classify_outcomes(latest_revisions: DataFrame) -> DataFrame:
    is_withdrawn = col("withdrawn")
    key_existed = col("old_rows") > 0
    outcome = (
        when(is_withdrawn & key_existed, "deleted")
        .when(is_withdrawn, "ignored")
        .when(key_existed, "replaced")
        .otherwise("inserted")
    )
    return latest_revisions.select(
        *REVISION_KEY,
        "revision_id",
        "old_rows",
        outcome.alias("outcome"),
        *(
            when(~is_withdrawn, col(column)).alias(column)
            for column in ("confirmed", "deaths")
        ),
    )
