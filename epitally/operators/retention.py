"""Deduplicate and expire lake data without changing downstream results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from epitally.functions.dates import event_date
from epitally.functions.locations import coordinate_key, location_label
from epitally.operators.history import SERIES_ORDER, drop_missing_time
from epitally.schema import DATED_REPORT_COLUMNS


def collapse_copies(reports: DataFrame) -> DataFrame:
    """Deduplicate rows on the report date and all report columns.

    Keeps the earliest ``loaded_at`` and counts occurrences in ``copies``, including those from
    earlier compactions. A stale row repeated under a different report date is not a duplicate.
    """
    return reports.groupBy(*DATED_REPORT_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at"),
        F.max("revision_id").alias("revision_id"),
        F.sum(coalesce("copies", lit(1))).alias("copies"),
    )


def expire_with_baseline(reports: DataFrame, cutoff: date) -> DataFrame:
    """Drop rows older than ``cutoff``, except the latest per series, flagged ``is_baseline``.

    Without a baseline, the oldest retained row of a series would report its entire cumulative count
    as new cases. Row age is based on ``last_update``, falling back to ``report_date``.
    """
    is_expired = coalesce(event_date("last_update"), "report_date") < cutoff
    sort_columns = [
        location_label() if name == "province_state" else name for name in SERIES_ORDER
    ]
    baselines = (
        drop_missing_time(reports.filter(is_expired))
        .groupBy(coordinate_key())
        .agg(
            F.max(struct(*sort_columns, struct(*reports.columns).alias("row"))).alias(
                "last"
            )
        )
        .select("last.row.*", lit(True).alias("is_baseline"))
    )
    return (
        reports.filter(~is_expired)
        .withColumn("is_baseline", lit(False))
        .unionByName(baselines)
    )
