"""Resolve row-level revisions and apply them to the lake as upserts and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from epitally.operators.lookups import anti_join_null_safe
from epitally.schema import DATED_REPORT_COLUMNS, PLACE_KEY

REVISION_KEY = ("report_date", *PLACE_KEY)
# When a key has multiple revisions, the last in this sort order takes precedence.
REVISION_ORDER = ("issued_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key, regardless of redeliveries or arrival order."""
    value_columns = [
        c for c in revisions.columns if c not in (*REVISION_KEY, *REVISION_ORDER)
    ]
    return (
        revisions.groupBy(*REVISION_KEY)
        .agg(F.max(struct(*REVISION_ORDER, *value_columns)).alias("winner"))
        .select(*REVISION_KEY, "winner.*")
    )


def apply_revisions(reports: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert each revision, replacing all rows with its key. A withdrawal only deletes them."""
    unchanged = anti_join_null_safe(reports, latest_revisions, REVISION_KEY)
    upserts = latest_revisions.filter(~col("withdrawn")).select(
        *DATED_REPORT_COLUMNS, col("issued_at").alias("loaded_at"), "revision_id"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def preserve_corrections(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge late-arriving reports with existing lake corrections, which take precedence."""
    unchanged = anti_join_null_safe(reports, corrections, REVISION_KEY)
    return unchanged.unionByName(corrections, allowMissingColumns=True)
