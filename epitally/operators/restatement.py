"""Incrementally restate the computed history, by week, when new rows arrive.

A late-arriving row is inserted into the middle of its series, so it also changes the next row's
increment. Each week of a series depends on earlier weeks only through their closing cumulative
count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    inline,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from epitally.operators.history import SERIES_KEY, SERIES_ORDER, cumulative_to_increment

SERIES_WEEK_KEY = (*SERIES_KEY, "week")


def compute_closing_counts(observations: DataFrame) -> DataFrame:
    """Return the last ``confirmed`` count for each series and ``week``."""
    sort_columns = SERIES_ORDER[: SERIES_ORDER.index("confirmed") + 1]
    closing_count = F.max(struct(*sort_columns))["confirmed"]
    return observations.groupBy(*SERIES_WEEK_KEY).agg(closing_count.alias("confirmed"))


def compute_opening_counts(
    old_closings: DataFrame, new_closings: DataFrame
) -> DataFrame:
    """Return the opening ``confirmed`` count for each series and week.

    ``new_closings`` holds the closing counts of weeks with new rows. ``is_reopened`` flags those
    weeks, as well as any week whose opening count has changed.
    """
    count_struct = struct("confirmed")
    all_closings = old_closings.select(
        *SERIES_WEEK_KEY, count_struct.alias("old")
    ).unionByName(
        new_closings.select(*SERIES_WEEK_KEY, count_struct.alias("new")),
        allowMissingColumns=True,
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week")

    def get_opening_count(closing: Column) -> Column:
        previous_closing = last(closing, True).over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return when(previous_closing.isNull(), 0).otherwise(
            previous_closing["confirmed"]
        )

    is_reopened = isnotnull("new") | ~equal_null("was", "confirmed")
    return (
        all_closings.repartition(*SERIES_KEY)
        .groupBy(*SERIES_WEEK_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .withColumns(
            {
                "was": get_opening_count(col("old")),
                "confirmed": get_opening_count(coalesce("new", "old")),
            }
        )
        .select(*SERIES_WEEK_KEY, "confirmed", is_reopened.alias("is_reopened"))
    )


def restate_increments(df: DataFrame, opening_counts: DataFrame) -> DataFrame:
    """Recompute ``diff`` for entire weeks, keeping the previous value as ``old_diff``.

    Among duplicates, ``is_new`` rows sort last. Each series' opening count is prepended as a row
    with a null timestamp, so a week can be differenced as a single window partition. This puts its
    rows in few tasks, so they can be written partitioned by week without another shuffle.
    """
    with_openings = df.withColumnRenamed("diff", "old_diff").unionByName(
        opening_counts, True
    )
    restated = cumulative_to_increment(
        with_openings, ["week"], [*SERIES_KEY, *SERIES_ORDER, "is_new"]
    )
    return restated.filter(isnotnull("last_update"))


def compute_net_changes(restated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-zero net change in each history row's occurrence count as ``copies_change``.

    An updated increment appears as a retraction of the old row and an insertion of the new one.
    """
    insertion = struct("diff", lit(1).alias("copies_change"))
    retraction = struct(col("old_diff").alias("diff"), lit(-1).alias("copies_change"))
    changes = when(col("is_new"), array(insertion)).when(
        ~equal_null("diff", "old_diff"), array(retraction, insertion)
    )
    return (
        restated.select(*restated.drop("diff").columns, inline(changes))
        .groupBy(*columns)
        .agg(F.sum("copies_change").alias("copies_change"))
        .filter(col("copies_change") != 0)
    )
