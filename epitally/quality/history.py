"""Audits that measure how the history's simplifying assumptions distort dashboard metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    struct,
    when,
)

from epitally.functions.numbers import increment, positive_part
from epitally.operators.history import SERIES_KEY, SERIES_ORDER, project_observations
from epitally.operators.ordered import Previous, with_window_measures
from epitally.operators.serving import (
    LOOKBACK_DAYS,
    filter_positive_increments,
    filter_trailing_days,
)
from epitally.schema import LABEL_COLUMNS, LOCATION_KEY


def shared_key_audit(reports: DataFrame) -> DataFrame:
    """Find series keys shared by multiple labels and sum the cases caused by label switches."""
    lagged_df = with_window_measures(
        project_observations(reports),
        SERIES_KEY,
        SERIES_ORDER,
        previous_update=Previous("last_update"),
        previous_country=Previous("country_region"),
        previous_province=Previous("province_state"),
        previous_confirmed=Previous("confirmed", default=0),
    )
    same_country = equal_null("country_region", "previous_country")
    same_province = equal_null("province_state", "previous_province")
    is_label_switch = isnotnull("previous_update") & ~(same_country & same_province)
    cases = positive_part(increment("confirmed", "previous_confirmed"))
    measures = {
        "n_rows": count("*"),
        "n_switches": count_if(is_label_switch),
        "positive_cases": F.sum(cases),
        "switch_cases": F.sum(when(is_label_switch, cases).otherwise(0)),
    }
    return (
        lagged_df.groupBy(*SERIES_KEY, *LABEL_COLUMNS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_labels"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .filter(col("n_labels") > 1)
    )


def correction_overstatement(
    history: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compare published and net cases for each location with recent downward corrections."""
    diff = col("diff").cast("long")
    correction = when(diff < 0, -diff)
    return (
        filter_trailing_days(history, as_of, days)
        .groupBy(*LOCATION_KEY)
        .agg(
            F.sum(positive_part(diff)).alias("published_cases"),
            count(correction).alias("n_corrections"),
            F.sum(correction).alias("corrected_cases"),
            F.min(when(diff < 0, struct(diff.alias("diff"), "last_update"))).alias(
                "largest"
            ),
        )
        .filter(col("n_corrections") > 0)
        .select(
            *LOCATION_KEY,
            "published_cases",
            "n_corrections",
            "corrected_cases",
            (col("published_cases") - col("corrected_cases")).alias("net_cases"),
            (-col("largest.diff")).alias("largest_correction"),
            col("largest.last_update").alias("largest_at"),
        )
    )


def opening_balance_audit(
    reports: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find locations whose recent total includes the initial cumulative count of their series.

    Each series starts from zero, so when a place joins the feed late or its coordinates change,
    all of its historical cases are published as new.
    """
    increments_df = with_window_measures(
        project_observations(reports),
        SERIES_KEY,
        SERIES_ORDER,
        previous_update=Previous("last_update"),
        previous_confirmed=Previous("confirmed", default=0),
    ).withColumn("diff", increment("confirmed", "previous_confirmed"))
    is_first = isnull("previous_update")
    return (
        filter_positive_increments(filter_trailing_days(increments_df, as_of, days))
        .groupBy(*LOCATION_KEY)
        .agg(
            F.min(when(is_first, col("last_update"))).alias("opened_at"),
            F.sum(when(is_first, col("diff"))).alias("opening_cases"),
            F.sum("diff").alias("published_cases"),
        )
        .filter(isnotnull("opened_at"))
    )
