"""Streaming aggregations over incoming lake rows.

Each job processes all available data, keeps its table and checkpoint under ``store``, and returns
the table, or None if no data has arrived yet. Rows are partially aggregated per key before the
shuffle to the state store, so hot keys do not cause skew.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    window,
)

from epitally.functions.dates import event_date
from epitally.functions.geo import is_valid_point
from epitally.functions.numbers import is_finite
from epitally.operators.history import drop_missing_time
from epitally.schema import PLACE_KEY
from epitally.streaming.runner import drain
from epitally.streaming.sinks import AppendOnlyTable, SnapshotTable

OBSERVATION_COLUMNS = (*PLACE_KEY, "last_update", "confirmed", "deaths")
# A report normally reaches the lake one day after its report date.
EXPECTED_DELAY_DAYS = 1
# A surge is a day-over-day increase of at least SURGE_MIN_CASES cases and at least
# 1 / SURGE_RATIO_DENOMINATOR of the previous day's count.
SURGE_MIN_CASES = 50
SURGE_RATIO_DENOMINATOR = 20


def track_current_incidence(reports: DataFrame, store: str) -> DataFrame | None:
    """Maintain the latest known incidence rate per place. Late rows never overwrite newer ones."""
    latest = F.max(struct("last_update", "report_date", "confirmed", "incident_rate"))
    current_incidence = (
        drop_missing_time(reports)
        .filter(is_finite("incident_rate"))
        .groupBy(*PLACE_KEY)
        .agg(latest.alias("latest"), count("*").alias("n_reports"))
        .select(*PLACE_KEY, "latest.*", "n_reports")
    )
    return _upsert_updates(current_incidence, PLACE_KEY, store)


def track_feed_windows(reports: DataFrame, store: str) -> DataFrame | None:
    """Count total, late and null-timestamp rows per country in 7-day sliding load-time windows.

    No watermark is set: state is one small row per country and day, so bounding it is not worth
    dropping late data.
    """
    delay_days = datediff(event_date("loaded_at"), "report_date")
    window_metrics = (
        reports.groupBy("country_region", window("loaded_at", "7 days", "1 day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(delay_days > EXPECTED_DELAY_DAYS).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
            count_if(isnull("last_update")).alias("n_untimed"),
        )
        .withColumn("window", event_date("window.start"))
        .withColumnRenamed("window", "period_start")
    )
    return _upsert_updates(window_metrics, ["country_region", "period_start"], store)


def pass_distinct_observations(reports: DataFrame, store: str) -> DataFrame | None:
    """Append the first occurrence of each timestamped observation, however late duplicates arrive.

    ``dropDuplicates`` alone would shuffle all duplicates of an observation to a single task.
    Aggregating first reduces them on the map side.
    """
    table = AppendOnlyTable(reports.sparkSession, f"{store}/table")
    observation_counts = (
        drop_missing_time(reports).groupBy(*OBSERVATION_COLUMNS).count()
    )
    deduplicated = observation_counts.dropDuplicates(list(OBSERVATION_COLUMNS)).drop(
        "count"
    )
    drain(deduplicated, f"{store}/checkpoint", table.append, "update")
    return table.read()


def raise_surge_alerts(reports: DataFrame, store: str) -> DataFrame | None:
    """Append one alert per place and date whose day-over-day increase meets the surge thresholds.

    Some pair of rows meets the thresholds if and only if the day's maximum and the previous day's
    minimum do. Each row is therefore aggregated under its own date and the next, avoiding a stream
    self-join. Alerts are deduplicated in the state store, so batches never read the output table.
    """
    table = AppendOnlyTable(reports.sparkSession, f"{store}/table")
    confirmed = col("confirmed").cast("long")
    null_long = lit(None).cast("long")
    same_day_row = struct(
        "report_date", confirmed.alias("today"), null_long.alias("day_before")
    )
    next_day_row = struct(
        date_add("report_date", 1).alias("report_date"),
        null_long.alias("today"),
        confirmed.alias("day_before"),
    )
    increase = col("highest") - col("lowest_before")
    surges = (
        reports.filter(is_valid_point() & (confirmed > 0))
        .select(*PLACE_KEY, inline(array(same_day_row, next_day_row)))
        .groupBy(*PLACE_KEY, "report_date")
        .agg(
            F.max("today").alias("highest"), F.min("day_before").alias("lowest_before")
        )
        .filter(
            (increase >= SURGE_MIN_CASES)
            & (increase * SURGE_RATIO_DENOMINATOR >= col("lowest_before"))
        )
        .select(*PLACE_KEY, "report_date")
        .dropDuplicates()
    )
    drain(surges, f"{store}/checkpoint", table.append, "update")
    return table.read()


def _upsert_updates(
    updates: DataFrame, keys: Sequence[str], store: str
) -> DataFrame | None:
    table = SnapshotTable(updates.sparkSession, f"{store}/table")
    drain(updates, f"{store}/checkpoint", partial(table.upsert, keys=keys), "update")
    return table.read()
