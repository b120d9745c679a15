"""Compute increments from a stream of cumulative snapshots, with two late-data policies.

Late snapshots restate the dashboard totals but are excluded from the per-place increments, which
are final. Jobs keep their tables and checkpoints under ``store`` and return None until data arrives.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    struct,
    timestamp_diff,
    when,
)

from epitally.functions.dates import event_date
from epitally.operators.history import project_observations
from epitally.operators.ordered import RunningMax, with_window_measures
from epitally.operators.serving import (
    LOOKBACK_DAYS,
    filter_positive_increments,
    sum_by_location,
    compute_point_in_time_totals,
    filter_trailing_days,
)
from epitally.plans.stored_history import StoredHistory
from epitally.schema import LOCATION_KEY, PLACE_KEY
from epitally.streaming.runner import drain
from epitally.streaming.sinks import AppendOnlyTable, SnapshotTable
from epitally.workspace import materialize

# The only history columns needed to compute the totals.
_SUMMED_COLUMNS = (*LOCATION_KEY, "last_update", "diff")


def track_serving_totals(
    reports: DataFrame, store: str, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame | None:
    """Maintain recent case totals that match a full recompute, regardless of arrival order.

    Each batch is merged into a stored history, and the resulting inserts and retractions are applied
    to the totals. If ``as_of`` changes in either direction, the totals are adjusted for the days
    entering or leaving the lookback window, even when there is no new data.
    """
    totals = _RecentTotals(reports.sparkSession, store, days)
    if totals.as_of():
        totals.update(as_of)
    drain(
        reports,
        f"{store}/checkpoint",
        lambda batch_df, batch_id: totals.add(batch_df, batch_id, as_of),
    )
    return totals.table.read().drop("as_of") if totals.as_of() else None


def track_moving_totals(
    reports: DataFrame, store: str, days: int = LOOKBACK_DAYS
) -> DataFrame | None:
    """Maintain rolling totals as of the latest load and return each month's closing totals.

    The result includes the open month's current totals. Rows should arrive in ``loaded_at`` order;
    out-of-order rows count from then on but do not restate closed months. A month that ends between
    batches is closed by copying the totals. Only a batch that spans a month end scans the full
    history, once for all the months it closes.
    """
    totals = _RecentTotals(reports.sparkSession, store, days)
    closed_months = AppendOnlyTable(reports.sparkSession, f"{store}/closed_months")

    def get_month_end_totals(
        batch_df: DataFrame, first_load_date: date, month_ends: list[date]
    ) -> DataFrame:
        if month_ends[-1] < first_load_date:
            return totals.table.read()
        new_rows = project_observations(batch_df, keep=["loaded_at"])
        rows = new_rows.unionByName(
            totals.history.observations(), allowMissingColumns=True
        )
        return compute_point_in_time_totals(rows, month_ends, days).withColumnRenamed(
            "run_date", "as_of"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_dates = batch_df.select(collect_set(event_date("loaded_at"))).first()[0]
        high_water_mark = totals.as_of() or min(load_dates, default=None)
        if high_water_mark is None:
            return
        run_dates = sorted(
            day for day in [high_water_mark, *load_dates] if day >= high_water_mark
        )
        *month_ends, as_of = {day.replace(day=1): day for day in run_dates}.values()
        if month_ends and not totals.holds(batch_id):
            closed_months.append(
                get_month_end_totals(batch_df, min(load_dates), month_ends), batch_id
            )
        totals.add(batch_df, batch_id, as_of)

    drain(reports, f"{store}/checkpoint", process_batch)
    current_totals = totals.table.read()
    closed_totals = closed_months.read()
    return (
        current_totals
        if closed_totals is None
        else closed_totals.unionByName(current_totals)
    )


def emit_place_increments(reports: DataFrame, store: str) -> DataFrame | None:
    """Append each place's snapshots with a ``status`` and, if accepted, ``new_cases``.

    A snapshot is ``accepted`` if its timestamp is later than all previous ones, ``repeat`` if it
    equals the latest, and ``late`` otherwise. Rows must arrive in ``loaded_at`` order, and a load
    must not span batches. The only state is the last accepted snapshot per place.
    """
    table = AppendOnlyTable(reports.sparkSession, f"{store}/table")
    last_accepted = SnapshotTable(reports.sparkSession, f"{store}/last_accepted")
    order_columns = ("loaded_at", "last_update")
    # Break ties on last_update by earliest load, since that is the snapshot that was accepted.
    ranking_key = struct(
        "last_update",
        timestamp_diff("MICROSECOND", "loaded_at", "last_update").alias("promptness"),
        "loaded_at",
        "confirmed",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.groupBy(*PLACE_KEY, *order_columns).agg(
            F.max("confirmed").alias("confirmed")
        )
        rows = rows.withColumn("is_new", lit(True))
        if (state := last_accepted.read(before=batch_id)) is not None:
            rows = rows.unionByName(state.withColumn("is_new", lit(False)))
        rows = materialize(rows)
        classified = _classify_snapshots(
            with_window_measures(
                rows, PLACE_KEY, order_columns, accepted=RunningMax(ranking_key)
            ).filter("is_new")
        )
        table.append(
            classified.select(
                *PLACE_KEY, *order_columns, "confirmed", "status", "new_cases"
            ),
            batch_id,
        )
        latest = rows.groupBy(*PLACE_KEY).agg(F.max(ranking_key).alias("latest"))
        last_accepted.replace(
            latest.select(*PLACE_KEY, "latest.*").drop("promptness"), batch_id
        )

    is_valid = isnotnull("confirmed") & (col("last_update") <= col("loaded_at"))
    drain(reports.filter(is_valid), f"{store}/checkpoint", process_batch)
    return table.read()


class _RecentTotals:
    """A stored history and a ``table`` of its rolling totals, labeled with their ``as_of`` date.

    The table's note records the lookback start date and the number of arrivals aggregated.
    """

    def __init__(self, spark: SparkSession, store: str, days: int) -> None:
        self.history = StoredHistory(spark, f"{store}/history")
        self.table = SnapshotTable(spark, f"{store}/table")
        self._look_back = timedelta(days=days)

    def as_of(self) -> date | None:
        start, _ = self._summed()
        return start and start + self._look_back

    def holds(self, batch_id: int) -> bool:
        return f"batch-{batch_id}" in self.history.arrivals()

    def add(self, batch_df: DataFrame, batch_id: int, as_of: date) -> None:
        arrival_id, changes = f"batch-{batch_id}", None
        if not self.history.arrivals():
            self.history.rebuild(batch_df, arrival_id)
        elif not self.holds(batch_id):
            window_start = self._summed()[0] or date.min
            changes = self.history.add(
                batch_df, arrival_id, window_start, _SUMMED_COLUMNS
            )
        self.update(as_of, changes)

    def update(self, as_of: date, changes: DataFrame | None = None) -> None:
        """Apply the last arrival's ``changes`` and shift the window, or fall back to a recompute."""
        start = as_of - self._look_back
        n_arrivals = len(self.history.arrivals())
        prev_start, n_applied = self._summed()
        if (prev_start, n_applied) == (start, n_arrivals):
            return
        if n_applied == n_arrivals or (
            changes is not None and n_applied == n_arrivals - 1
        ):
            cases = self.table.read().drop("as_of")
            if n_applied < n_arrivals:
                cases = cases.union(
                    _case_contributions(changes, prev_start, col("copies_change"))
                )
            if prev_start != start:
                window_delta = self.history.read(
                    min(start, prev_start), max(start, prev_start)
                )
                cases = cases.union(_case_contributions(window_delta, start)).union(
                    _case_contributions(window_delta, prev_start, -1)
                )
        else:
            cases = _case_contributions(self.history.read(since=start), start)
        updated_totals = sum_by_location(
            cases, "monthly_cases", "monthly_cases"
        ).filter("monthly_cases > 0")
        snapshot = updated_totals.select(lit(as_of).alias("as_of"), "*")
        self.table.supersede(snapshot, f"{start} {n_arrivals}")

    def _summed(self) -> tuple[date, int] | tuple[None, None]:
        if not (note := self.table.note()):
            return None, None
        start, n_arrivals = note.split()
        return date.fromisoformat(start), int(n_arrivals)


def _case_contributions(
    history: DataFrame, start: date, copies: Column | int = 1
) -> DataFrame:
    """Return each history row's contribution to totals since ``start``, weighted by ``copies``."""
    recent = filter_positive_increments(filter_trailing_days(history, start, days=0))
    return recent.select(
        *LOCATION_KEY, (col("diff").cast("long") * copies).alias("monthly_cases")
    )


def _classify_snapshots(snapshots: DataFrame) -> DataFrame:
    event_time = col("last_update")
    last_accepted_time = col("accepted.last_update")
    is_accepted = last_accepted_time.isNull() | (event_time > last_accepted_time)
    new_cases = col("confirmed").cast("long") - col("accepted.confirmed")
    status = (
        when(is_accepted, "accepted")
        .when(event_time == last_accepted_time, "repeat")
        .otherwise("late")
    )
    return snapshots.withColumns(
        {"status": status, "new_cases": when(is_accepted, new_cases)}
    )
