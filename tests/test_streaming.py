"""Tests that streaming results are unaffected by batching, arrival order and crashes."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from epitally.operators.history import full_history
from epitally.operators.serving import recent_case_totals
from epitally.queries.definitions import build_sql_definition
from epitally.schema import DATED_REPORT_COLUMNS, LOADED_REPORT_SCHEMA, REVISION_SCHEMA
from epitally.sources.lake import Lake
from epitally.sources.tables import read_table
from epitally.streaming import increments, monitors, revisions, runner
from epitally.streaming.replay import replay, split_by_time
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    sorted_rows,
)
from tests.feeds import make_dataframe, make_report

AS_OF = date(2021, 7, 1)


@pytest.fixture
def repeated_second_batch(monkeypatch):
    """Crash between the second micro-batch's writes and its checkpoint commit, then restart."""
    failed_batch_ids = []

    def drain_with_restart(stream, checkpoint, on_batch, *args):
        def fail_after_second_batch(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                failed_batch_ids.append(batch_id)
                raise OSError("made-up crash")

        try:
            runner.drain(stream, checkpoint, fail_after_second_batch, *args)
        except StreamingQueryException:
            runner.drain(stream, checkpoint, on_batch, *args)

    for module in (increments, monitors, revisions):
        monkeypatch.setattr(module, "drain", drain_with_restart)
    yield
    assert failed_batch_ids == [1]


def replay_job(batches, job, base_dir, schema=LOADED_REPORT_SCHEMA):
    return replay(
        batches, f"{base_dir}/inbox", schema, partial(job, store=f"{base_dir}/store")
    )


@pytest.mark.usefixtures("repeated_second_batch")
@pytest.mark.parametrize(
    "definition, job",
    [
        ("recent_case_totals", partial(increments.track_serving_totals, as_of=AS_OF)),
        ("latest_place_incidence", monitors.track_current_incidence),
        ("distinct_observations", monitors.pass_distinct_observations),
        ("feed_windows", monitors.track_feed_windows),
        ("surge_alerts", monitors.raise_surge_alerts),
    ],
)
def test_out_of_order_stream_matches_sql_after_crash(
    spark, hostile_feed, tmp_path, definition, job
):
    batches = read_table(spark, hostile_feed, "lake_reports").randomSplit(
        [1.0] * 3, seed=3
    )
    assert_matches_sql(
        replay_job(batches, job, tmp_path),
        build_sql_definition(definition),
        hostile_feed,
    )


@pytest.mark.usefixtures("repeated_second_batch")
def test_final_increments_match_sql_after_rebatching_and_crash(
    spark, hostile_feed, tmp_path
):
    batches = split_by_time(
        read_table(spark, hostile_feed, "lake_reports"), "loaded_at", 4
    )
    result_df = replay_job(batches, increments.emit_place_increments, tmp_path)
    assert_matches_sql(
        result_df, build_sql_definition("final_place_increments"), hostile_feed
    )


@pytest.mark.usefixtures("repeated_second_batch")
def test_streamed_revisions_match_batch_merge(spark, hostile_feed, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.overwrite(read_table(spark, hostile_feed, "lake_reports"))
    batches = read_table(spark, hostile_feed, "report_revisions").randomSplit(
        [1.0] * 3, seed=3
    )
    job = partial(revisions.apply_revision_stream, lake=lake.root)
    outcomes_df = replay_job(batches, job, tmp_path, REVISION_SCHEMA)
    assert_matches_sql(
        outcomes_df, build_sql_definition("revision_outcomes"), hostile_feed
    )
    merged_df = lake.read().select(*DATED_REPORT_COLUMNS, "revision_id")
    assert_matches_sql(merged_df, build_sql_definition("merge_revisions"), hostile_feed)


def test_late_arriving_row_restates_next_increment(spark, tmp_path):
    job = partial(increments.track_serving_totals, as_of=AS_OF)
    rows = [
        make_report("2021-03-02", 10),
        make_report("2021-03-01", 10, province_state="South"),
    ]
    for n_rows in (1, 2):
        totals_df = replay_job(
            [make_dataframe(spark, rows[n_rows - 1 : n_rows])], job, tmp_path
        )
        expected_df = recent_case_totals(
            full_history(make_dataframe(spark, rows[:n_rows])), AS_OF
        )
        assert_same_rows(totals_df, expected_df)
    assert sorted_rows(totals_df) == [("10.5,20.25", "South", 10)]


def test_lookback_window_follows_as_of_date(spark, tmp_path):
    rows = [make_report(f"2021-03-{day:02}", 2**day) for day in range(1, 21)]
    runs = [(rows[:15], 16, 15), (rows[15:], 19, 20), ([], 30, 20), ([], 9, 20)]
    for new_rows, day, n_rows in runs:
        job = partial(increments.track_serving_totals, as_of=date(2021, 3, day), days=5)
        history_df = full_history(make_dataframe(spark, rows[:n_rows]))
        expected_df = recent_case_totals(history_df, date(2021, 3, day), days=5)
        assert_same_rows(
            replay_job([make_dataframe(spark, new_rows)], job, tmp_path), expected_df
        )


@pytest.mark.parametrize(
    "job", [monitors.pass_distinct_observations, monitors.raise_surge_alerts]
)
def test_deduplication_depends_only_on_streaming_state(
    spark, tmp_path, monkeypatch, job
):
    streams = []
    monkeypatch.setattr(monitors, "drain", lambda stream, *args: streams.append(stream))
    replay_job([make_dataframe(spark, [])], job, tmp_path)
    plan = physical_plan(streams[0])
    assert "StreamingDeduplicate" in plan and "current_" not in plan
    assert plan.rindex("HashAggregate") > plan.rindex("Exchange")


def test_surge_alert_is_emitted_once_when_condition_is_first_met(spark, tmp_path):
    rows = [
        make_report("2021-03-02", 200),
        make_report("2021-03-01", 100),
        make_report("2021-03-02", 300),
    ]
    alert_counts = [
        replay_job(
            [make_dataframe(spark, [row])], monitors.raise_surge_alerts, tmp_path
        ).count()
        for row in rows
    ]
    assert alert_counts == [0, 1, 1]


def test_replay_splits_large_batch_into_multiple_files(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1)
    replay([df], str(tmp_path), df.schema, lambda stream: None)
    written_df = spark.read.parquet(str(tmp_path))
    assert len(written_df.inputFiles()) == 3
    assert written_df.distinct().count() == written_df.count() == 600_000
