"""Tests for streaming totals over a ten-day sliding window, with hand-computed expected values."""

from datetime import date
from functools import partial
from itertools import pairwise

import pytest

from epitally.schema import LOADED_REPORT_SCHEMA
from epitally.streaming.increments import track_moving_totals
from epitally.streaming.replay import replay
from epitally.streaming.sinks import SnapshotTable
from tests.compare import sorted_rows
from tests.feeds import timestamp_at, make_dataframe, make_report

LOADS = [
    make_report("2021-01-25", 4, province_state="South", lat=-3.0),
    make_report("2021-01-29", 10),
    make_report("2021-02-06", 30),
    make_report("2021-01-28", 25, loaded_at=timestamp_at(date(2021, 2, 8))),
    make_report("2021-04-01", 37),
]
CLOSINGS = [
    (date(2021, 1, 30), "North", 10),
    (date(2021, 1, 30), "South", 4),
    (date(2021, 2, 8), "North", 25 + 20),
    (date(2021, 4, 2), "North", 7),
]


def replay_loads(spark, base_path, *batch_boundaries):
    batches = [
        make_dataframe(spark, LOADS[start:end])
        for start, end in pairwise(batch_boundaries)
    ]
    job = partial(track_moving_totals, store=f"{base_path}/store", days=10)
    return sorted_rows(
        replay(batches, f"{base_path}/inbox", LOADED_REPORT_SCHEMA, job).drop(
            "coordinates"
        )
    )


@pytest.mark.parametrize("cuts", [(0, 5), (0, 2, 3, 4, 5)])
def test_closing_totals_are_independent_of_batch_size(spark, tmp_path, cuts):
    assert replay_loads(spark, tmp_path, *cuts) == CLOSINGS


def test_failure_between_history_and_totals_writes_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def failing_supersede(*args):
        raise OSError("made-up outage")

    replay_loads(spark, tmp_path, 0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(SnapshotTable, "supersede", failing_supersede)
        replay_loads(spark, tmp_path, 1, 4)
    assert replay_loads(spark, tmp_path, 4, 5) == CLOSINGS
