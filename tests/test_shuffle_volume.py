"""Tests that revisions and refreshes minimise shuffle volume."""

from datetime import date

import pytest

from epitally.operators import lookups
from epitally.operators.history import full_history
from epitally.operators.joins import join_null_safe
from epitally.operators.revisions import apply_revisions
from epitally.plans import serving
from epitally.schema import REVISION_SCHEMA
from tests.compare import assert_same_rows, physical_plan, sorted_rows
from tests.feeds import (
    make_daily_reports,
    make_dataframe,
    make_report,
    make_revision,
    table,
)


@pytest.mark.usefixtures("no_broadcasts")
def test_apply_revisions_prefilters_rows_before_shuffle_join(spark, monkeypatch):
    input_counts = []
    original_join = lookups.join_lookup
    monkeypatch.setattr(
        lookups,
        "join_lookup",
        lambda df, *args: input_counts.append(df.count()) or original_join(df, *args),
    )
    revisions_df = make_dataframe(
        spark,
        [make_revision(1, "2021-06-01", make_report("2021-03-01", 50))],
        REVISION_SCHEMA,
    )
    revised_df = apply_revisions(
        make_dataframe(spark, make_daily_reports(range(50))), revisions_df
    )
    assert sorted_rows(revised_df.select("confirmed")) == [(n,) for n in range(1, 51)]
    assert input_counts == [1]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("words, kind", [(1, "int"), (1024, "int"), (1024, "long")])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(lookups, "_SIEVE_WORDS", words)
    points = [None, float("nan"), -0.0, 0.0, 1.5]
    join_keys = ["n", "point"]
    source = [(n, point) for n in [None, *range(40)] for point in points] * 2
    lookup = [(n, point) for n in [None, *range(9)] for point in points[:3]]
    source = table(spark, source, "n int, point double")
    lookup = table(spark, lookup, f"n {kind}, point double")
    expected_df = join_null_safe(source, lookup, join_keys, "left_anti")
    assert_same_rows(
        lookups.anti_join_null_safe(source, lookup, join_keys), expected_df
    )


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("n_days", [2, 12])
def test_refresh_sorts_rows_before_shuffle(spark, tmp_path, monkeypatch, n_days):
    plans = []
    original_write = serving.overwrite_dataset

    def capture_plan_and_write(df, *args):
        plans.append(physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(serving, "overwrite_dataset", capture_plan_and_write)
    lake_df = make_dataframe(spark, make_daily_reports(range(n_days))[::-1])
    tables = serving.publish_dashboard(
        lake_df, str(tmp_path), date(2021, 4, 1), database="ordered"
    )
    assert "- Sort [coordinates" in plans[0].partition("Exchange hashpartitioning")[2]
    assert_same_rows(tables[serving.HISTORY_TABLE], full_history(lake_df))
