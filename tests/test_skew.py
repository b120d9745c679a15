"""Tests that skew-aware operators return exact results and distribute hot keys across partitions."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from epitally.operators.copies import repeat_rows
from epitally.operators.joins import join_null_safe
from epitally.operators.lookups import (
    MAX_BROADCAST_BYTES_SETTING,
    fits_broadcast,
    join_lookup,
    with_group_aggregates,
)
from epitally.operators.ordered import (
    RunningMax,
    LastNonNull,
    RunningMin,
    Previous,
    RunningSum,
    with_window_measures,
)
from epitally.operators.segments import find_segment_boundaries
from epitally.session import session_settings
from epitally.sources.lake import Lake
from tests.compare import assert_same_rows, physical_plan, sorted_rows
from tests.feeds import table

SCHEMA = "key string, time int, value int"


def make_skewed_rows(copies):
    rng = random.Random(1)
    keys = [None] * 5 + ["hot"] * 10 + list("abcdefgh")
    values = [None, *range(-3, 9)]
    rows = [
        (rng.choice(keys), rng.randrange(90), rng.choice(values)) for _ in range(900)
    ]
    return rows + [("hot", 40, 5), (None, None, None)] * copies


def reference_look_back(rows):
    for _, group in groupby(sorted_rows(rows), key=lambda row: row[0]):
        previous, non_nulls = -1, []
        for row in group:
            running_stats = (
                (max(non_nulls), min(non_nulls), non_nulls[-1])
                if non_nulls
                else (None, None, None)
            )
            yield (*row, previous, sum(non_nulls), *running_stats)
            previous = row[2]
            non_nulls += [] if previous is None else [previous]


def run_look_back(df):
    value = col("value")
    return with_window_measures(
        df,
        ["key"],
        ["time", "value"],
        previous=Previous("value", default=-1),
        total=RunningSum(value),
        greatest=RunningMax(value),
        least=RunningMin(value),
        last_known=LastNonNull(value),
    )


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def make_hot_key_df(spark, identical):
    is_hot = col("id") % 3 == 0
    return spark.range(60_000, numPartitions=16).select(
        when(is_hot, "hot").otherwise((col("id") % 1000).cast("string")).alias("key"),
        when(is_hot & lit(identical), 0).otherwise(col("id")).alias("time"),
        lit(1).alias("value"),
    )


def test_small_groups_are_not_segmented(spark):
    rows = make_skewed_rows(copies=0)
    df = table(spark, rows, SCHEMA)
    assert find_segment_boundaries(df, ["key"], ["time", "value"]) is None
    assert_same_rows(run_look_back(df), reference_look_back(rows))


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("copies", [0, 200])
def test_segmented_window_measures_match_reference(spark, copies):
    rows = make_skewed_rows(copies)
    df = table(spark, rows, SCHEMA)
    boundaries = find_segment_boundaries(df, ["key"], ["time", "value"])
    assert boundaries.most_per_group > 4
    assert boundaries.has_mass_copies == (copies > 0)
    assert_same_rows(run_look_back(df), reference_look_back(rows))


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("n_times", [1, 2, 200])
@pytest.mark.parametrize("n_rows", [2, 200])
def test_all_window_plans_preserve_signed_zero(spark, n_rows, n_times):
    rows = [("a", n % n_times, -0.0 if n < n_rows / 2 else 0.0) for n in range(n_rows)]
    df = table(spark, rows, "key string, time int, rate double")
    result_df = with_window_measures(
        df, ["key"], ["time", "rate"], previous=Previous("time")
    )
    sign_counts = Counter(str(row.rate) for row in result_df.collect())
    assert sign_counts == {"-0.0": n_rows / 2, "0.0": n_rows / 2}


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("padding", [0, 8])
def test_segment_count_is_robust_to_misleading_file_sizes(spark, tmp_path, padding):
    padding_columns = [
        sha2(concat("time", lit(n)).cast("string"), 512) for n in range(padding)
    ]
    df = make_hot_key_df(spark, identical=False).where("time < 9000").coalesce(1)
    df.select("*", *padding_columns).write.parquet(str(tmp_path / "rows"))
    boundaries = find_segment_boundaries(
        spark.read.parquet(str(tmp_path / "rows")), ["key"], ["time"]
    )
    assert 32 / 3 / 4 <= boundaries.most_per_group <= 32 / 3 * 4


@pytest.mark.usefixtures("tiny_segments")
def test_lookup_over_broadcast_byte_limit_uses_salted_join(spark):
    df = table(spark, make_skewed_rows(copies=0), SCHEMA)
    lookup_df = table(
        spark, [("hot", ["x" * 999] * 9), ("a", None)], "key string, note array<string>"
    )
    settings = {
        MAX_BROADCAST_BYTES_SETTING: "8000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    assert fits_broadcast(lookup_df)
    with session_settings(spark, settings):
        assert not fits_broadcast(lookup_df)
        joined_df = join_lookup(df, lookup_df, ["key"])
        assert "_salt" in physical_plan(joined_df)
        assert_same_rows(joined_df, join_null_safe(df, lookup_df, ["key"]))


@pytest.mark.usefixtures("tiny_segments", "many_tasks")
@pytest.mark.parametrize("identical", [False, True])
def test_hot_window_key_is_distributed_across_partitions(spark, identical):
    assert largest_task_share(run_look_back(make_hot_key_df(spark, identical))) < 0.2


@pytest.mark.usefixtures("tiny_segments", "no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = table(spark, make_skewed_rows(copies=50), SCHEMA)
    lookup_df = table(
        spark, [(None, 1), ("a", 2), ("unused", 3)], "key string, found int"
    )
    expected_df = join_null_safe(df, lookup_df, ["key"], how)
    assert_same_rows(join_lookup(df, lookup_df, ["key"], how), expected_df)


@pytest.mark.usefixtures("tiny_segments", "no_broadcasts", "many_tasks")
def test_hot_join_key_is_distributed_across_partitions(spark):
    df = make_hot_key_df(spark, identical=True)
    assert largest_task_share(join_lookup(df, df.groupBy("key").count(), ["key"])) < 0.1


@pytest.mark.usefixtures("no_broadcasts", "many_tasks")
def test_group_aggregates_are_exact_when_group_spans_partitions(spark):
    df = make_hot_key_df(spark, identical=False)
    result_df = with_group_aggregates(
        df, ["key"], ["time"], n=(F.sum, lit(1)), first=(F.min, col("time"))
    )
    expected_df = df.groupBy("key").agg(count("*"), F.min("time"), count("*"))
    assert_same_rows(result_df.groupBy("key", "n", "first").count(), expected_df)
    assert largest_task_share(result_df) < 0.15


def test_only_skewed_date_partition_is_written_as_multiple_files(spark, tmp_path):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "date '2021-03-01' + int(if(id % 3 = 0, 0, 1 + id % 29)) AS report_date",
        "hash(id) AS confirmed",
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "500",
    }
    with session_settings(spark, settings):
        Lake(spark, str(tmp_path)).overwrite(df)
    files_per_day = Counter(path.parent.name for path in tmp_path.rglob("*.parquet"))
    assert files_per_day.pop("report_date=2021-03-01") >= 4
    assert set(files_per_day.values()) == {1}


def test_repeat_rows_assigns_sequential_copy_indexes(spark):
    counts_df = table(spark, [("a", 25_001), ("b", 1), ("c", 0)], "key string, n long")
    copies_by_key = repeat_rows(counts_df, "n").groupBy("key")
    summary_df = copies_by_key.agg(count("*"), count_distinct("copy"), F.max("copy"))
    assert sorted_rows(summary_df) == [("a", 25_001, 25_001, 25_000), ("b", 1, 1, 0)]
