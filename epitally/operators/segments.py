"""Range-partition skewed groups into consecutive segments of their sort order.

A window sends each group to one task, and salting would break its ordering. Instead, sampling finds
groups that exceed a task's share of the rows and picks *boundary rows* within them. Rows up to the
first boundary form segment 0, rows up to the second form segment 1, and so on; a non-skewed group
is entirely in segment 0. Sampling affects only load balancing, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count_if,
    get,
    isnotnull,
    lit,
    rand,
    size,
    sort_array,
    struct,
    when,
)

from epitally.operators.joins import join_null_safe
from epitally.session import get_shuffle_partitions

SEGMENT = "_segment"
PRECEDING_ROW = "_preceding_row"
IS_HOT = "_is_hot"

# Groups with fewer rows than this are not worth splitting.
MIN_SEGMENT_ROWS_SETTING = "spark.epitally.minSegmentRows"
DEFAULT_MIN_SEGMENT_ROWS = 20_000

_SEGMENTS_PER_TASK = 4
_SAMPLED_ROWS_PER_SEGMENT = 32
# Initial estimate of the stored row size. Sampling checks that it is within the tolerated factor.
_BYTES_PER_ROW = 16
_TOLERATED_FACTOR = 4


@dataclass(frozen=True)
class SegmentBoundaries:
    """Segment boundaries for the skewed groups of a DataFrame.

    ``table`` holds the sorted boundary rows of each skewed group. It has about four boundaries per
    shuffle partition regardless of the data size, so it is always safe to broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]
    table: DataFrame
    most_per_group: int
    # True if more rows share a sort key than fit in a segment; no boundary can split them.
    has_mass_copies: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``SEGMENT``, its group's ``IS_HOT`` skew flag, and the ``PRECEDING_ROW``.

        A boundary is an actual row and the inclusive upper bound of its segment. It therefore gives
        the ``order`` values of the row preceding the next segment without another scan of the data.
        """
        sort_key = struct(*self.order)
        segmented = join_null_safe(df, broadcast(self.table), self.keys, "left")
        segmented = segmented.withColumn(SEGMENT, lit(0))
        for bit in reversed(range(self.most_per_group.bit_length())):
            candidate = col(SEGMENT) + 2**bit
            is_past_boundary = get("_cuts", candidate - 1) < sort_key
            segmented = segmented.withColumn(
                SEGMENT, when(is_past_boundary, candidate).otherwise(col(SEGMENT))
            )
        return segmented.withColumns(
            {PRECEDING_ROW: get("_cuts", col(SEGMENT) - 1), IS_HOT: isnotnull("_cuts")}
        ).drop("_cuts")


def find_segment_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SegmentBoundaries | None:
    """Sample ``keys`` and ``order`` to find boundaries for skewed groups; None if there is no skew.

    The sample is sized from the input files of ``df``. Rows are counted only if it is not
    file-backed, or if the sample shows that the estimate based on file size was inaccurate.
    """
    spark = df.sparkSession
    n_segments = _SEGMENTS_PER_TASK * get_shuffle_partitions(spark)
    min_rows = int(
        spark.conf.get(MIN_SEGMENT_ROWS_SETTING, str(DEFAULT_MIN_SEGMENT_ROWS))
    )

    def get_segment_size(n_rows: int) -> int:
        return max(min_rows, n_rows // n_segments, 1)

    if (n_bytes := _get_input_bytes(df)) is not None:
        estimated_size = get_segment_size(n_bytes // _BYTES_PER_ROW)
        boundaries, n_rows = _sample_boundaries(df, keys, order, estimated_size)
        if (
            1 / _TOLERATED_FACTOR
            <= estimated_size / get_segment_size(n_rows)
            <= _TOLERATED_FACTOR
        ):
            return boundaries
    n_rows = df.count()
    return (
        _sample_boundaries(df, keys, order, get_segment_size(n_rows))[0]
        if n_rows > min_rows
        else None
    )


def _get_input_bytes(df: DataFrame) -> int | None:
    """Return the total input file size of ``df``, or None if it has any non-file source."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    if all(leaf.nodeName() == "LogicalRelation" for leaf in leaves):
        return sum(leaf.relation().sizeInBytes() for leaf in leaves)
    return None


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], segment_rows: int
) -> tuple[SegmentBoundaries | None, int]:
    """Return boundaries for segments of about ``segment_rows`` and an estimated total row count."""
    stride = min(_SAMPLED_ROWS_PER_SEGMENT, segment_rows)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("cut"))
    # Like a boundary, each row in the count sample represents one segment's rows, but of any group.
    in_count_sample = rand(seed=1 << 40) * stride < 1
    group_stats = (
        df.select(*keys, struct(*order).alias("cut"))
        .sample(fraction=stride / segment_rows, seed=0)
        .withColumns({"is_cut": row_number % stride == 0, "is_tally": in_count_sample})
        .filter("is_cut OR is_tally")
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(when(col("is_cut"), col("cut")))).alias("picked"),
            count_if("is_tally").alias("_tally"),
        )
        .withColumn("_cuts", array_distinct("picked"))
        .withColumn("_picked_twice", size("picked") > size("_cuts"))
        .drop("picked")
    )
    arrow_stats = group_stats.toArrow()
    n_rows = segment_rows * pc.sum(arrow_stats["_tally"], min_count=0).as_py()
    arrow_stats = arrow_stats.filter(
        pc.greater(pc.list_value_length(arrow_stats["_cuts"]), 0)
    )
    if arrow_stats.num_rows == 0:
        return None, n_rows
    boundaries = SegmentBoundaries(
        keys=keys,
        order=order,
        table=df.sparkSession.createDataFrame(arrow_stats, group_stats.schema).select(
            *keys, "_cuts"
        ),
        most_per_group=pc.max(pc.list_value_length(arrow_stats["_cuts"])).as_py(),
        has_mass_copies=pc.any(arrow_stats["_picked_twice"]).as_py(),
    )
    return boundaries, n_rows
