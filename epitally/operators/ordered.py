"""Skew-tolerant window functions over ordered groups: lag and running aggregates.

``with_window_measures`` is equivalent to a window over the preceding rows, but splits skewed groups
across multiple tasks. Each segment of a skewed group is windowed independently and merged with the
aggregates of the preceding segments. The rows are still shuffled only once.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from epitally.operators.copies import count_duplicates, repeat_rows
from epitally.operators.joins import join_null_safe
from epitally.operators.segments import (
    IS_HOT,
    PRECEDING_ROW,
    SEGMENT,
    SegmentBoundaries,
    find_segment_boundaries,
)

_COPIES = "_copies"


@dataclass(frozen=True)
class Previous:
    """A sort column's value on the previous row, or ``default`` on the first row of a group."""

    column: str
    default: int | None = None

    def after_copies(self, prefix: Column, n_copies: Column) -> Column:
        """Return the measure's value after ``n_copies`` duplicates of the current row."""
        return col(self.column)


@dataclass(frozen=True, eq=False)
class RunningAggregate(ABC):
    """An aggregate of ``value`` over all preceding rows of a group."""

    value: Column

    @abstractmethod
    def over(self, value: Column, frame: WindowSpec) -> Column:
        """Aggregate ``value`` over a window frame."""

    @abstractmethod
    def of_segment(self, sort_key: Column) -> Column:
        """Aggregate an entire segment, whose rows may be unsorted."""

    @abstractmethod
    def merge(self, earlier: Column, later: Column) -> Column:
        """Merge the partial aggregates of two consecutive row ranges."""

    def of_copies(self, n_copies: Column) -> Column:
        """Aggregate ``n_copies`` duplicates of the current row."""
        return self.value

    def after_copies(self, prefix: Column, n_copies: Column) -> Column:
        """Return the measure's value after ``n_copies`` duplicates of the current row."""
        return self.merge(prefix, self.of_copies(n_copies))


class RunningSum(RunningAggregate):
    """The sum of an integer value over the preceding rows; 0 if there are none."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return zeroifnull(F.sum(value).over(frame))

    def of_segment(self, sort_key: Column) -> Column:
        return F.sum(self.of_copies(col(_COPIES)))

    def merge(self, earlier: Column, later: Column) -> Column:
        return zeroifnull(earlier) + zeroifnull(later)

    def of_copies(self, n_copies: Column) -> Column:
        return self.value * n_copies


class RunningMax(RunningAggregate):
    """The maximum value over the preceding rows; null if there is none."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return F.max(value).over(frame)

    def of_segment(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def merge(self, earlier: Column, later: Column) -> Column:
        return greatest(earlier, later)


class RunningMin(RunningAggregate):
    """The minimum value over the preceding rows; null if there is none."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return F.min(value).over(frame)

    def of_segment(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def merge(self, earlier: Column, later: Column) -> Column:
        return least(earlier, later)


class LastNonNull(RunningAggregate):
    """The last non-null value over the preceding rows; null if there is none."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(frame)

    def of_segment(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def merge(self, earlier: Column, later: Column) -> Column:
        return coalesce(later, earlier)


Measure = Previous | RunningAggregate


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    presort: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed over the preceding rows of each row's group.

    Rows are grouped by ``keys`` (null-safe) and sorted by ``order``, ascending with nulls first.
    Tied rows must be interchangeable: they have to match in every column that a measure reads.

    Some columns of ``df`` are sampled eagerly to detect skewed groups; materialize it first if it
    is expensive to compute. ``presort`` also sorts within partitions before the shuffle, which
    reduces the shuffle size when the rows of a group are similar.
    """
    order_prefix = _get_order_prefix(order, measures)
    boundaries = find_segment_boundaries(df, keys, order_prefix)
    if boundaries and boundaries.has_mass_copies and len(order_prefix) < len(order):
        boundaries = find_segment_boundaries(df, keys, order)
    if boundaries is None:
        result = _compute_group_measures(df, keys, order, measures, presort)
    elif boundaries.has_mass_copies:
        deduplicated = _compute_segment_measures(
            count_duplicates(df, _COPIES), boundaries, order, measures, presort
        )
        result = _restore_duplicates(deduplicated, measures)
    else:
        with_unit_counts = df.withColumn(_COPIES, lit(1))
        result = _compute_segment_measures(
            with_unit_counts, boundaries, order, measures, presort
        )
    return result.select(*df.columns, *measures)


def _get_order_prefix(
    order: Sequence[str], measures: Mapping[str, Measure]
) -> Sequence[str]:
    """Return the prefix of ``order`` a boundary needs to supply the next row's lag values."""
    if not all(isinstance(measure, Previous) for measure in measures.values()):
        return order
    return order[
        : 1 + max(order.index(measure.column) for measure in measures.values())
    ]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_group_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    presort: bool,
) -> DataFrame:
    if presort:
        df = df.sortWithinPartitions(*keys, *order)
    group_window = Window.partitionBy(*keys).orderBy(*order)

    def build_measure_column(measure: Measure) -> Column:
        if isinstance(measure, Previous):
            return lag(measure.column, 1, measure.default).over(group_window)
        return measure.over(measure.value, _preceding_rows_frame(group_window))

    return df.withColumns(
        {name: build_measure_column(measure) for name, measure in measures.items()}
    )


def _compute_segment_measures(
    df: DataFrame,
    boundaries: SegmentBoundaries,
    order: Sequence[str],
    measures: Mapping[str, Measure],
    presort: bool,
) -> DataFrame:
    segmented = boundaries.assign(df)
    aggregates = {
        name: m for name, m in measures.items() if isinstance(m, RunningAggregate)
    }
    if aggregates:
        prefixes = broadcast(
            _compute_segment_prefixes(segmented, boundaries, aggregates)
        )
        segmented = join_null_safe(
            segmented, prefixes, [*boundaries.keys, SEGMENT], "left"
        )
    if presort:
        segmented = segmented.sortWithinPartitions(*boundaries.keys, *order)
    segment_window = Window.partitionBy(*boundaries.keys, SEGMENT).orderBy(*order)

    def build_measure_column(name: str, measure: Measure) -> Column:
        if isinstance(measure, Previous):
            boundary_value = when(col(SEGMENT) > 0, col(PRECEDING_ROW)[measure.column])
            default = boundary_value.otherwise(lit(measure.default))
            return call_function("lag", col(measure.column), lit(1), default).over(
                segment_window
            )
        within_segment = measure.over(
            measure.of_copies(col(_COPIES)), _preceding_rows_frame(segment_window)
        )
        return measure.merge(col(name), within_segment)

    return segmented.withColumns(
        {name: build_measure_column(name, m) for name, m in measures.items()}
    )


def _compute_segment_prefixes(
    segmented: DataFrame,
    boundaries: SegmentBoundaries,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return prefix aggregates for each segment of a skewed group, at most two rows per boundary."""
    sort_key = struct(*boundaries.order)
    preceding_segments = _preceding_rows_frame(
        Window.partitionBy(*boundaries.keys).orderBy(SEGMENT)
    )
    return (
        segmented.filter(IS_HOT)
        .groupBy(*boundaries.keys, SEGMENT)
        .agg(*(m.of_segment(sort_key).alias(name) for name, m in aggregates.items()))
        .withColumns(
            {
                name: m.over(col(name), preceding_segments)
                for name, m in aggregates.items()
            }
        )
    )


def _restore_duplicates(
    deduplicated: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Restore duplicate rows, updating each one's measures to include the preceding duplicates."""
    copy_index = col("_copy")
    return repeat_rows(deduplicated, _COPIES, number="_copy").withColumns(
        {
            name: when(copy_index > 0, m.after_copies(col(name), copy_index)).otherwise(
                col(name)
            )
            for name, m in measures.items()
        }
    )
