"""Recent case totals per resolved place, so a coordinate change does not count old cases as new."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from epitally.analytics.maps import stitch_places
from epitally.functions.dates import event_date, lookback_start
from epitally.functions.geo import EARTH_RADIUS_METRES, is_valid_point
from epitally.functions.numbers import increment
from epitally.operators.history import (
    SERIES_ORDER,
    cumulative_to_increment,
    project_observations,
)
from epitally.operators.lookups import join_lookup
from epitally.operators.proximity import PointIndex
from epitally.operators.serving import LOOKBACK_DAYS
from epitally.schema import LABEL_COLUMNS, POINT_COLUMNS
from epitally.workspace import materialize

CANONICAL_PLACE_COLUMNS = (
    "head_country_region",
    "head_province_state",
    "head_lat",
    "head_long",
)

# Each point belongs to one identity, so the canonical place's coordinates are a unique identity key.
_CANONICAL_POINT_KEY = CANONICAL_PLACE_COLUMNS[2:]
_MAX_DISTANCE_METRES = math.ceil(math.pi * EARTH_RADIUS_METRES)


def stitched_case_totals(
    reports: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Sum recent positive increments per canonical place from ``stitch_places``.

    Each point in a group is a separate series. Its first increment is relative to the final count
    of its predecessor: the last series to end before it began, with ties broken by distance. Points
    that report concurrently remain separate series. A place without a valid point is its own identity.
    """

    def recent_increase(diff: Column, timestamp_column: str) -> Column:
        return when(
            (diff > 0) & (event_date(timestamp_column) >= lookback_start(as_of, days)),
            diff,
        )

    series_key = ["own_labels", *POINT_COLUMNS]
    observation = struct(*SERIES_ORDER)
    keyed_reports = reports.withColumn(
        "own_labels", when(~is_valid_point(), struct(*LABEL_COLUMNS))
    )
    series = materialize(
        cumulative_to_increment(
            project_observations(keyed_reports, keep=series_key),
            series_key,
            default=None,
        )
        .groupBy(*series_key)
        .agg(
            zeroifnull(F.sum(recent_increase(col("diff"), "last_update"))).alias(
                "later_cases"
            ),
            F.min(observation).alias("opening"),
            F.max(when(isnotnull("confirmed"), observation))["confirmed"].alias(
                "closing"
            ),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )
    identities = (
        stitch_places(reports)
        .select(*POINT_COLUMNS, *CANONICAL_PLACE_COLUMNS)
        .distinct()
    )
    resolved = _with_predecessor_count(
        materialize(
            series.filter(is_valid_point()).join(identities, list(POINT_COLUMNS))
        )
    )
    fallback_identity = [
        *(col("own_labels")[label] for label in LABEL_COLUMNS),
        *map(col, POINT_COLUMNS),
    ]
    unresolved = series.filter(~is_valid_point()).withColumns(
        dict(zip(CANONICAL_PLACE_COLUMNS, fallback_identity))
    )

    first_diff = increment("opening.confirmed", zeroifnull("inherited"))
    cases = col("later_cases") + zeroifnull(
        recent_increase(first_diff, "opening.last_update")
    )
    return (
        resolved.unionByName(unresolved, allowMissingColumns=True)
        .groupBy(*CANONICAL_PLACE_COLUMNS)
        .agg(F.sum(cases).alias("monthly_cases"))
        .filter(col("monthly_cases") > 0)
    )


def _with_predecessor_count(series: DataFrame) -> DataFrame:
    """Add the final count of each series' predecessor, avoiding a pairwise self-join per group.

    A group's set of distinct end dates is bounded by the date range. It supplies the predecessor's
    end date, and a spatial search then finds the nearest series that ended on that date.
    """
    end_dates = series.groupBy(*_CANONICAL_POINT_KEY).agg(
        collect_set("last_date").alias("endings")
    )
    prev_end_date = array_max(
        F.filter("endings", lambda end_date: end_date < col("first_date"))
    )
    successors = join_lookup(
        series, materialize(end_dates), _CANONICAL_POINT_KEY
    ).withColumn("handover", prev_end_date)
    candidates = series.select(
        *POINT_COLUMNS,
        *_CANONICAL_POINT_KEY,
        "closing",
        col("last_date").alias("handover")
    )
    index = PointIndex(
        candidates, _MAX_DISTANCE_METRES, by=[*_CANONICAL_POINT_KEY, "handover"]
    )
    matches = index.nearest(
        materialize(successors.filter(isnotnull("handover"))), POINT_COLUMNS
    )
    predecessor_counts = matches.select(
        *POINT_COLUMNS, col("point.closing").alias("inherited")
    )
    return series.join(predecessor_counts, list(POINT_COLUMNS), "left")
