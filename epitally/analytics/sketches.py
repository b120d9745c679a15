"""Distinct counts, quantiles and heavy hitters computed with bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    unix_date,
    xxhash64,
)

from epitally.functions.dates import month_start
from epitally.functions.geo import is_valid_point
from epitally.functions.hashing import row_hash
from epitally.operators.serving import with_lat_long, filter_positive_increments
from epitally.schema import PLACE_KEY
from epitally.workspace import materialize

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
ACTIVE_DAYS = 28
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.005

_COUNT_MIN_ROWS = 3
_BUCKETS_PER_HEAVY_KEY = 20


def place_sketches(reports: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of reporting places per country and report date."""
    return reports.groupBy("country_region", "report_date").agg(
        hll_sketch_agg(row_hash(PLACE_KEY), HLL_LOG_REGISTERS).alias("sketch")
    )


def active_places(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 28-day distinct place counts using only the sketches."""
    trailing_window = (
        Window.partitionBy("country_region")
        .orderBy(unix_date("report_date"))
        .rangeBetween(1 - ACTIVE_DAYS, 0)
    )
    return sketches.select(
        "country_region",
        "report_date",
        hll_sketch_estimate("sketch").alias("places_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "places_28d"
        ),
    )


def case_quantiles(history: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of the reported increases, for colour scales and axes."""
    estimates = percentile_approx("diff", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_positive_increments(history)
        .groupBy(month_start("last_update").alias("month_start"))
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitter_locations(
    daily_cases: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find labels that account for at least ``min_share`` of recent cases with valid coordinates.

    The first pass sums cases into a fixed-size count-min sketch. The sketch never underestimates,
    so a label can be a heavy hitter only if all of its buckets meet the threshold. The second pass
    computes exact sums for those candidates. Neither pass keeps a counter for every label.
    """
    geolocated_cases = with_lat_long(daily_cases).filter(is_valid_point())
    cases = materialize(geolocated_cases.select("province_state", "cases"))
    width = int(_BUCKETS_PER_HEAVY_KEY / min_share)

    def hash_to_bucket(row: int) -> Column:
        return pmod(xxhash64(lit(row), "province_state"), lit(width)) + row * width

    buckets = [hash_to_bucket(row) for row in range(_COUNT_MIN_ROWS)]
    bucketed_cases = cases.select(explode(array(*buckets)).alias("bucket"), "cases")
    sketch = dict(bucketed_cases.groupBy("bucket").sum("cases").collect())
    total = sum(sketch.values()) // _COUNT_MIN_ROWS
    heavy_buckets_sql = ", ".join(
        str(bucket) for bucket, count in sketch.items() if count / total >= min_share
    )
    for row_bucket in buckets:
        cases = cases.withColumn("bucket", row_bucket).filter(
            f"bucket IN ({heavy_buckets_sql or 'NULL'})"
        )
    return (
        cases.groupBy("province_state")
        .agg(F.sum("cases").alias("estimated_cases"))
        .filter(try_divide("estimated_cases", lit(total)) >= min_share)
        .withColumn("total_cases", lit(total).cast("long"))
    )
