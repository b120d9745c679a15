"""Backtest a nowcast on historical dates and score it against the final counts.

Each development triangle cell holds only the data available at its age, so one triangle covers all
as-of dates. The method is fitted once, on cells that were mature by the first as-of date.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    struct,
    zeroifnull,
)

from epitally.analytics.daily import WEEK, daily_place_series
from epitally.functions.numbers import positive_part
from epitally.models.nowcast import estimate_cells, filter_mature_cells
from epitally.models.triangle import (
    COUNTRY_DAY_KEY,
    CELL_DEFAULTS,
    build_count_versions,
    build_development_triangle,
)
from epitally.operators.joins import join_null_safe
from epitally.operators.revisions import apply_revisions, get_latest_revisions
from epitally.workspace import materialize

# Takes target cells and mature cells, and adds ``estimate``, ``lower`` and ``upper`` to the targets.
Method = Callable[[DataFrame, DataFrame], DataFrame]

# A country is active on an as-of date if the lake had a report for it from this lookback window.
ACTIVE_DAYS = 14


def backtest_nowcast(
    reports: DataFrame,
    revisions: DataFrame,
    first_as_of: date,
    last_as_of: date,
    method: Method = estimate_cells,
    days: int = WEEK,
) -> DataFrame:
    """Return known, final and estimated cases per country for the ``days`` before each as-of date.

    Final cases come from the fully merged lake and are joined after estimation to avoid leakage.
    """
    if first_as_of > last_as_of:
        raise ValueError(
            f"The first as-of date {first_as_of} is after the last, {last_as_of}"
        )
    targets = (
        _get_active_countries(reports, revisions, first_as_of, last_as_of)
        .withColumn("age_days", explode(sequence(lit(1), lit(days))))
        .withColumn("report_date", date_sub("as_of", "age_days"))
    )
    triangle = build_development_triangle(reports, revisions, last_as_of, days).drop(
        "latest"
    )
    cells = join_null_safe(
        targets, triangle, [*COUNTRY_DAY_KEY, "age_days"], "left"
    ).fillna(CELL_DEFAULTS)
    training_triangle = build_development_triangle(
        reports, revisions, first_as_of, days
    )
    estimates = method(
        cells, materialize(filter_mature_cells(training_triangle, first_as_of, days))
    )
    return join_null_safe(
        estimates, _compute_final_cases(reports, revisions), COUNTRY_DAY_KEY, "left"
    ).select(
        "as_of",
        "country_region",
        col("report_date").alias("date"),
        col("reported").alias("known_cases"),
        zeroifnull("final_cases").alias("final_cases"),
        *(col(name).cast("double") for name in ("estimate", "lower", "upper")),
    )


def score_backtest(backtest: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Score the ``nowcast`` and the ``known`` baseline per ``age_days`` and overall (null age).

    Computes RMSE and the interval score of Gneiting and Raftery (2007) on the ln(1 + cases) scale.
    The interval score is the prediction interval's width plus a penalty for values outside it. The
    ``coverage`` argument is the nominal coverage; the output column is the empirical coverage.
    """
    log_final = log1p("final_cases")

    def build_error_struct(method: str, *columns: str) -> Column:
        estimate, lower, upper = map(log1p, columns)
        miss_distance = positive_part(greatest(lower - log_final, log_final - upper))
        return struct(
            lit(method).alias("method"),
            (estimate - log_final).alias("error"),
            (upper - lower).alias("width"),
            miss_distance.alias("outside"),
        )

    method_errors = array(
        build_error_struct("nowcast", "estimate", "lower", "upper"),
        build_error_struct("known", *["known_cases"] * 3),
    )
    return (
        backtest.select(
            datediff("as_of", "date").alias("age_days"), inline(method_errors)
        )
        .groupingSets([["method", "age_days"], ["method"]], "method", "age_days")
        .agg(
            count("*").alias("n_rows"),
            sqrt(avg(col("error") ** 2)).alias("rmse"),
            avg(col("width") + 2 / (1 - coverage) * col("outside")).alias(
                "range_score"
            ),
            avg((col("outside") == 0).cast("int")).alias("coverage"),
        )
    )


def _get_active_countries(
    reports: DataFrame, revisions: DataFrame, first_as_of: date, last_as_of: date
) -> DataFrame:
    """Return the countries with a recent row available on each ``as_of``, even if it has no count."""
    in_date_range = col("report_date").between(
        first_as_of - timedelta(days=ACTIVE_DAYS), last_as_of
    )
    reports, revisions = (
        df.filter(in_date_range).withColumn("confirmed", lit(0))
        for df in (reports, revisions)
    )
    active_from = greatest(date_add("report_date", 1), "known_from", lit(first_as_of))
    recent_until = date_add("report_date", ACTIVE_DAYS)
    active_until = least(recent_until, date_sub("known_until", 1), lit(last_as_of))
    return (
        build_count_versions(reports, revisions, last_as_of)
        .filter(active_from <= active_until)
        .select(
            "country_region",
            explode(sequence(active_from, active_until)).alias("as_of"),
        )
        .distinct()
    )


def _compute_final_cases(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    merged = apply_revisions(reports, materialize(get_latest_revisions(revisions)))
    return (
        daily_place_series(merged)
        .groupBy("country_region", col("date").alias("report_date"))
        .agg(F.sum(positive_part("new_cases")).alias("final_cases"))
    )
