"""Nowcast each country's recent daily cases, accounting for late-arriving rows and revisions.

Mature dates in the development triangle show how counts changed after a given age, and the same
pattern is applied to recent dates. The outstanding count depends on which places have yet to report,
so the estimate adds a fitted share of those places' typical cases. Prediction intervals come from
the residuals of the median-share estimate on mature dates.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from epitally.functions.numbers import positive_part
from epitally.models.triangle import COUNTRY_DAY_KEY, age_on, build_development_triangle
from epitally.workspace import materialize

# Dates up to NOWCAST_DAYS old are estimated; those at least MATURITY_DAYS old are treated as final.
NOWCAST_DAYS = 14
MATURITY_DAYS = 35
COVERAGE = 0.9

# Residuals are stratified by these columns. Strata with too few cells fall back to age alone.
_STRATUM_COLUMNS = ["age_days", "size_class", "awaits_much"]
_MIN_STRATUM_CELLS = 100
_PENDING_SHARE_THRESHOLD = 0.05


def nowcast_recent_cases(
    reports: DataFrame,
    revisions: DataFrame,
    as_of: date,
    days: int = NOWCAST_DAYS,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Return reported and estimated final cases per country for each of the last ``days`` dates.

    ``low_cases`` and ``high_cases`` bound a prediction interval with the given nominal ``coverage``.
    Both are null until the lake has a mature date to train on. Data loaded or issued after ``as_of``
    is ignored, so an earlier date gives a backtest without look-ahead bias.
    """
    triangle = materialize(build_development_triangle(reports, revisions, as_of, days))
    recent_cells = triangle.filter(col("age_days") == age_on(as_of))
    return estimate_cells(
        recent_cells, filter_mature_cells(triangle, as_of, days), coverage
    ).select(
        *COUNTRY_DAY_KEY,
        "age_days",
        "n_places",
        col("reported").alias("reported_cases"),
        col("estimate").alias("nowcast_cases"),
        when(col("is_learned"), col("lower")).alias("low_cases"),
        when(col("is_learned"), col("upper")).alias("high_cases"),
    )


def filter_mature_cells(triangle: DataFrame, as_of: date, days: int) -> DataFrame:
    """Keep cells whose report date is old enough to treat the ``latest`` count as final."""
    return triangle.filter(age_on(as_of) >= max(MATURITY_DAYS, days + 1))


def estimate_cells(
    cells: DataFrame, settled: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Add ``estimate``, ``lower`` and ``upper`` columns, fitted on the mature cells in ``settled``.

    If no mature cell has the same age, ``is_learned`` is false and all three fall back to the
    reported count.
    """
    cells, settled = _add_stratum_columns(cells), _add_stratum_columns(settled)
    # Fit the arrival share only on cells with a large pending count; elsewhere, revisions dominate.
    arrival_share = (col("latest") - col("reported")) / col("awaited")
    # When most pending reports never arrive, the median share is 0 even though some do. The point
    # estimate therefore uses the least-squares share of the gap on the log scale.
    log_reported = log1p("reported")
    log_gap = log1p(col("reported") + col("awaited")) - log_reported
    log_share = try_divide(
        F.sum(log_gap * (log1p("latest") - log_reported)), F.sum(log_gap * log_gap)
    )
    shares = (
        settled.filter("awaits_much")
        .groupBy("age_days")
        .agg(
            percentile_approx(arrival_share, 0.5).alias("share"),
            log_share.alias("log_share"),
        )
    )
    cells, settled = (df.join(shares, "age_days", "left") for df in (cells, settled))
    base_estimate = col("reported") + zeroifnull("share") * col("awaited")

    tail_prob = (1 - coverage) / 2
    residual = (col("latest") - base_estimate) / col("scale")
    quantiles = percentile_approx(residual, [tail_prob, 0.5, 1 - tail_prob])
    stratum_quantiles = settled.groupBy(*_STRATUM_COLUMNS).agg(
        when(count("*") >= _MIN_STRATUM_CELLS, quantiles).alias("of_alike")
    )
    age_quantiles = settled.groupBy("age_days").agg(quantiles.alias("of_age"))
    residual_quantiles = coalesce("of_alike", "of_age", lit([0.0] * 3))
    lower, estimate, upper = (
        base_estimate + residual_quantiles[i] * col("scale") for i in range(3)
    )
    fitted = when(col("awaits_much"), expm1(log_reported + col("log_share") * log_gap))
    estimate = least(greatest(coalesce(fitted, estimate), lower), upper)
    return (
        cells.join(stratum_quantiles, _STRATUM_COLUMNS, "left")
        .join(age_quantiles, "age_days", "left")
        .select(
            *cells.columns,
            positive_part(floor(estimate + 0.5)).alias("estimate"),
            positive_part(floor(lower)).alias("lower"),
            positive_part(ceil(upper)).alias("upper"),
            isnotnull("of_age").alias("is_learned"),
        )
    )


def _add_stratum_columns(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {
            "size_class": floor(log(4.0, col("n_places") + 1)),
            "awaits_much": col("awaited") > _PENDING_SHARE_THRESHOLD * col("scale"),
        }
    )
