"""Forecast next week's cases for each place, using one global model trained on all places."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, isnotnull, log1p, sqrt, when

from epitally.analytics.daily import daily_place_series
from epitally.functions.numbers import positive_part
from epitally.models.features import (
    apply_model,
    build_curve_features,
    fit_model,
    log_count,
    build_weekly_examples,
)
from epitally.schema import PLACE_KEY


@dataclass(frozen=True)
class BacktestMetrics:
    """RMSE on ``ln(1 + cases)`` for the model and for a naive baseline that repeats last week."""

    n_weeks: int
    model_error: float | None
    repeat_error: float | None


def train_forecast(reports: DataFrame, end_date: date, model_path: str) -> None:
    """Train on reports dated on or before ``end_date`` and save the model.

    The model is a linear regression on next week's log growth, solved from sufficient statistics
    collected in a single pass.
    """
    examples = build_weekly_examples(
        daily_place_series(reports.filter(col("report_date") <= end_date))
    )
    log_growth = when(
        isnotnull("next_week"), log_count("next_week") - log_count("last_week")
    )
    fit_model(examples, _build_features(), log_growth, "gaussian", model_path)


def forecast_next_week(
    reports: DataFrame, start_date: date, model_path: str
) -> DataFrame:
    """Use the saved model to forecast one week ahead from each Sunday on or after ``start_date``.

    ``cases`` is the count for the week ending that Sunday, and ``actual`` the next week's, if known.
    """
    examples = build_weekly_examples(daily_place_series(reports)).filter(
        col("week_end") >= start_date
    )
    return apply_model(examples, _build_features(), model_path).select(
        *PLACE_KEY,
        "week_end",
        positive_part("last_week").alias("cases"),
        when(isnotnull("next_week"), positive_part("next_week")).alias("actual"),
        positive_part(expm1(log_count("last_week") + col("prediction"))).alias(
            "forecast"
        ),
    )


def evaluate_forecasts(forecasts: DataFrame) -> BacktestMetrics:
    """Compute model and baseline errors over the forecasts that have actuals."""

    def compute_rmsle(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(log1p(prediction_col) - log1p("actual"), 2)))

    return BacktestMetrics(
        *forecasts.agg(
            count("actual"), compute_rmsle("forecast"), compute_rmsle("cases")
        ).first()
    )


def _build_features() -> dict[str, Column]:
    return build_curve_features("log_days_unreported", "level_if_inflated")
