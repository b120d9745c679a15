"""Sketch-based approximations, trend fitting and machine learning models."""

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epitally.analytics import sketches
from epitally.models import (
    forecast,
    growth,
    nowcast,
    reproduction,
    shapes,
    surge,
    trend_changes,
)
from epitally.models.backtest import Method, backtest_nowcast, score_backtest
from epitally.operators.serving import recent_daily_cases
from epitally.plans.ingest import DAILY_LAG
from epitally.queries.inputs import (
    RUN_DATE,
    load_lake_history,
    lake_reports,
    load_lake_series,
)
from epitally.sources.catalog import overwrite_dataset
from epitally.sources.tables import read_table
from epitally.workspace import new_work_folder

logger = logging.getLogger(__name__)

# Models are trained on reports through this Sunday and evaluated on the following weeks.
TRAINING_END = date(2021, 2, 28)
# Date range of the nowcast backtest. Leaves a month for revisions to the last day to arrive.
BACKTEST_DAYS = (date(2021, 3, 1), date(2021, 5, 31))


def approx_active_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per country and date, and estimate active places from the stored sketches."""
    daily_sketches = sketches.place_sketches(lake_reports(spark, data_dir))
    return sketches.active_places(
        overwrite_dataset(daily_sketches, new_work_folder(spark, "sketches"))
    )


def approx_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of the reported case increases."""
    return sketches.case_quantiles(load_lake_history(spark, data_dir))


def approx_heavy_locations(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find the heavy hitters: locations that account for a large share of all recent cases."""
    return sketches.heavy_hitter_locations(
        recent_daily_cases(load_lake_history(spark, data_dir), as_of)
    )


def growth_trend_fit(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fit an exponential trend to each place's last four weeks and project it one week ahead."""
    return growth.growth_trend_fit(load_lake_series(spark, data_dir), as_of - DAILY_LAG)


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's daily reproduction number, with a credible interval."""
    return reproduction.reproduction_number(lake_reports(spark, data_dir))


def forecast_next_week(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Train the weekly forecast model and forecast the weeks after ``training_end``.

    Writes ``model``, ``forecasts`` and ``backtest`` under ``folder`` (default: a new work folder).
    """
    reports = lake_reports(spark, data_dir)
    folder = folder or new_work_folder(spark, "forecast")
    forecast.train_forecast(reports, training_end, f"{folder}/model")
    predictions = forecast.forecast_next_week(reports, training_end, f"{folder}/model")
    predictions = overwrite_dataset(predictions, f"{folder}/forecasts")
    _write_report(spark, forecast.evaluate_forecasts(predictions), f"{folder}/backtest")
    return predictions


def predict_surge(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Train the surge model and score the weeks after ``training_end``.

    Writes ``model``, ``scores`` and ``quality`` under ``folder`` (default: a new work folder).
    """
    reports = lake_reports(spark, data_dir)
    folder = folder or new_work_folder(spark, "surge")
    surge.train_surge_model(reports, training_end, f"{folder}/model")
    predictions = surge.predict_surge(reports, training_end, f"{folder}/model")
    predictions = overwrite_dataset(predictions, f"{folder}/scores")
    _write_report(
        spark, surge.evaluate_surge_predictions(predictions), f"{folder}/quality"
    )
    return predictions


def cluster_curve_shapes(
    spark: SparkSession, data_dir: str, first_month: date = date(RUN_DATE.year, 1, 1)
) -> DataFrame:
    """Cluster places by their six-month curve shape, and write the cluster centres and sizes."""
    series = load_lake_series(spark, data_dir)
    clustered = shapes.cluster_shapes(shapes.compute_curve_shapes(series, first_month))
    overwrite_dataset(
        shapes.compute_cluster_centres(clustered), new_work_folder(spark, "centres")
    )
    return clustered.drop("shape")


def nowcast_recent_cases(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Nowcast the final values of each country's latest daily cases, with a prediction interval."""
    revisions = read_table(spark, data_dir, "report_revisions")
    return nowcast.nowcast_recent_cases(lake_reports(spark, data_dir), revisions, as_of)


def nowcast_backtest(
    spark: SparkSession,
    data_dir: str,
    method: Method = nowcast.estimate_cells,
    out: str | None = None,
) -> DataFrame:
    """Backtest the nowcast on past dates, and write its ``rows`` and ``scores`` under ``out``."""
    out = out or new_work_folder(spark, "backtest")
    revisions = read_table(spark, data_dir, "report_revisions")
    results = backtest_nowcast(
        lake_reports(spark, data_dir), revisions, *BACKTEST_DAYS, method
    )
    results = overwrite_dataset(results, f"{out}/rows")
    overwrite_dataset(score_backtest(results), f"{out}/scores", files=1)
    logger.info("The scores of the backtest are in %s/scores", out)
    return results


def detect_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect significant change points in each place's growth trend."""
    return trend_changes.detect_trend_changes(lake_reports(spark, data_dir))


def _write_report(
    spark: SparkSession,
    report: forecast.BacktestMetrics | surge.SurgeMetrics,
    path: str,
) -> None:
    """Log a model's evaluation metrics and write them as a single-row table."""
    logger.info("%s", report)
    columns = [
        lit(value).cast("long" if isinstance(value, int) else "double").alias(name)
        for name, value in asdict(report).items()
    ]
    overwrite_dataset(spark.range(1, numPartitions=1).select(*columns), path)
