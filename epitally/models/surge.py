"""Early warning model: the probability that a place's cases rise by 50% in the next two weeks."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit

from epitally.analytics.daily import daily_place_series
from epitally.models.features import (
    apply_model,
    build_curve_features,
    fit_model,
    log_count,
    build_weekly_examples,
)
from epitally.schema import PLACE_KEY

# A surge is a two-week count that reaches both this minimum and this multiple of the previous one.
SURGE_MIN_CASES = 20
SURGE_FACTOR = 1.5


@dataclass(frozen=True)
class SurgeMetrics:
    """Evaluation metrics for surge probabilities against observed outcomes.

    ``area_under_roc`` is the probability that a surge is scored higher than a non-surge period.
    """

    n_weeks: int
    n_surges: int
    brier_score: float | None
    area_under_roc: float | None


def train_surge_model(reports: DataFrame, end_date: date, model_path: str) -> None:
    """Fit a logistic regression to reports dated on or before ``end_date`` and save it."""
    examples = _build_examples(reports.filter(col("report_date") <= end_date))
    fit_model(examples, _build_features(), col("surged"), "binomial", model_path)


def predict_surge(reports: DataFrame, start_date: date, model_path: str) -> DataFrame:
    """Score every place on each Sunday from ``start_date``; ``surged`` is the label, if known."""
    examples = _build_examples(reports).filter(col("week_end") >= start_date)
    return apply_model(examples, _build_features(), model_path).select(
        *PLACE_KEY,
        "week_end",
        col("last_two_weeks").alias("past_cases"),
        "surged",
        col("prediction").alias("probability"),
    )


def evaluate_surge_predictions(predictions: DataFrame) -> SurgeMetrics:
    """Compute the Brier score and ROC AUC over predictions with a known outcome."""
    label = col("surged").cast("double")
    labeled = predictions.filter(label.isNotNull()).select(
        label.alias("label"), "probability"
    )
    n_weeks, n_surges, brier_score = labeled.agg(
        count("*"),
        count_if(col("label") == 1),
        avg(F.pow(col("probability") - col("label"), 2)),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labeled) if 0 < n_surges < n_weeks else None
    return SurgeMetrics(n_weeks, n_surges, brier_score, auc)


def _surge_threshold() -> Column:
    return greatest(lit(SURGE_MIN_CASES), SURGE_FACTOR * col("last_two_weeks"))


def _build_features() -> dict[str, Column]:
    features = build_curve_features("log_total", "log_cases_0", "log_cases_2")
    return {**features, "log_threshold": log_count(_surge_threshold())}


def _build_examples(reports: DataFrame) -> DataFrame:
    examples = build_weekly_examples(daily_place_series(reports))
    return examples.withColumn("surged", col("next_two_weeks") >= _surge_threshold())
