"""Weekly per-place feature engineering, with shared helpers for model fitting and scoring.

All features are backward-looking. Counts are log-transformed so that one model fits places of all
sizes. Each weekly count also has a smoothed version that is robust to backlog dumps and corrections.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lag,
    least,
    lit,
    log1p,
    sequence,
    sign,
    transform,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from epitally.analytics.daily import WEEK
from epitally.functions.dates import is_sunday, week_start
from epitally.functions.numbers import positive_part
from epitally.schema import PLACE_KEY
from epitally.workspace import materialize

_HISTORY_WEEKS = 3
# A place is sporadic if it reported on less than this fraction of days. Weekly reporters exceed it.
_SPORADIC_SHARE = 0.1
# The prediction of a model whose coefficients are all zero.
_NEUTRAL_LABEL = {"gaussian": 0.0, "binomial": 0.5}


def log_count(count: Column | str) -> Column:
    """Return ``ln(1 + count)``, clipping negative counts to zero."""
    return log1p(positive_part(count))


def build_weekly_examples(series: DataFrame) -> DataFrame:
    """Build one example per place and Sunday (``week_end``) with at least three weeks of history.

    Each row has the inputs to ``build_curve_features`` and the net cases over the previous and next
    one and two weeks. The future counts are the training targets, null if the series ends too soon.
    """
    place_window = Window.partitionBy(*PLACE_KEY).orderBy("week_end")
    total = col("confirmed")

    def lag_weeks(column: str, n_weeks: int) -> Column:
        return lag(column, n_weeks).over(place_window)

    examples = _aggregate_by_week(series).withColumns(
        {
            "last_two_weeks": total - lag_weeks("confirmed", 2),
            "next_week": lag_weeks("confirmed", -1) - total,
            "next_two_weeks": lag_weeks("confirmed", -2) - total,
            "is_old_enough": lag_weeks("confirmed", _HISTORY_WEEKS).isNotNull(),
            "is_sporadic": avg("n_reports").over(place_window) < _SPORADIC_SHARE * WEEK,
            "days_unreported": datediff(
                "week_end", F.max("last_report").over(place_window)
            ),
            "long_run_level": log_count(avg("last_week").over(place_window)),
            **{
                f"log_cases_{n}": log_count(lag_weeks("last_week", n))
                for n in range(_HISTORY_WEEKS)
            },
            **{
                f"log_steady_{n}": log_count(lag_weeks("steady", n))
                for n in range(_HISTORY_WEEKS)
            },
        }
    )
    return examples.filter("is_old_enough")


def build_curve_features(*excluded: str) -> dict[str, Column]:
    """Return the feature expressions for a weekly example, keyed by name.

    ``excluded`` names the features that backward elimination dropped for a model. The selection was
    validated on the last quarter of the model's training weeks, without using any later data.
    """
    total = col("confirmed")
    weekly_change = col("last_week")
    log_smoothed = [col(f"log_steady_{n}") for n in range(_HISTORY_WEEKS)]
    late_week_excess = try_divide("late_rises", "rises") - 0.5
    features = {
        "constant": lit(1),
        **{f"log_cases_{n}": col(f"log_cases_{n}") for n in range(_HISTORY_WEEKS)},
        **{f"log_steady_{n}": log_smoothed[n] for n in range(_HISTORY_WEEKS)},
        "long_run_level": col("long_run_level"),
        "log_total": log_count(total),
        # Clip growth features: moderate growth tends to persist, while extreme swings are noise.
        "growth_in_one_week": _clip(log_smoothed[0] - log_smoothed[1], 0.7),
        "growth_in_two_weeks": _clip(log_smoothed[0] - log_smoothed[2], 1.0),
        "growth_within_week": _clip(late_week_excess, 0.2),
        "late_week_lead": late_week_excess,
        # A total that just tripled or halved is usually a reporting error, reverted the next week.
        "level_if_inflated": when(3 * weekly_change > 2 * total, log_smoothed[1]),
        "rebound_if_collapsed": when(
            -weekly_change > total, log_count(-weekly_change) - log_smoothed[1]
        ),
        "log_days_unreported": log1p("days_unreported"),
    }
    return {name: value for name, value in features.items() if name not in excluded}


def fit_model(
    examples: DataFrame,
    features: dict[str, Column],
    label: Column,
    family: str,
    model_path: str,
) -> None:
    """Fit a linear (``gaussian``) or logistic (``binomial``) model to labeled examples and save it.

    One neutral pseudo-observation per coefficient acts as a weak prior. It is negligible next to
    real data, but keeps the fit well defined when a feature, or the entire history, has no data yet.
    """
    labeled = examples.select(
        _split_features_by_regime(features).alias("x"),
        label.cast("double").alias("label"),
    )
    n_coefficients = 2 * len(features)
    indices = sequence(lit(0), lit(n_coefficients - 1))
    prior = examples.sparkSession.range(0, n_coefficients, numPartitions=1).select(
        transform(indices, lambda index: (index == col("id")).cast("double")),
        lit(_NEUTRAL_LABEL[family]),
    )
    training = materialize(labeled.filter(isnotnull("label")).union(prior))
    regression = GeneralizedLinearRegression(
        family=family, fitIntercept=False, tol=1e-4
    )
    model = regression.fit(training.withColumn("features", array_to_vector("x")))
    model.write().overwrite().save(model_path)


def apply_model(
    examples: DataFrame, features: dict[str, Column], model_path: str
) -> DataFrame:
    """Add a ``prediction`` column using a saved model that was fitted with the same features."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    return model.transform(
        examples.withColumn(
            "features", array_to_vector(_split_features_by_regime(features))
        )
    )


def _split_features_by_regime(features: dict[str, Column]) -> Column:
    """Put features in one half of a zero-padded array so sporadic places get separate coefficients."""
    values = array(*(zeroifnull(value.cast("double")) for value in features.values()))
    zeros = array_repeat(lit(0.0), len(features))
    return when(col("is_sporadic"), concat(zeros, values)).otherwise(
        concat(values, zeros)
    )


def _clip(value: Column, limit: float) -> Column:
    return sign(value) * least(F.abs(value), lit(limit))


def _aggregate_by_week(series: DataFrame) -> DataFrame:
    """Aggregate by place and Monday-to-Sunday week, dropping weeks without a Sunday total."""
    increase = positive_part("new_cases")
    rising_days = col("rising_days")
    # Replace the week's largest daily increase with the mean of its other increases.
    smoothed_cases = (
        (col("rises") - col("largest_rise")) * rising_days / (rising_days - 1)
    )
    return (
        series.groupBy(
            *PLACE_KEY, date_add(week_start("date"), WEEK - 1).alias("week_end")
        )
        .agg(
            F.max(when(is_sunday("date"), col("confirmed"))).alias("confirmed"),
            F.sum("new_cases").alias("last_week"),
            F.sum(increase).alias("rises"),
            F.max(increase).alias("largest_rise"),
            count_if(increase > 0).alias("rising_days"),
            F.sum(when(weekday("date") >= WEEK // 2, increase)).alias("late_rises"),
            count_if("reported").alias("n_reports"),
            F.max(when(col("reported"), col("date"))).alias("last_report"),
        )
        .filter(isnotnull("confirmed"))
        .withColumn(
            "steady", when(rising_days > 1, smoothed_cases).otherwise(col("rises"))
        )
    )
