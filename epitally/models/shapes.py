"""Cluster places by the shape of their epidemic curve, regardless of size."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    months_between,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from epitally.functions.dates import month_start
from epitally.functions.numbers import positive_part
from epitally.schema import PLACE_KEY
from epitally.workspace import materialize

SHAPE_MONTHS = 6
MIN_SHAPE_CASES = 100
N_CLUSTERS = 6

_N_INITIALIZATIONS = 3
_MAX_ITERATIONS = 100


def compute_curve_shapes(
    series: DataFrame, first_month: date, n_months: int = SHAPE_MONTHS
) -> DataFrame:
    """Compute each place's ``shape``: its monthly cases as shares of its ``total_cases``.

    A place must have rows in every month and enough cases for the shares to be meaningful.
    """
    month_index = months_between(
        month_start("date"), lit(first_month.replace(day=1))
    ).cast("int")
    total = col("total_cases")
    # Spark ML's KMeans only accepts arrays whose schema declares non-nullable elements.
    shares = transform(
        "months", lambda month: coalesce(month["cases"] / total, lit(0.0))
    )
    return (
        series.filter(month_index.between(0, n_months - 1))
        .groupBy(*PLACE_KEY, month_index.alias("month"))
        .agg(positive_part(F.sum("new_cases")).alias("cases"))
        .groupBy(*PLACE_KEY)
        .agg(
            F.sum("cases").alias("total_cases"),
            sort_array(collect_list(struct("month", "cases"))).alias("months"),
        )
        .filter((size("months") == n_months) & (total >= MIN_SHAPE_CASES))
        .select(*PLACE_KEY, total, shares.alias("shape"))
    )


def cluster_shapes(shapes: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Add a k-means ``cluster`` column, using the best of several seeds to avoid poor local optima."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        return shapes.withColumn("cluster", lit(0))
    kmeans = KMeans(
        featuresCol="shape",
        predictionCol="cluster",
        k=n_clusters,
        maxIter=_MAX_ITERATIONS,
    )
    models = (
        kmeans.fit(shapes, {kmeans.seed: seed}) for seed in range(_N_INITIALIZATIONS)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(shapes)


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's mean shape (``centre``) and member count (``n_places``)."""
    return (
        clustered.select("cluster", posexplode("shape").alias("month", "share"))
        .groupBy("cluster", "month")
        .agg(avg("share").alias("share"), count("*").alias("n_places"))
        .groupBy("cluster", "n_places")
        .agg(
            sort_array(collect_list(struct("month", "share")))["share"].alias("centre")
        )
    )
