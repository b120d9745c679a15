"""Label history for map points, and suggested replacements for missing or invalid coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
)

from epitally.functions.geo import is_valid_point
from epitally.operators.lookups import join_lookup
from epitally.schema import LABEL_COLUMNS, PLACE_KEY, POINT_COLUMNS
from epitally.workspace import materialize


def point_label_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the country and province labels of each valid point.

    If a point has several labels on one date, the smallest is used. A version is closed only when
    a different label appears; the current version has a null ``valid_to``.
    """
    date_window = Window.partitionBy(*POINT_COLUMNS).orderBy("report_date")
    version_window = Window.partitionBy(*POINT_COLUMNS).orderBy("version")
    return (
        reports.filter(is_valid_point() & isnotnull("country_region"))
        .groupBy(*POINT_COLUMNS, "report_date")
        .agg(F.min(struct(*LABEL_COLUMNS)).alias("label"))
        .withColumn(
            "is_change", ~col("label").eqNullSafe(lag("label").over(date_window))
        )
        .withColumn("version", count_if("is_change").over(date_window).cast("int"))
        .groupBy(*POINT_COLUMNS, "version", "label")
        .agg(F.min("report_date").alias("valid_from"), count("*").alias("n_dates"))
        .select(
            *POINT_COLUMNS,
            "version",
            "label.*",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            "n_dates",
        )
    )


def suggest_map_points(reports: DataFrame) -> DataFrame:
    """Suggest a replacement for each invalid point from a valid place with the same labels.

    ``evidence`` names the match rule. In priority order, these are swapped coordinates, one shared
    coordinate, and labels only. Ties go to the candidate with the most rows.
    """
    places = materialize(reports.groupBy(*PLACE_KEY).agg(count("*").alias("n_rows")))
    lat = col("lat")
    long_ = col("long_")
    placeholder = lit(0.0)
    # Join key values for each rule, as (invalid place, valid candidate).
    match_rules = {
        "swapped": ((lat, long_), (long_, lat)),
        "same_lat": ((lat, placeholder), (lat, placeholder)),
        "same_long": ((long_, placeholder), (long_, placeholder)),
        "same_labels": ((placeholder, placeholder), (placeholder, placeholder)),
    }

    def explode_match_keys(df: DataFrame, side: int) -> DataFrame:
        match_keys = array(*(array(*rule[side]) for rule in match_rules.values()))
        return df.select("*", posexplode(match_keys).alias("kind", "clue"))

    join_keys = [*LABEL_COLUMNS, "kind", "clue"]
    candidates = (
        explode_match_keys(
            places.filter(is_valid_point() & isnotnull("country_region")), side=1
        )
        .groupBy(*join_keys)
        .agg(F.min(struct("kind", -col("n_rows"), *POINT_COLUMNS)).alias("offer"))
    )
    return (
        join_lookup(
            explode_match_keys(places.filter(~is_valid_point()), side=0),
            candidates,
            join_keys,
            "left",
        )
        .groupBy(*PLACE_KEY, "n_rows")
        .agg(F.min("offer").alias("best"))
        .select(
            *PLACE_KEY,
            "n_rows",
            get(lit(list(match_rules)), col("best.kind")).alias("evidence"),
            col("best.lat").alias("suggested_lat"),
            col("best.long_").alias("suggested_long"),
        )
    )
