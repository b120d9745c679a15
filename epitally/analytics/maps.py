"""Spatial analytics: heat map tiles, proximity searches, hotspot clusters and outbreak spread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from epitally.functions.dates import week_start
from epitally.functions.geo import is_valid_point
from epitally.operators.graphs import connected_components, find_roots
from epitally.operators.lookups import join_lookup, with_group_aggregates
from epitally.operators.proximity import PointIndex
from epitally.operators.serving import with_lat_long
from epitally.schema import LABEL_COLUMNS, PLACE_KEY, POINT_COLUMNS
from epitally.workspace import materialize

# Grid cell size at zoom levels 0, 1, 2 and 3.
CELL_DEGREES = [16.0, 4.0, 1.0, 0.25]
NEARBY_METRES = 50_000
LOOKUP_METRES = 100_000
HOTSPOT_CASES = 2_000
HOTSPOT_METRES = 25_000
ONSET_CASES = 100
SPREAD_METRES = 200_000
SAME_PLACE_METRES = 2_000


def heatmap_tiles(daily_cases: DataFrame) -> DataFrame:
    """Sum recent cases and count distinct points per zoom level, week and grid cell."""
    return (
        with_lat_long(daily_cases)
        .filter(is_valid_point())
        .groupBy(*POINT_COLUMNS, week_start("date").alias("week_start"))
        .agg(F.sum("cases").alias("cases"))
        .select("*", posexplode(lit(CELL_DEGREES)).alias("zoom", "side"))
        .groupBy(
            "zoom",
            "week_start",
            floor(col("lat") / col("side")).cast("int").alias("cell_y"),
            floor(col("long_") / col("side")).cast("int").alias("cell_x"),
        )
        .agg(F.sum("cases").alias("cases"), count("*").alias("n_points"))
    )


def nearby_cases(heatmap: DataFrame, radius_metres: int = NEARBY_METRES) -> DataFrame:
    """Count neighbours and sum cases within the radius of each valid map point."""
    index = PointIndex(heatmap.filter(is_valid_point()), radius_metres, weight="cases")
    points = index.points
    nearest = index.nearest(points, POINT_COLUMNS, elsewhere=True)
    return (
        index.totals(points, [*POINT_COLUMNS, "cases"])
        .join(nearest, list(POINT_COLUMNS), "left")
        .select(
            *POINT_COLUMNS,
            "cases",
            (col("n_points") - 1).alias("n_neighbours"),
            col("total").alias("area_cases"),
            col("metres").alias("nearest_metres"),
        )
    )


def lookup_nearest_point(
    lookups: DataFrame, heatmap: DataFrame, radius_metres: int = LOOKUP_METRES
) -> DataFrame:
    """Return each lookup's nearest map point and its cases, or null if none is within the radius."""
    index = PointIndex(heatmap.filter(is_valid_point()), radius_metres)
    query_points = lookups.filter(is_valid_point()).select(*POINT_COLUMNS).distinct()
    matches = materialize(index.nearest(query_points, POINT_COLUMNS))
    return join_lookup(lookups, matches, POINT_COLUMNS, "left").select(
        "lookup_id",
        col("point.lat").alias("point_lat"),
        col("point.long_").alias("point_long"),
        "metres",
        "point.cases",
    )


def hotspot_clusters(
    heatmap: DataFrame,
    min_cases: int = HOTSPOT_CASES,
    radius_metres: int = HOTSPOT_METRES,
) -> DataFrame:
    """Cluster nearby hotspots into connected components, each identified by its peak point."""
    hotspots = heatmap.filter(is_valid_point() & (col("cases") >= min_cases))
    index = PointIndex(hotspots, radius_metres)
    return with_group_aggregates(
        _with_groups(index.points, index.patch_links()),
        ["group"],
        spread_by=POINT_COLUMNS,
        peak=(F.min, struct(-col("cases"), *POINT_COLUMNS)),
        n_points=(F.sum, lit(1)),
        cluster_cases=(F.sum, col("cases")),
    ).select(
        *POINT_COLUMNS,
        "cases",
        col("peak.lat").alias("peak_lat"),
        col("peak.long_").alias("peak_long"),
        "n_points",
        "cluster_cases",
    )


def stitch_places(
    reports: DataFrame, radius_metres: int = SAME_PLACE_METRES
) -> DataFrame:
    """Map all variants of a renamed or moved place to a canonical one: the most recently reported.

    Two places are linked if they share coordinates (a rename), or share labels and lie within
    ``radius_metres`` of each other (a move).
    """
    places = reports.filter(is_valid_point()).groupBy(*PLACE_KEY)
    index = PointIndex(
        places.agg(F.max("report_date").alias("last_date")),
        radius_metres,
        by=LABEL_COLUMNS,
    )
    # Link all places at the same point to a single hub to avoid pairwise edges.
    renames = with_group_aggregates(
        index.points, POINT_COLUMNS, LABEL_COLUMNS, hub=(F.min, col("patch"))
    )
    return with_group_aggregates(
        _with_groups(
            index.points, index.patch_links().union(renames.select("patch", "hub"))
        ),
        ["group"],
        spread_by=PLACE_KEY,
        head=(F.min, struct(-unix_date("last_date"), *PLACE_KEY)),
        n_members=(F.sum, lit(1)),
    ).select(
        *PLACE_KEY,
        col("head.country_region").alias("head_country_region"),
        col("head.province_state").alias("head_province_state"),
        col("head.lat").alias("head_lat"),
        col("head.long_").alias("head_long"),
        "n_members",
    )


def outbreak_spread_chains(
    reports: DataFrame,
    onset_cases: int = ONSET_CASES,
    radius_metres: int = SPREAD_METRES,
) -> DataFrame:
    """Link each point to the nearest one with an earlier onset, and trace each chain to its root."""
    onsets = (
        reports.filter(is_valid_point() & (col("confirmed") >= onset_cases))
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("report_date").alias("onset"))
    )
    index = PointIndex(onsets, radius_metres, rank="onset")
    parent = when(isnotnull("point"), struct("point.lat", "point.long_"))
    edges = materialize(
        index.points.join(
            index.nearest(index.points, POINT_COLUMNS), list(POINT_COLUMNS), "left"
        ).select(struct(*POINT_COLUMNS).alias("node"), parent.alias("parent"), "onset")
    )
    return edges.join(find_roots(edges), "node").select(
        "node.lat",
        "node.long_",
        "onset",
        col("parent.lat").alias("parent_lat"),
        col("parent.long_").alias("parent_long"),
        col("root.lat").alias("origin_lat"),
        col("root.long_").alias("origin_long"),
        "depth",
    )


def _with_groups(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group``, the smallest ``patch`` in each point's connected component."""
    components = connected_components(edges).withColumnRenamed("node", "patch")
    joined = join_lookup(points, components, ["patch"], "left")
    return joined.withColumn("group", coalesce("component", "patch"))
