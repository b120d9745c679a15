"""Geospatial queries for heat map points, neighbourhoods and regions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import directory, identities, maps, spelling
from epitally.operators.serving import recent_daily_cases
from epitally.queries.inputs import RUN_DATE, load_lake_history, lake_reports
from epitally.queries.serving import case_heatmap
from epitally.sources.tables import read_table


def heatmap_tiles(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Aggregate recent cases by week and map tile at four zoom levels."""
    return maps.heatmap_tiles(
        recent_daily_cases(load_lake_history(spark, data_dir), as_of)
    )


def nearby_cases(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Sum the recent cases within 50 km of each map point."""
    return maps.nearby_cases(case_heatmap(spark, data_dir, as_of))


def lookup_nearest_point(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find the map point nearest to each dashboard user."""
    lookups = read_table(spark, data_dir, "dashboard_lookups")
    return maps.lookup_nearest_point(lookups, case_heatmap(spark, data_dir, as_of))


def hotspot_clusters(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Cluster neighbouring hotspots into outbreak regions."""
    return maps.hotspot_clusters(case_heatmap(spark, data_dir, as_of))


def outbreak_spread_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the spread of the outbreak between map points."""
    return maps.outbreak_spread_chains(lake_reports(spark, data_dir))


def stitch_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed or relocated place to a single stable identity."""
    return maps.stitch_places(lake_reports(spark, data_dir))


def stitched_case_totals(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute recent case totals per resolved place identity, across relocations and renames."""
    return identities.stitched_case_totals(lake_reports(spark, data_dir), as_of)


def match_typed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match user-entered place names to known locations, tolerating misspellings."""
    lookups = read_table(spark, data_dir, "dashboard_lookups")
    return spelling.match_typed_places(lookups, lake_reports(spark, data_dir))


def point_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label history of each map point."""
    return directory.point_label_history(lake_reports(spark, data_dir))


def suggest_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a map point for each place with missing or invalid coordinates."""
    return directory.suggest_map_points(lake_reports(spark, data_dir))
