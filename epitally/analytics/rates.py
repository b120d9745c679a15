"""Incidence rates. Aggregates weight rates by implied population rather than summing them."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    shiftright,
    struct,
    try_divide,
    unix_date,
    when,
)

from epitally.analytics.daily import WEEK
from epitally.functions.locations import location_label
from epitally.functions.numbers import PER_100K, implied_population, is_finite
from epitally.functions.text import normalize_name
from epitally.operators.joins import join_null_safe
from epitally.operators.lookups import join_lookup
from epitally.operators.ordered import RunningMin, RunningSum, with_window_measures
from epitally.schema import PLACE_KEY
from epitally.workspace import materialize

# Advice thresholds, in weekly cases per 100,000 people.
MASK_INCIDENCE = 50
STAY_HOME_INCIDENCE = 200
ADVICE_VALID_FOR = timedelta(days=14)


def place_populations(reports: DataFrame) -> DataFrame:
    """Compute the exact median of the populations implied by each place's reports.

    The values are ranked and the middle ranks selected with a semi join, since Spark's ``median``
    would hold all of a place's values in one aggregation buffer.
    """
    population = implied_population(col("confirmed"), col("incident_rate"))
    estimates = reports.select(*PLACE_KEY, population.alias("population")).filter(
        isnotnull("population")
    )
    ranked = with_window_measures(
        estimates, PLACE_KEY, ["population"], rank=RunningSum(lit(1))
    )
    median_ranks = array(shiftright(col("count") - 1, 1), shiftright("count", 1))
    median_keys = (
        estimates.groupBy(*PLACE_KEY)
        .count()
        .select(*PLACE_KEY, explode(median_ranks).alias("rank"))
    )
    return (
        join_null_safe(ranked, median_keys, [*PLACE_KEY, "rank"], "left_semi")
        .groupBy(*PLACE_KEY)
        .agg(avg("population").alias("population"))
    )


def fill_missing_rates(reports: DataFrame) -> DataFrame:
    """Impute null incidence rates from place populations, and null fatality ratios from counts."""
    confirmed = col("confirmed")
    deaths = col("deaths")
    rate = when(confirmed >= 0, try_divide(PER_100K * confirmed, "population"))
    ratio = when((confirmed > 0) & (deaths >= 0), try_divide(100.0 * deaths, confirmed))
    return join_lookup(
        reports, materialize(place_populations(reports)), PLACE_KEY, "left"
    ).select(
        *PLACE_KEY,
        "report_date",
        "confirmed",
        "deaths",
        "population",
        coalesce("incident_rate", rate).alias("incident_rate"),
        coalesce("case_fatality_ratio", ratio).alias("case_fatality_ratio"),
        (isnull("incident_rate") & rate.isNotNull()).alias("rate_filled"),
        (isnull("case_fatality_ratio") & ratio.isNotNull()).alias("ratio_filled"),
    )


def country_incidence(reports: DataFrame) -> DataFrame:
    """Compute the incidence rate per country and report date from summed cases and populations."""
    has_population = implied_population(
        col("confirmed"), col("incident_rate")
    ).isNotNull()
    population = implied_population(col("taken.confirmed"), col("taken.incident_rate"))
    return (
        reports.filter(has_population)
        .groupBy(*PLACE_KEY, "report_date")
        .agg(F.max(struct("confirmed", "incident_rate")).alias("taken"))
        .groupBy("country_region", "report_date")
        .agg(
            count("*").alias("n_places"),
            F.sum("taken.confirmed").alias("confirmed"),
            F.sum(population).alias("population"),
        )
        .withColumn(
            "incident_rate", try_divide(PER_100K * col("confirmed"), "population")
        )
    )


def place_risk_levels(reports: DataFrame, as_of: date) -> DataFrame:
    """Classify each place by its latest weekly incidence: go out, wear a mask or stay at home.

    The rate is cumulative, so weekly incidence is its change since the last report that is at least
    a week older, scaled to seven days. Advice is unknown if there is no baseline or the data is stale.
    """
    rate = col("incident_rate")
    report_date = col("report_date")
    is_baseline_candidate = datediff("latest_date", report_date) >= WEEK
    rate_change = col("latest_rate") - col("base_rate")
    weekly_incidence = col("weekly_incidence")
    advice = (
        when(
            weekly_incidence.isNull() | (col("latest_date") < as_of - ADVICE_VALID_FOR),
            "unknown",
        )
        .when(weekly_incidence < MASK_INCIDENCE, "go_out")
        .when(weekly_incidence < STAY_HOME_INCIDENCE, "wear_mask")
        .otherwise("stay_home")
    )
    return (
        reports.filter((rate >= 0) & is_finite(rate) & (report_date <= as_of))
        .groupBy(*PLACE_KEY, report_date)
        .agg(F.max(rate).alias("rate"))
        .withColumn(
            "latest_date", F.max(report_date).over(Window.partitionBy(*PLACE_KEY))
        )
        .groupBy(*PLACE_KEY, "latest_date")
        .agg(
            F.max(when(is_baseline_candidate, report_date)).alias("base_date"),
            max_by("rate", report_date).alias("latest_rate"),
            max_by("rate", when(is_baseline_candidate, report_date)).alias("base_rate"),
        )
        .withColumn(
            "weekly_incidence",
            WEEK * rate_change / datediff("latest_date", "base_date"),
        )
        .select(
            *PLACE_KEY,
            "latest_date",
            "base_date",
            weekly_incidence,
            advice.alias("advice"),
        )
    )


def lookup_incidence_as_of(lookups: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the latest rate available in the lake at the time of each place name lookup.

    Among rows with the latest report date, the highest rate is used. This as-of join is implemented
    as a union of loads and lookups with a running minimum per name in time order, so lookups of a
    hot key are never paired with all of its reports.
    """
    sort_key = struct(
        (-unix_date("report_date")).alias("negated_date"),
        (-col("incident_rate")).alias("negated_rate"),
        "country_region",
    )
    load_events = (
        reports.withColumn("name", normalize_name(location_label()))
        .filter(isnotnull("name") & is_finite("incident_rate"))
        .groupBy("name", col("loaded_at").alias("time"))
        .agg(F.min(sort_key).alias("offer"))
    )
    lookup_events = lookups.select(
        normalize_name(col("place_name")).alias("name"),
        col("asked_at").alias("time"),
        "lookup_id",
    )
    # Loads have a null lookup_id, so they sort before lookups with the same timestamp.
    events = materialize(load_events).unionByName(
        lookup_events, allowMissingColumns=True
    )
    events_with_rates = with_window_measures(
        events, ["name"], ["time", "lookup_id"], answer=RunningMin(col("offer"))
    )
    return events_with_rates.filter(isnotnull("lookup_id")).select(
        "lookup_id",
        "answer.country_region",
        date_from_unix_date(-col("answer.negated_date")).alias("report_date"),
        (-col("answer.negated_rate")).alias("incident_rate"),
    )
