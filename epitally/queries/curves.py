"""Daily time series and rates for districts, places and countries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import countries, daily, districts, rates, signals
from epitally.operators.conform import conform_current
from epitally.queries.inputs import (
    RUN_DATE,
    load_deliveries,
    lake_reports,
    load_lake_series,
)
from epitally.sources.tables import read_table


def daily_place_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative and new cases and deaths, with one row per place and calendar day."""
    return load_lake_series(spark, data_dir)


def seven_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's rolling seven-day cases and their week-over-week ratio."""
    return daily.seven_day_average(load_lake_series(spark, data_dir))


def spread_gap_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the cases from weekly or delayed reports across the days they cover."""
    return daily.spread_gap_cases(lake_reports(spark, data_dir))


def repair_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each place's cumulative count to be monotonically non-decreasing."""
    return daily.repair_cumulative_counts(lake_reports(spark, data_dir))


def district_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases per city or county from the raw reports."""
    return districts.district_daily_cases(
        conform_current(*load_deliveries(spark, data_dir))
    )


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case doubling time, in days, for each place and date."""
    return signals.doubling_time(load_lake_series(spark, data_dir))


def case_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose case increase is an outlier relative to the place's recent baseline."""
    return signals.case_spikes(lake_reports(spark, data_dir))


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each place's outbreak waves, with their start, end, peak and size."""
    return signals.outbreak_waves(load_lake_series(spark, data_dir))


def monthly_case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cases and deaths by calendar month at province, country and global level."""
    return countries.monthly_case_rollup(load_lake_series(spark, data_dir))


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily country totals, ranked per day and aligned on the 100th case."""
    return countries.country_daily_totals(load_lake_series(spark, data_dir))


def case_death_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each country's cases and deaths at each lag."""
    return countries.case_death_delay(load_lake_series(spark, data_dir))


def top_rising_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five places by case increase for each country and week."""
    return countries.top_rising_places(load_lake_series(spark, data_dir))


def fill_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null rates and ratios in the lake rows from each place's other reports."""
    return rates.fill_missing_rates(lake_reports(spark, data_dir))


def country_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's population-weighted daily incidence rate."""
    return rates.country_incidence(lake_reports(spark, data_dir))


def place_risk_levels(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Assign each place an advisory risk level based on its latest weekly incidence."""
    return rates.place_risk_levels(lake_reports(spark, data_dir), as_of)


def lookup_incidence_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's incidence rate for each user's place as of the time of their lookup."""
    lookups = read_table(spark, data_dir, "dashboard_lookups")
    return rates.lookup_incidence_as_of(lookups, lake_reports(spark, data_dir))
