"""Country-level aggregates, rankings and correlations of the daily place series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    datediff,
    desc,
    element_at,
    explode,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    rank,
    row_number,
    sequence,
    sign,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from epitally.analytics.daily import WEEK, days_before, with_weekly_cases
from epitally.functions.dates import is_sunday, month_start
from epitally.schema import LABEL_COLUMNS, PLACE_KEY, POINT_COLUMNS

OUTBREAK_CASES = 100
MAX_DELAY_DAYS = 28
MIN_PAIRS = 30
TOP_PLACES = 5


def monthly_case_rollup(series: DataFrame) -> DataFrame:
    """Roll up monthly cases, deaths and reporting places to province, country and world level.

    ``level`` distinguishes subtotal rows from groups whose label is null.
    """
    level = element_at(
        lit(["province", "country", "world"]), bit_count(grouping_id()) + 1
    )
    month, country, province = "month_start", *LABEL_COLUMNS
    return (
        series.groupBy(*PLACE_KEY, month_start("date").alias(month))
        .agg(
            F.sum("new_cases").alias("cases"),
            F.sum("new_deaths").alias("deaths"),
            bool_or("reported").alias("reported"),
        )
        .groupingSets(
            [[month, country, province], [month, country], [month]],
            month,
            *LABEL_COLUMNS,
        )
        .agg(
            level.alias("level"),
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
            count_if("reported").alias("n_places"),
        )
        .select("level", month, *LABEL_COLUMNS, "cases", "deaths", "n_places")
    )


def country_daily_totals(series: DataFrame) -> DataFrame:
    """Compute daily country totals, with a daily rank by new cases and days since the 100th case.

    The input series is forward-filled, so totals do not dip when a place misses a report.
    """
    outbreak_start = F.min(when(col("confirmed") >= OUTBREAK_CASES, col("date"))).over(
        Window.partitionBy("country_region").orderBy("date")
    )
    rank_window = Window.partitionBy("date").orderBy(desc("new_cases"))
    return (
        series.groupBy("country_region", "date")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.sum("new_cases").alias("new_cases"),
            count("*").alias("n_places"),
            count_if("reported").alias("n_reported"),
        )
        .withColumn("day_rank", rank().over(rank_window))
        .withColumn("outbreak_day", datediff("date", outbreak_start))
    )


def case_death_delay(series: DataFrame, max_delay: int = MAX_DELAY_DAYS) -> DataFrame:
    """Compute the Spearman correlation between daily cases and deaths per country and lag.

    Rank correlation prevents a single backlog of late reports from dominating the result.
    """
    lookahead_window = (
        Window.partitionBy("country_region")
        .orderBy(unix_date("date"))
        .rangeBetween(0, max_delay)
    )
    later_deaths = collect_list(struct(col("date").alias("later"), "deaths")).over(
        lookahead_window
    )
    pairs = (
        series.groupBy("country_region", "date")
        .agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
        .withColumn("ahead", later_deaths)
        .select("country_region", "date", "cases", inline("ahead"))
        .withColumn("delay_days", datediff("later", "date"))
    )
    group_keys = ("country_region", "delay_days")

    def average_rank(column: str) -> Column:
        rank_window = Window.partitionBy(*group_keys).orderBy(column)
        return ((rank().over(rank_window) + count("*").over(rank_window)) / 2).alias(
            column
        )

    pearson = try_divide(
        covar_pop("cases", "deaths"), sqrt(var_pop("cases") * var_pop("deaths"))
    )
    clamped_correlation = when(F.abs(pearson) > 1, sign(pearson)).otherwise(pearson)
    stats = struct(
        count("*").alias("n_pairs"),
        when(count("*") >= MIN_PAIRS, clamped_correlation).alias("correlation"),
    )
    stats_at_delay = col("by_delay")[col("delay_days")]
    return (
        pairs.select(*group_keys, average_rank("cases"), average_rank("deaths"))
        .groupBy(*group_keys)
        .agg(stats.alias("result"))
        .groupBy("country_region")
        .agg(
            map_from_entries(collect_list(struct("delay_days", "result"))).alias(
                "by_delay"
            )
        )
        .withColumn("delay_days", explode(sequence(lit(0), lit(max_delay))))
        .select(
            *group_keys,
            zeroifnull(stats_at_delay["n_pairs"]).alias("n_pairs"),
            stats_at_delay["correlation"].alias("correlation"),
        )
    )


def top_rising_places(series: DataFrame, top_n: int = TOP_PLACES) -> DataFrame:
    """Return the places with the largest week-over-week case increase per country and week.

    Spark keeps only the top rows of each group before the shuffle, so a large country costs no more
    than a small one.
    """
    rank_window = Window.partitionBy("country_region", "week_end").orderBy(
        desc("rise"), "province_state", *POINT_COLUMNS
    )
    return (
        with_weekly_cases(series)
        .withColumn("previous_cases", days_before("cases_7d", WEEK))
        .withColumnsRenamed({"date": "week_end", "cases_7d": "cases"})
        .withColumn("rise", col("cases") - col("previous_cases"))
        .filter(
            is_sunday("week_end") & (col("previous_cases") >= 0) & (col("rise") > 0)
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "country_region",
            "week_end",
            "position",
            "province_state",
            *POINT_COLUMNS,
            "cases",
            "previous_cases",
            "rise",
        )
    )
