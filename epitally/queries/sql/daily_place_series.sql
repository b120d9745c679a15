-- One row per place and calendar day, with carried totals and daily changes.
WITH snapshots AS (
    SELECT country_region, province_state, lat, long_, report_date,
           max(confirmed)::BIGINT AS confirmed, max(deaths) FILTER (deaths >= 0)::BIGINT AS deaths
    FROM lake_reports
    WHERE confirmed >= 0
    GROUP BY ALL
), calendar AS (
    SELECT country_region, province_state, lat, long_,
           unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS date
    FROM snapshots
    GROUP BY country_region, province_state, lat, long_
), joined AS (
    SELECT a.*, b.confirmed, b.deaths
    FROM calendar a LEFT JOIN snapshots b ON date = report_date
     AND a.country_region IS NOT DISTINCT FROM b.country_region
     AND a.province_state IS NOT DISTINCT FROM b.province_state
     AND a.lat IS NOT DISTINCT FROM b.lat AND a.long_ IS NOT DISTINCT FROM b.long_
), carried AS (
    SELECT country_region, province_state, lat, long_, date,
           joined.confirmed IS NOT NULL AS reported,
           last_value(confirmed IGNORE NULLS) OVER place AS confirmed,
           last_value(deaths IGNORE NULLS) OVER place AS deaths
    FROM joined
    WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
)
SELECT *, coalesce(confirmed - lag(confirmed) OVER place, 0) AS new_cases,
       coalesce(deaths - lag(deaths) OVER place, 0) AS new_deaths
FROM carried
WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
