-- Each report's change spread over the days since the report before.
-- uses: daily_place_series
WITH bracketed AS (
    SELECT *, max(date) FILTER (reported) OVER place AS since,
           min(date) FILTER (reported) OVER onwards AS until,
           arg_min(confirmed, date) FILTER (reported) OVER onwards AS next_confirmed
    FROM daily_place_series
    WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date),
           onwards AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date DESC)
), estimated AS (
    SELECT country_region, province_state, lat, long_, date, reported,
           confirmed + if(reported, 0, floor((next_confirmed - confirmed) * (date - since)
                                             / (until - since)))::BIGINT AS estimate
    FROM bracketed
)
SELECT *, coalesce(estimate - lag(estimate) OVER place, 0) AS spread_cases
FROM estimated
WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
