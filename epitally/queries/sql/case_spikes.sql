-- Days far from the median of a place's last 21 one-day changes.
-- uses: daily_place_series
WITH usable AS (
    SELECT * FROM daily_place_series
    WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
    QUALIFY reported AND lag(reported) OVER place
), baselines AS (
    SELECT *, list_sort(list(new_cases) OVER (place ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING))
                  AS baseline
    FROM usable
    WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
), judged AS (
    SELECT country_region, province_state, lat, long_, date, new_cases, baseline[11] AS typical,
           list_sort([abs(cases - baseline[11]) FOR cases IN baseline])[11] AS spread
    FROM baselines
    WHERE len(baseline) = 21
)
SELECT *, if(new_cases > typical, 'up', 'down') AS direction
FROM judged
WHERE abs(new_cases - typical) > 10 * greatest(spread, 5)
