-- Cumulative counts that never fall.
-- uses: daily_place_series
WITH steadied AS (
    SELECT country_region, province_state, lat, long_, date, confirmed,
           if(count(*) OVER around = 3, quantile_disc(confirmed, 0.5) OVER around, confirmed)
               AS steady
    FROM daily_place_series
    WHERE reported
    WINDOW around AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date
                      ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
), capped AS (
    SELECT * EXCLUDE steady,
           min(steady) OVER (place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS repaired
    FROM steadied
    WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
)
SELECT *, coalesce(repaired - lag(repaired) OVER place, 0) AS repaired_new
FROM capped
WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
