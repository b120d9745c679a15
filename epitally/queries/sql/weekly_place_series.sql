-- The daily series with the cases of the last seven days, and those of the seven before.
-- uses: daily_place_series
WITH summed AS (
    SELECT *, CASE WHEN row_number() OVER place > 7
                   THEN sum(new_cases) OVER (place ROWS 6 PRECEDING) END::BIGINT AS cases_7d
    FROM daily_place_series
    WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
)
SELECT *, lag(cases_7d, 7) OVER place AS previous_cases
FROM summed
WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
