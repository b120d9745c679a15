-- The places and Sundays that get a forecast, with the cases of that week and of the next.
-- uses: weekly_place_series
SELECT country_region, province_state, lat, long_, date AS week_end, greatest(cases_7d, 0) AS cases,
       lead(greatest(cases_7d, 0), 7) OVER place AS actual
FROM weekly_place_series
WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
QUALIFY lag(cases_7d, 14) OVER place IS NOT NULL AND isodow(date) = 7 AND date >= DATE '2021-02-28'
