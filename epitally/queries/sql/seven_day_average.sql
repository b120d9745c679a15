-- Each place's smoothed cases, against the week before.
-- uses: weekly_place_series
SELECT country_region, province_state, lat, long_, date, cases_7d, cases_7d / 7 AS average_7d,
       CASE WHEN previous_cases > 0 THEN cases_7d / previous_cases END AS week_ratio
FROM weekly_place_series
