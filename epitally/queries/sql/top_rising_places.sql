-- The five steepest rises of every country and week.
-- uses: weekly_place_series
SELECT country_region, date AS week_end,
       row_number() OVER (PARTITION BY country_region, date
                          ORDER BY cases_7d - previous_cases DESC, province_state NULLS FIRST,
                                   lat NULLS FIRST, long_ NULLS FIRST)::INT AS position,
       province_state, lat, long_, cases_7d AS cases, previous_cases,
       cases_7d - previous_cases AS rise
FROM weekly_place_series
WHERE isodow(date) = 7 AND previous_cases >= 0 AND cases_7d > previous_cases
QUALIFY position <= 5
