-- Runs of at least 14 days with weekly cases above the place's mean.
-- uses: weekly_place_series
WITH marked AS (
    SELECT *, cases_7d > 0
              AND cases_7d > avg(cases_7d)
                  OVER (PARTITION BY country_region, province_state, lat, long_) AS is_high
    FROM weekly_place_series
    WHERE cases_7d IS NOT NULL
), waves AS (
    SELECT country_region, province_state, lat, long_,
           min(date) AS start_date, max(date) AS end_date,
           first(date ORDER BY cases_7d DESC, date) AS peak_date, max(cases_7d) AS peak_cases_7d,
           sum(new_cases)::BIGINT AS cases
    FROM (SELECT *, count(*) FILTER (NOT is_high) OVER place AS lows_before FROM marked
          WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date))
    WHERE is_high
    GROUP BY country_region, province_state, lat, long_, lows_before
    HAVING count(*) >= 14
)
SELECT country_region, province_state, lat, long_,
       row_number() OVER (PARTITION BY country_region, province_state, lat, long_
                          ORDER BY start_date)::INT AS wave_no,
       start_date, end_date, peak_date, peak_cases_7d, cases
FROM waves
