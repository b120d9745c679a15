-- The places and Sundays that get a surge warning, with the outcome where it is known.
-- uses: daily_place_series
WITH summed AS (
    SELECT *, row_number() OVER place AS n_days, lead(date, 14) OVER place AS outcome_date,
           sum(new_cases) OVER (place ROWS 13 PRECEDING)::BIGINT AS past_cases,
           sum(new_cases) OVER (place ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS next_cases
    FROM daily_place_series
    WINDOW place AS (PARTITION BY country_region, province_state, lat, long_ ORDER BY date)
)
SELECT country_region, province_state, lat, long_, date AS week_end, past_cases,
       if(outcome_date IS NULL, NULL, next_cases >= 20 AND 2 * next_cases >= 3 * past_cases)
           AS surged
FROM summed
WHERE n_days > 21 AND isodow(date) = 7 AND date >= DATE '2021-02-28'
