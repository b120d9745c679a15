-- National daily curves, ranked per day and aligned on the hundredth case.
-- uses: daily_place_series
WITH totals AS (
    SELECT country_region, date, sum(confirmed)::BIGINT AS confirmed,
           sum(new_cases)::BIGINT AS new_cases, count(*) AS n_places,
           count(*) FILTER (reported) AS n_reported
    FROM daily_place_series GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY date ORDER BY new_cases DESC)::INT AS day_rank,
       (date - min(date) FILTER (confirmed >= 100)
                   OVER (PARTITION BY country_region ORDER BY date))::INT AS outbreak_day
FROM totals
