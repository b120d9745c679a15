-- Recent weekly cases per country.
-- uses: full_history
SELECT country_region, date_trunc('week', last_update)::DATE AS week_start, count(*) AS n_reports,
       count(DISTINCT coordinates) AS n_series,
       coalesce(sum(diff) FILTER (diff > 0), 0)::BIGINT AS cases
FROM full_history
WHERE last_update >= DATE '2021-07-01' - 180
GROUP BY ALL
