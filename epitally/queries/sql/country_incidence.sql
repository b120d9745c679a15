-- Each country's incidence rate, weighted by implied population.
WITH taken AS (
    SELECT *, 1e5 * confirmed / incident_rate AS people
    FROM lake_reports
    WHERE confirmed > 0 AND incident_rate > 0 AND isfinite(incident_rate)
    QUALIFY row_number() OVER (PARTITION BY country_region, province_state, lat, long_, report_date
                               ORDER BY confirmed DESC, incident_rate DESC) = 1
)
SELECT country_region, report_date, count(*) AS n_places, sum(confirmed)::BIGINT AS confirmed,
       sum(people) AS population, 1e5 * sum(taken.confirmed) / sum(people) AS incident_rate
FROM taken
GROUP BY ALL
