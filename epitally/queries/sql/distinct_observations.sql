-- Every timed observation once.
SELECT DISTINCT country_region, province_state, lat, long_, last_update, confirmed, deaths
FROM lake_reports
WHERE last_update IS NOT NULL
