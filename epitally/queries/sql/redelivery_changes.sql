-- The places that differ between consecutive accepted deliveries of a report.
-- uses: deliveries, typed_lines
WITH pairs AS (
    SELECT file_id, report_date,
           lag(file_id) OVER (PARTITION BY report_date ORDER BY landed_at, file_id) AS earlier_id
    FROM deliveries
    WHERE n_missing_columns = 0
    QUALIFY earlier_id IS NOT NULL
), places AS (
    SELECT file_id, country_region, province_state, lat, long_,
           max(confirmed) AS confirmed, max(deaths) AS deaths
    FROM typed_lines GROUP BY ALL
), earlier AS (
    SELECT pairs.file_id, report_date, places.* EXCLUDE file_id
    FROM pairs JOIN places ON places.file_id = earlier_id
), later AS (
    SELECT report_date, places.* FROM pairs JOIN places USING (file_id)
)
SELECT coalesce(a.file_id, b.file_id) AS file_id,
       coalesce(a.report_date, b.report_date) AS report_date,
       coalesce(a.country_region, b.country_region) AS country_region,
       coalesce(a.province_state, b.province_state) AS province_state,
       coalesce(a.lat, b.lat) AS lat, coalesce(a.long_, b.long_) AS long_,
       CASE WHEN a.file_id IS NULL THEN 'added'
            WHEN b.file_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.confirmed AS old_confirmed, b.confirmed AS new_confirmed,
       a.deaths AS old_deaths, b.deaths AS new_deaths
FROM earlier a FULL JOIN later b ON a.file_id = b.file_id
 AND a.country_region IS NOT DISTINCT FROM b.country_region
 AND a.province_state IS NOT DISTINCT FROM b.province_state
 AND a.lat IS NOT DISTINCT FROM b.lat AND a.long_ IS NOT DISTINCT FROM b.long_
WHERE a.file_id IS NULL OR b.file_id IS NULL
   OR a.confirmed IS DISTINCT FROM b.confirmed OR a.deaths IS DISTINCT FROM b.deaths
