-- The places and dates with a row far above one of the day before.
WITH counted AS (
    SELECT * REPLACE (confirmed::BIGINT AS confirmed)
    FROM lake_reports
    WHERE abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0) AND confirmed > 0
)
SELECT DISTINCT a.country_region, a.province_state, a.lat, a.long_, a.report_date
FROM counted a JOIN counted b ON b.report_date = a.report_date - 1
 AND a.country_region IS NOT DISTINCT FROM b.country_region
 AND a.province_state IS NOT DISTINCT FROM b.province_state
 AND a.lat IS NOT DISTINCT FROM b.lat AND a.long_ IS NOT DISTINCT FROM b.long_
WHERE a.confirmed - b.confirmed >= 50 AND 20 * (a.confirmed - b.confirmed) >= b.confirmed
