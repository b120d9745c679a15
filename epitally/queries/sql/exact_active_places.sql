-- The exact numbers that the place sketches estimate.
WITH presence AS (
    SELECT DISTINCT country_region, report_date, (province_state, lat, long_) AS place
    FROM lake_reports
)
SELECT a.country_region, a.report_date,
       count(*) FILTER (b.report_date = a.report_date) AS places_day,
       count(DISTINCT place) AS places_28d
FROM (SELECT DISTINCT country_region, report_date FROM presence) a JOIN presence b
  ON a.country_region IS NOT DISTINCT FROM b.country_region
 AND b.report_date BETWEEN a.report_date - 27 AND a.report_date
GROUP BY ALL
