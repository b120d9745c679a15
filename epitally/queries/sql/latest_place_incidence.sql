-- Each place's greatest timed row with a finite rate.
SELECT country_region, province_state, lat, long_, last_update, report_date, confirmed,
       incident_rate, count(*) OVER place AS n_reports
FROM lake_reports
WHERE last_update IS NOT NULL AND isfinite(incident_rate)
WINDOW place AS (PARTITION BY country_region, province_state, lat, long_)
QUALIFY row_number() OVER (place ORDER BY last_update DESC, report_date DESC,
                                          confirmed DESC NULLS LAST, incident_rate DESC) = 1
