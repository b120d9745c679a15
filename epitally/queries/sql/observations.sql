-- The timed lake rows with their series key, filled label and place in the series order.
SELECT *,
       row_number() OVER (ORDER BY last_update, report_date, province_state NULLS FIRST,
                                   country_region NULLS FIRST, confirmed NULLS FIRST,
                                   deaths NULLS FIRST, incident_rate NULLS FIRST,
                                   case_fatality_ratio NULLS FIRST) AS seq
FROM (
    SELECT * REPLACE (coalesce(province_state, country_region) AS province_state),
           lake_reports.province_state AS own_province,
           array_to_string(
               [CASE WHEN isnan(x) THEN 'NaN'
                     WHEN isinf(x) THEN replace(x::VARCHAR, 'inf', 'Infinity')
                     WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
                     ELSE regexp_replace(printf('%.14E', x), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END
                FOR x IN [lat, long_] IF x IS NOT NULL], ',') AS coordinates
    FROM lake_reports
    WHERE last_update IS NOT NULL
)
