-- The latest rate that the lake held for each viewer's place when they asked.
SELECT lookup_id, country_region, report_date, incident_rate
FROM dashboard_lookups LEFT JOIN lake_reports
  ON nullif(lower(trim(place_name, ' ')), '')
     = lower(trim(coalesce(province_state, country_region), ' '))
 AND loaded_at <= asked_at AND isfinite(incident_rate)
QUALIFY row_number() OVER (PARTITION BY lookup_id
                           ORDER BY report_date DESC, incident_rate DESC,
                                    country_region NULLS FIRST) = 1
