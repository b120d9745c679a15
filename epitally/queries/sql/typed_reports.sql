-- The typed rows of every current, accepted delivery.
-- uses: typed_lines
SELECT report_date, province_state, country_region, last_update, confirmed, deaths, lat, long_,
       incident_rate, case_fatality_ratio
FROM typed_lines
WHERE is_current
