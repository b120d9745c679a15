-- The clean zone: the uniform text columns of every current, accepted delivery.
-- uses: conformed_lines
SELECT report_date, province_state, country_region, last_update, confirmed, deaths, lat, long_,
       incident_rate, case_fatality_ratio
FROM conformed_lines
WHERE is_current
