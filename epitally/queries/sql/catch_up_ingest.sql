-- The latest accepted delivery of every report in the latest layout.
-- uses: deliveries, typed_lines
SELECT report_date, province_state, country_region, last_update, confirmed, deaths, lat, long_,
       incident_rate, case_fatality_ratio
FROM typed_lines
WHERE file_id IN (
    SELECT file_id FROM deliveries
    WHERE n_missing_columns = 0 AND report_date >= DATE '2020-11-09'
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY landed_at DESC, file_id DESC) = 1
)
