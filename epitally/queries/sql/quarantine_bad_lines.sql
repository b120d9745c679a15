-- The faults that lenient typing would hide.
-- uses: typed_lines
WITH checks AS (
    SELECT line_id, report_date, text.line_text, text.is_misshapen,
           unnest(['field_count', 'last_update', 'confirmed', 'deaths', 'lat', 'long_',
                   'incident_rate', 'case_fatality_ratio']) AS fault,
           unnest([NULL, text.last_update, text.confirmed, text.deaths, text.lat, text.long_,
                   text.incident_rate, text.case_fatality_ratio]) AS bad_text,
           unnest([true, last_update IS NULL, confirmed IS NULL, deaths IS NULL, lat IS NULL,
                   long_ IS NULL, incident_rate IS NULL, case_fatality_ratio IS NULL]) AS is_lost
    FROM typed_lines
    WHERE is_current
)
SELECT line_id, fault, report_date, bad_text, line_text
FROM checks
WHERE (fault = 'field_count' AND is_misshapen) OR (bad_text IS NOT NULL AND is_lost)
