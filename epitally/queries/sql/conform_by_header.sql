-- Current deliveries conformed by whatever known names their headers have.
-- uses: trimmed_lines
WITH meanings AS (
    SELECT *,
           [CASE lower(trim(name, ' '))
                 WHEN 'province/state' THEN 'province_state'
                 WHEN 'country/region' THEN 'country_region'
                 WHEN 'last update' THEN 'last_update'
                 WHEN 'latitude' THEN 'lat'
                 WHEN 'longitude' THEN 'long_'
                 WHEN 'incidence_rate' THEN 'incident_rate'
                 WHEN 'case-fatality_ratio' THEN 'case_fatality_ratio'
                 ELSE lower(trim(name, ' ')) END FOR name IN header] AS meaning
    FROM trimmed_lines
    WHERE is_current AND report_date IS NOT NULL
)
SELECT line_id, report_date,
       texts[list_position(meaning, 'province_state')] AS province_state,
       texts[list_position(meaning, 'country_region')] AS country_region,
       texts[list_position(meaning, 'last_update')] AS last_update,
       texts[list_position(meaning, 'confirmed')] AS confirmed,
       texts[list_position(meaning, 'deaths')] AS deaths,
       texts[list_position(meaning, 'lat')] AS lat,
       texts[list_position(meaning, 'long_')] AS long_,
       texts[list_position(meaning, 'incident_rate')] AS incident_rate,
       texts[list_position(meaning, 'case_fatality_ratio')] AS case_fatality_ratio
FROM meanings
WHERE list_has_all(meaning, ['country_region', 'last_update', 'confirmed'])
