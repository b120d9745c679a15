-- Every header name of all delivered reports: when it was used, how full it is, where it goes.
-- uses: trimmed_lines
WITH cells AS (
    SELECT report_date, unnest(header) AS header_name,
           unnest([texts[n] FOR n IN range(1, len(header) + 1)]) AS text, 1 AS field
    FROM trimmed_lines
    UNION ALL
    SELECT report_date, unnest(header), NULL, NULL FROM deliveries
)
SELECT header_name,
       CASE WHEN header_name IN ('Province/State', 'Province_State') THEN 'province_state'
            WHEN header_name IN ('Country/Region', 'Country_Region') THEN 'country_region'
            WHEN header_name IN ('Last Update', 'Last_Update') THEN 'last_update'
            WHEN header_name IN ('Confirmed', 'Deaths') THEN lower(header_name)
            WHEN header_name IN ('Latitude', 'Lat') THEN 'lat'
            WHEN header_name IN ('Longitude', 'Long_') THEN 'long_'
            WHEN header_name IN ('Incidence_Rate', 'Incident_Rate') THEN 'incident_rate'
            WHEN header_name IN ('Case-Fatality_Ratio', 'Case_Fatality_Ratio')
            THEN 'case_fatality_ratio' END AS uniform_column,
       min(report_date) AS first_date, max(report_date) AS last_date,
       count(DISTINCT report_date) AS n_dates, count(field) AS n_fields, count(text) AS n_filled
FROM cells
WHERE report_date IS NOT NULL
GROUP BY header_name
