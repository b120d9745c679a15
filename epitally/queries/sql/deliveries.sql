-- Every delivered file with its report date, header names and the names its layout asks for.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(file_name, '\d\d-\d\d-\d{4}\.csv(\.gz)?')
                 AND try_strptime(file_name[:10], '%m-%d-%Y') >= DATE '2020-01-22'
                THEN try_strptime(file_name[:10], '%m-%d-%Y')::DATE END AS report_date,
           regexp_replace(header_line, '^\x{FEFF}', '') AS header_text
    FROM report_files
), named AS (
    SELECT *,
           coalesce([CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                     FOR f IN regexp_extract_all(header_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)],
                    []) AS header,
           CASE WHEN report_date < DATE '2020-03-01'
                THEN ['Province/State', 'Country/Region', 'Last Update', 'Confirmed', 'Deaths']
                WHEN report_date < DATE '2020-03-22'
                THEN ['Province/State', 'Country/Region', 'Last Update', 'Confirmed', 'Deaths',
                      'Latitude', 'Longitude']
                WHEN report_date < DATE '2020-05-29'
                THEN ['Province_State', 'Country_Region', 'Last_Update', 'Confirmed', 'Deaths',
                      'Lat', 'Long_']
                WHEN report_date < DATE '2020-11-09'
                THEN ['Province_State', 'Country_Region', 'Last_Update', 'Confirmed', 'Deaths',
                      'Lat', 'Long_', 'Incidence_Rate', 'Case-Fatality_Ratio']
                WHEN report_date IS NOT NULL
                THEN ['Province_State', 'Country_Region', 'Last_Update', 'Confirmed', 'Deaths',
                      'Lat', 'Long_', 'Incident_Rate', 'Case_Fatality_Ratio']
           END AS layout
    FROM dated
)
SELECT *,
       len([name FOR name IN layout IF NOT list_contains(header, name)])::INT AS n_missing_columns,
       row_number() OVER (PARTITION BY report_date ORDER BY landed_at DESC, file_id DESC) = 1
           AS is_current
FROM named
