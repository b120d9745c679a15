-- Nulls, distinct values and finite range of every report column, by month.
WITH cells AS (
    SELECT date_trunc('month', report_date)::DATE AS month_start,
           unnest(['province_state', 'country_region', 'last_update', 'confirmed', 'deaths', 'lat',
                   'long_', 'incident_rate', 'case_fatality_ratio']) AS column_name,
           unnest([province_state, country_region, last_update::VARCHAR]) AS text,
           unnest([NULL, NULL, NULL, confirmed, deaths, lat, long_, incident_rate,
                   case_fatality_ratio]) AS number
    FROM lake_reports
)
SELECT month_start, column_name, count(*) AS n_rows,
       count(*) - count(text) - count(number) AS n_null,
       count(DISTINCT text) + count(DISTINCT number) AS n_distinct,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
