-- The recent totals after each of three daily runs on a corrected lake.
-- uses: merge_revisions, deliveries, typed_lines
WITH runs AS (
    SELECT DATE '2021-06-29' + n::INT AS run_date FROM range(3) days(n)
), punctual AS (
    SELECT file_id FROM deliveries
    WHERE report_date > DATE '2021-06-27' AND landed_at::DATE <= report_date + 1
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY landed_at DESC, file_id DESC) = 1
), lake AS (
    SELECT * FROM merge_revisions WHERE report_date <= DATE '2021-06-27'
    UNION ALL BY NAME
    SELECT * EXCLUDE text FROM typed_lines SEMI JOIN punctual USING (file_id)
), keyed AS (
    SELECT * REPLACE (coalesce(province_state, country_region) AS province_state),
           array_to_string(
               [CASE WHEN isnan(x) THEN 'NaN'
                     WHEN isinf(x) THEN replace(x::VARCHAR, 'inf', 'Infinity')
                     WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
                     ELSE regexp_replace(printf('%.14E', x), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END
                FOR x IN [lat, long_] IF x IS NOT NULL], ',') AS coordinates
    FROM lake
    WHERE last_update IS NOT NULL
), differenced AS (
    SELECT *, try_cast(confirmed::BIGINT - lag(confirmed, 1, 0) OVER series AS INT) AS diff
    FROM keyed JOIN runs ON report_date < run_date
    WINDOW series AS (PARTITION BY run_date, coordinates
                      ORDER BY last_update, report_date, province_state NULLS FIRST,
                               country_region NULLS FIRST, confirmed NULLS FIRST)
)
SELECT run_date, coordinates, province_state, sum(diff)::BIGINT AS monthly_cases
FROM differenced
WHERE diff > 0 AND last_update >= run_date - 180
GROUP BY ALL
