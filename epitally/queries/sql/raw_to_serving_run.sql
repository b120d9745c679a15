-- The recent totals over a lake that was loaded from the deliveries.
-- uses: typed_reports
WITH keyed AS (
    SELECT * REPLACE (coalesce(province_state, country_region) AS province_state),
           array_to_string(
               [CASE WHEN isnan(x) THEN 'NaN'
                     WHEN isinf(x) THEN replace(x::VARCHAR, 'inf', 'Infinity')
                     WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
                     ELSE regexp_replace(printf('%.14E', x), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END
                FOR x IN [lat, long_] IF x IS NOT NULL], ',') AS coordinates
    FROM typed_reports
    WHERE report_date <= DATE '2021-06-30' AND last_update IS NOT NULL
), differenced AS (
    SELECT *, try_cast(confirmed::BIGINT - lag(confirmed, 1, 0) OVER series AS INT) AS diff
    FROM keyed
    WINDOW series AS (PARTITION BY coordinates
                      ORDER BY last_update, report_date, province_state NULLS FIRST,
                               country_region NULLS FIRST, confirmed NULLS FIRST)
)
SELECT coordinates, province_state, sum(diff)::BIGINT AS monthly_cases
FROM differenced
WHERE diff > 0 AND last_update >= DATE '2021-01-02'
GROUP BY ALL
