-- New cases per city or county.
-- uses: typed_lines
SELECT *, confirmed::BIGINT - lag(confirmed) OVER area AS new_cases,
       (report_date - lag(report_date) OVER area)::INT AS gap_days
FROM (SELECT country_region, province_state, district, report_date, max(confirmed) AS confirmed
      FROM typed_lines
      WHERE is_current AND district IS NOT NULL AND confirmed >= 0
      GROUP BY ALL)
WINDOW area AS (PARTITION BY country_region, province_state, district ORDER BY report_date)
