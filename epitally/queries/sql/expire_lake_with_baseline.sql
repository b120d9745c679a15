-- The last 30 days of the lake, and the last older row of every series.
-- uses: observations
SELECT * EXCLUDE loaded_at, false AS is_baseline
FROM lake_reports
WHERE coalesce(last_update, report_date) >= DATE '2021-06-01'
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at, own_province, coordinates, seq)
         REPLACE (own_province AS province_state),
       true AS is_baseline
FROM observations
WHERE last_update < DATE '2021-06-01'
QUALIFY seq = max(seq) OVER (PARTITION BY coordinates)
