-- The raw zone against the lake on every calendar day.
-- uses: typed_reports
WITH raw_places AS (
    SELECT report_date, country_region, province_state, lat, long_,
           count(*) AS n, max(confirmed) AS confirmed
    FROM typed_reports GROUP BY ALL
), lake_places AS (
    SELECT report_date, country_region, province_state, lat, long_,
           count(*) AS n, max(confirmed) AS confirmed
    FROM lake_reports GROUP BY ALL
), sides AS (
    SELECT coalesce(a.report_date, b.report_date) AS report_date, a.n AS in_raw, b.n AS in_lake,
           a.confirmed IS NOT DISTINCT FROM b.confirmed AS agrees
    FROM raw_places a FULL JOIN lake_places b ON a.report_date = b.report_date
     AND a.country_region IS NOT DISTINCT FROM b.country_region
     AND a.province_state IS NOT DISTINCT FROM b.province_state
     AND a.lat IS NOT DISTINCT FROM b.lat AND a.long_ IS NOT DISTINCT FROM b.long_
), calendar AS (
    SELECT unnest(generate_series(DATE '2020-01-22', DATE '2021-06-30', INTERVAL 1 DAY))::DATE
               AS report_date
)
SELECT report_date,
       coalesce(sum(in_raw), 0)::BIGINT AS raw_rows,
       coalesce(sum(in_lake), 0)::BIGINT AS lake_rows,
       count(*) FILTER (in_raw > 0 AND in_lake IS NULL) AS only_raw,
       count(*) FILTER (in_lake > 0 AND in_raw IS NULL) AS only_lake,
       count(*) FILTER (in_raw > 0 AND in_lake > 0 AND agrees) AS agreeing,
       count(*) FILTER (in_raw > 0 AND in_lake > 0 AND NOT agrees) AS differing
FROM calendar LEFT JOIN sides USING (report_date)
GROUP BY ALL
