-- The versions of every valid point's label.
WITH labelled AS (
    SELECT lat, long_, report_date, country_region, province_state
    FROM lake_reports
    WHERE abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0)
      AND country_region IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, long_, report_date
                               ORDER BY country_region, province_state NULLS FIRST) = 1
), changes AS (
    SELECT *, country_region IS DISTINCT FROM lag(country_region) OVER point
              OR province_state IS DISTINCT FROM lag(province_state) OVER point AS is_change
    FROM labelled
    WINDOW point AS (PARTITION BY lat, long_ ORDER BY report_date)
), versions AS (
    SELECT lat, long_, version, country_region, province_state, min(report_date) AS valid_from,
           count(*) AS n_dates
    FROM (SELECT *, sum(is_change::INT) OVER (PARTITION BY lat, long_ ORDER BY report_date)::INT
                        AS version
          FROM changes)
    GROUP BY ALL
)
SELECT * EXCLUDE n_dates,
       lead(valid_from) OVER (PARTITION BY lat, long_ ORDER BY version) AS valid_to, n_dates
FROM versions
