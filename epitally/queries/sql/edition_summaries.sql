-- What readers get from the four tables during a failed refresh, after it, and after the retry.
-- uses: observations
WITH stages(stage, as_of) AS (
    VALUES ('during', DATE '2021-06-30'), ('failed', DATE '2021-06-30'),
           ('retried', DATE '2021-07-01')
), names AS (
    SELECT stage, unnest(['fulldataset', 'fulldataset_partitioned', 'cases_last_3m',
                          'monthly_cases_grouped']) AS table_name
    FROM stages
), history AS (
    SELECT *, try_cast(confirmed::BIGINT - lag(confirmed, 1, 0) OVER series AS INT) AS diff
    FROM observations JOIN stages ON loaded_at::DATE <= as_of OR stage = 'retried'
    WINDOW series AS (PARTITION BY stage, coordinates ORDER BY seq)
), recent AS (
    SELECT * FROM history WHERE diff > 0 AND last_update >= as_of - 180
), published AS (
    SELECT stage, 'fulldataset' AS table_name, coordinates, diff FROM history
    UNION ALL SELECT stage, 'fulldataset_partitioned', coordinates, diff FROM history
    UNION ALL SELECT stage, 'cases_last_3m', coordinates, diff FROM recent
    UNION ALL SELECT stage, 'monthly_cases_grouped', coordinates, sum(diff) FROM recent
              GROUP BY stage, coordinates, province_state
)
SELECT stage, table_name, count(coordinates) AS n_rows, count(DISTINCT coordinates) AS n_series,
       sum(diff)::BIGINT AS cases
FROM names LEFT JOIN published USING (stage, table_name)
GROUP BY ALL
