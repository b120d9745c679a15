-- The recent totals on each month's last day with loads, over the rows loaded by then.
-- uses: observations
WITH month_ends AS (
    SELECT max(loaded_at::DATE) AS as_of FROM lake_reports GROUP BY date_trunc('month', loaded_at)
), differenced AS (
    SELECT *, try_cast(confirmed::BIGINT - lag(confirmed, 1, 0) OVER series AS INT) AS diff
    FROM observations JOIN month_ends ON loaded_at::DATE <= as_of
    WINDOW series AS (PARTITION BY as_of, coordinates ORDER BY seq)
)
SELECT as_of, coordinates, province_state, sum(diff)::BIGINT AS monthly_cases
FROM differenced
WHERE diff > 0 AND last_update >= as_of - 180
GROUP BY ALL
