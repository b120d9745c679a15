-- The recent totals of seven daily runs, each over the rows loaded by then.
-- uses: observations
WITH runs AS (
    SELECT DATE '2021-06-25' + n::INT AS run_date FROM range(7) days(n)
), differenced AS (
    SELECT *, try_cast(confirmed::BIGINT - lag(confirmed, 1, 0) OVER series AS INT) AS diff
    FROM observations JOIN runs ON loaded_at::DATE <= run_date
    WINDOW series AS (PARTITION BY run_date, coordinates ORDER BY seq)
), totals AS (
    SELECT run_date, coordinates, province_state, sum(diff)::BIGINT AS monthly_cases
    FROM differenced
    WHERE diff > 0 AND last_update >= run_date - 180
    GROUP BY ALL
)
SELECT a.*, b.monthly_cases AS previous_cases
FROM totals a LEFT JOIN totals b ON b.run_date = a.run_date - 1 AND a.coordinates = b.coordinates
 AND a.province_state IS NOT DISTINCT FROM b.province_state
