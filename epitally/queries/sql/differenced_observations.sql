-- Observations with their increase over the previous row of their series.
-- uses: observations
SELECT *, try_cast(confirmed::BIGINT - lag(confirmed, 1, 0) OVER series AS INT) AS diff
FROM observations
WINDOW series AS (PARTITION BY coordinates ORDER BY seq)
