-- The locations whose recent total includes the whole count with which their series began.
-- uses: differenced_observations
WITH marked AS (
    SELECT *, seq = min(seq) OVER (PARTITION BY coordinates) AS is_first
    FROM differenced_observations
)
SELECT coordinates, province_state, min(last_update) FILTER (is_first) AS opened_at,
       sum(diff) FILTER (is_first)::BIGINT AS opening_cases, sum(diff)::BIGINT AS published_cases
FROM marked
WHERE diff > 0 AND last_update >= DATE '2021-07-01' - 180
GROUP BY ALL
HAVING bool_or(is_first)
