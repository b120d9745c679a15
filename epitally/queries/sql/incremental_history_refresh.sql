-- The history rows that the loads from 2021-06-24 on add and take back.
-- uses: observations, full_history
WITH old_history AS (
    SELECT province_state, country_region, last_update, confirmed, deaths, coordinates,
           incident_rate, case_fatality_ratio,
           try_cast(confirmed::BIGINT - lag(confirmed, 1, 0) OVER series AS INT) AS diff
    FROM observations
    WHERE loaded_at < TIMESTAMP '2021-06-24'
    WINDOW series AS (PARTITION BY coordinates ORDER BY seq)
)
SELECT * EXCLUDE sign, sum(sign)::BIGINT AS copies_change
FROM (SELECT *, 1 AS sign FROM full_history UNION ALL SELECT *, -1 FROM old_history)
GROUP BY ALL
HAVING sum(sign) <> 0
