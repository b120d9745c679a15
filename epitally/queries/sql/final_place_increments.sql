-- Every snapshot in load order, with its status and, if accepted, its increment.
WITH snapshots AS (
    SELECT country_region, province_state, lat, long_, loaded_at, last_update,
           max(confirmed) AS confirmed
    FROM lake_reports
    WHERE confirmed IS NOT NULL AND last_update <= loaded_at
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN last_update < max(last_update) OVER earlier THEN 'late'
                   WHEN last_update = max(last_update) OVER earlier THEN 'repeat'
                   ELSE 'accepted' END AS status
    FROM snapshots
    WINDOW earlier AS (PARTITION BY country_region, province_state, lat, long_
                       ORDER BY loaded_at, last_update
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, if(status = 'accepted', confirmed::BIGINT - lag(confirmed) OVER alike, NULL) AS new_cases
FROM judged
WINDOW alike AS (PARTITION BY country_region, province_state, lat, long_, status
                 ORDER BY loaded_at, last_update)
