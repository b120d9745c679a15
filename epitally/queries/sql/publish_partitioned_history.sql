-- What each day's partition of the history holds.
-- uses: full_history
SELECT last_update::DATE AS update_date, count(*) AS n_rows,
       count(DISTINCT coordinates) AS n_series, sum(diff)::BIGINT AS net_cases,
       min(last_update) AS first_update, max(last_update) AS latest_update
FROM full_history
GROUP BY ALL
