-- The locations whose recent totals leave out downward corrections.
-- uses: full_history
SELECT coordinates, province_state,
       coalesce(sum(diff) FILTER (diff > 0), 0)::BIGINT AS published_cases,
       count(*) FILTER (diff < 0) AS n_corrections,
       (-sum(diff) FILTER (diff < 0))::BIGINT AS corrected_cases,
       sum(diff)::BIGINT AS net_cases,
       -min(diff::BIGINT) AS largest_correction,
       first(last_update ORDER BY diff, last_update) AS largest_at
FROM full_history
WHERE last_update >= DATE '2021-07-01' - 180 AND diff IS NOT NULL
GROUP BY ALL
HAVING n_corrections > 0
