-- The series that mix several labels.
-- uses: differenced_observations
WITH marked AS (
    SELECT *, row_number() OVER series > 1
              AND (country_region IS DISTINCT FROM lag(country_region) OVER series
                   OR province_state IS DISTINCT FROM lag(province_state) OVER series) AS is_switch
    FROM differenced_observations
    WINDOW series AS (PARTITION BY coordinates ORDER BY seq)
)
SELECT coordinates, count(DISTINCT (country_region, province_state)) AS n_labels,
       count(*) AS n_rows, count(*) FILTER (is_switch) AS n_switches,
       coalesce(sum(diff) FILTER (diff > 0), 0)::BIGINT AS positive_cases,
       coalesce(sum(diff) FILTER (diff > 0 AND is_switch), 0)::BIGINT AS switch_cases
FROM marked
GROUP BY ALL
HAVING n_labels > 1
