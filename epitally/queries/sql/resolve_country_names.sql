-- The current name of every country label in the lake.
WITH RECURSIVE labels AS (
    SELECT country_region, count(*) AS n_rows, min(report_date) AS first_date,
           max(report_date) AS last_date
    FROM lake_reports GROUP BY ALL
), walks(country_region, path) AS (
    SELECT country_region, [country_region] FROM labels
    UNION ALL
    SELECT country_region, list_append(path, new_name)
    FROM walks JOIN country_renames ON old_name = path[-1]
    WHERE NOT list_contains(path, new_name)
), resolved AS (
    SELECT country_region, path,
           if(new_name IS NULL, path[-1], list_min(path[list_position(path, new_name):]))
               AS current_name
    FROM walks LEFT JOIN country_renames ON old_name = path[-1]
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY country_region)
)
SELECT labels.country_region, current_name,
       coalesce(list_position(path, current_name) - 1, 0)::INT AS n_steps,
       n_rows, first_date, last_date
FROM labels JOIN resolved ON labels.country_region IS NOT DISTINCT FROM resolved.country_region
