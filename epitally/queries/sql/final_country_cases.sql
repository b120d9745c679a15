-- Each country's new cases per date once all rows and revisions are in: what the nowcast aims at.
-- uses: merge_revisions
WITH counts AS (
    SELECT country_region, province_state, lat, long_, report_date, max(confirmed)::BIGINT AS total
    FROM merge_revisions
    WHERE confirmed >= 0
    GROUP BY ALL
), rises AS (
    SELECT country_region, report_date,
           total - lag(total) OVER (
               PARTITION BY country_region, province_state, lat, long_ ORDER BY report_date) AS rise
    FROM counts
)
SELECT country_region, report_date, sum(greatest(rise, 0))::BIGINT AS latest
FROM rises
GROUP BY ALL
