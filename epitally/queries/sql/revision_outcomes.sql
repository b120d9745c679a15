-- What the winning revision of every key does to the lake.
-- uses: winning_revisions
WITH counted AS (
    SELECT a.*, count(b.report_date) AS old_rows
    FROM winning_revisions a LEFT JOIN lake_reports b ON a.report_date = b.report_date
     AND a.country_region IS NOT DISTINCT FROM b.country_region
     AND a.province_state IS NOT DISTINCT FROM b.province_state
     AND a.lat IS NOT DISTINCT FROM b.lat AND a.long_ IS NOT DISTINCT FROM b.long_
    GROUP BY ALL
)
SELECT report_date, country_region, province_state, lat, long_, revision_id, old_rows,
       CASE WHEN withdrawn THEN if(old_rows > 0, 'deleted', 'ignored')
            ELSE if(old_rows > 0, 'replaced', 'inserted') END AS outcome,
       if(withdrawn, NULL, confirmed) AS confirmed, if(withdrawn, NULL, deaths) AS deaths
FROM counted
