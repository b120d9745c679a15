-- The lake with the winning revisions merged in.
-- uses: winning_revisions
SELECT a.* EXCLUDE loaded_at, NULL::BIGINT AS revision_id
FROM lake_reports a ANTI JOIN winning_revisions b ON a.report_date = b.report_date
 AND a.country_region IS NOT DISTINCT FROM b.country_region
 AND a.province_state IS NOT DISTINCT FROM b.province_state
 AND a.lat IS NOT DISTINCT FROM b.lat AND a.long_ IS NOT DISTINCT FROM b.long_
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, withdrawn) FROM winning_revisions WHERE NOT withdrawn
