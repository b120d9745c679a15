-- Every report date of the lake as stored, after a merge, after a load, and with May restored.
-- uses: merge_revisions, deliveries, typed_reports
WITH original AS (
    SELECT report_date, confirmed, NULL::BIGINT AS revision_id FROM lake_reports
), merged AS (
    SELECT report_date, confirmed, revision_id FROM merge_revisions
), loaded AS (
    SELECT * FROM merged
    WHERE report_date NOT IN (SELECT report_date FROM deliveries
                              WHERE report_date = DATE '2021-06-30'
                                AND is_current AND n_missing_columns = 0)
    UNION ALL
    SELECT report_date, confirmed, NULL FROM typed_reports WHERE report_date = DATE '2021-06-30'
), versions AS (
    SELECT 1 AS version, * FROM original
    UNION ALL SELECT 2, * FROM merged
    UNION ALL SELECT 3, * FROM loaded
    UNION ALL SELECT 4, * FROM loaded WHERE date_trunc('month', report_date) <> DATE '2021-05-01'
    UNION ALL SELECT 4, * FROM original WHERE date_trunc('month', report_date) = DATE '2021-05-01'
)
SELECT version, report_date, count(*) AS n_rows, count(revision_id) AS n_revised,
       sum(confirmed)::BIGINT AS confirmed_sum
FROM versions
GROUP BY ALL
