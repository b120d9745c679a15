-- The lake with one day replaced by its report, if that was accepted.
-- uses: deliveries, typed_reports
SELECT * FROM typed_reports WHERE report_date = DATE '2021-06-30'
UNION ALL BY NAME
SELECT * EXCLUDE loaded_at
FROM lake_reports
WHERE report_date NOT IN (SELECT report_date FROM deliveries
                          WHERE report_date = DATE '2021-06-30'
                            AND is_current AND n_missing_columns = 0)
