-- The lake after loading the archive, which ends two days before the run.
-- uses: typed_reports
SELECT year(report_date)::INT AS report_year, *
FROM typed_reports
WHERE report_date <= DATE '2021-06-29'
