-- Every date of the lake after the dates that it lacked were loaded.
-- uses: typed_reports
SELECT report_date, added, count(*) AS n_rows, count(last_update) AS n_timed,
       sum(confirmed)::BIGINT AS confirmed_sum
FROM (SELECT *, false AS added FROM lake_reports
      UNION ALL BY NAME
      SELECT *, true AS added FROM typed_reports
      WHERE report_date <= DATE '2021-06-30'
        AND report_date NOT IN (SELECT report_date FROM lake_reports))
GROUP BY ALL
