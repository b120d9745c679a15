-- The rows and cases that each published table holds for every series.
-- uses: full_history, recent_daily_cases, recent_case_totals
SELECT table_name, coordinates, count(*) AS n_rows, sum(cases)::BIGINT AS cases
FROM (SELECT 'fulldataset' AS table_name, coordinates, diff AS cases FROM full_history
      UNION ALL SELECT 'fulldataset_partitioned', coordinates, diff FROM full_history
      UNION ALL SELECT 'cases_last_3m', coordinates, cases FROM recent_daily_cases
      UNION ALL SELECT 'monthly_cases_grouped', coordinates, monthly_cases FROM recent_case_totals)
GROUP BY ALL
