-- Rows and late rows per country over sliding weeks of load time.
SELECT country_region, period_start, count(*) AS n_rows, count(*) FILTER (delay > 1) AS n_late,
       max(delay)::INT AS max_delay_days, count(*) - count(last_update) AS n_untimed
FROM (SELECT *, loaded_at::DATE - report_date AS delay,
             loaded_at::DATE - unnest(range(7))::INT AS period_start
      FROM lake_reports)
GROUP BY ALL
