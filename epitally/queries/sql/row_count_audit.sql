-- Each year's conformed rows, and how many survive typing.
-- uses: typed_lines
SELECT year(report_date)::INT AS report_year, count(DISTINCT report_date) AS n_dates,
       count(*) AS n_rows, count(last_update) AS n_timed,
       count(*) FILTER (text.last_update IS NOT NULL AND last_update IS NULL) AS n_time_lost,
       count(confirmed) AS n_counted,
       count(*) FILTER (lat IS NOT NULL AND long_ IS NOT NULL) AS n_located
FROM typed_lines
WHERE is_current
GROUP BY ALL
