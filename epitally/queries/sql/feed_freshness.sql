-- New, updated, stale and untimed places per country and report date.
WITH compared AS (
    SELECT *, lag(time IGNORE NULLS) OVER (PARTITION BY country_region, province_state, lat, long_
                                           ORDER BY report_date) AS time_before
    FROM (SELECT country_region, province_state, lat, long_, report_date, max(last_update) AS time
          FROM lake_reports GROUP BY ALL)
)
SELECT country_region, report_date,
       count(time) FILTER (time_before IS NULL) AS n_new,
       count(*) FILTER (time > time_before) AS n_updated,
       count(*) FILTER (time <= time_before) AS n_stale,
       count(*) - count(time) AS n_untimed,
       min(time) AS oldest_update
FROM compared
GROUP BY ALL
