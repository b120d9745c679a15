-- Runs of at least three reports that left out a place.
WITH presence AS (
    SELECT *, lead(report_date) OVER (PARTITION BY country_region, province_state, lat, long_
                                      ORDER BY report_date) AS resumed_on
    FROM (SELECT DISTINCT country_region, province_state, lat, long_, report_date FROM lake_reports)
)
SELECT country_region, province_state, lat, long_, min(missed) AS gap_start, max(missed) AS gap_end,
       count(*)::INT AS n_missed, resumed_on
FROM presence JOIN (SELECT DISTINCT report_date AS missed FROM lake_reports)
  ON missed > report_date AND missed < coalesce(resumed_on, DATE 'infinity')
GROUP BY ALL
HAVING count(*) >= 3
