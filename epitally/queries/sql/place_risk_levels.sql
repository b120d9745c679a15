-- Advice for every place by its latest weekly incidence.
WITH rates AS (
    SELECT country_region, province_state, lat, long_, report_date, max(incident_rate) AS rate
    FROM lake_reports
    WHERE incident_rate >= 0 AND isfinite(incident_rate) AND report_date <= DATE '2021-07-01'
    GROUP BY ALL
), latest AS (
    SELECT country_region, province_state, lat, long_, max(report_date) AS latest_date,
           arg_max(rate, report_date) AS latest_rate
    FROM rates GROUP BY ALL
), based AS (
    SELECT a.*, max(b.report_date) AS base_date, arg_max(b.rate, b.report_date) AS base_rate
    FROM latest a LEFT JOIN rates b ON b.report_date <= latest_date - 7
     AND a.country_region IS NOT DISTINCT FROM b.country_region
     AND a.province_state IS NOT DISTINCT FROM b.province_state
     AND a.lat IS NOT DISTINCT FROM b.lat AND a.long_ IS NOT DISTINCT FROM b.long_
    GROUP BY ALL
)
SELECT country_region, province_state, lat, long_, latest_date, base_date,
       7 * (latest_rate - base_rate) / (latest_date - base_date) AS weekly_incidence,
       CASE WHEN weekly_incidence IS NULL OR latest_date < DATE '2021-06-17' THEN 'unknown'
            WHEN weekly_incidence < 50 THEN 'go_out'
            WHEN weekly_incidence < 200 THEN 'wear_mask'
            ELSE 'stay_home' END AS advice
FROM based
