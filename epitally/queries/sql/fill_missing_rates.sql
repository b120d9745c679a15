-- The lake with null rates and ratios filled in.
WITH peopled AS (
    SELECT *, median(CASE WHEN confirmed > 0 AND incident_rate > 0 AND isfinite(incident_rate)
                          THEN 1e5 * confirmed / incident_rate END)
                  OVER (PARTITION BY country_region, province_state, lat, long_) AS population
    FROM lake_reports
), derived AS (
    SELECT *, CASE WHEN confirmed >= 0 THEN 1e5 * confirmed / population END AS rate,
           CASE WHEN confirmed > 0 AND deaths >= 0 THEN 1e2 * deaths / confirmed END AS ratio
    FROM peopled
)
SELECT country_region, province_state, lat, long_, report_date, confirmed, deaths, population,
       coalesce(incident_rate, rate) AS incident_rate,
       coalesce(case_fatality_ratio, ratio) AS case_fatality_ratio,
       derived.incident_rate IS NULL AND rate IS NOT NULL AS rate_filled,
       derived.case_fatality_ratio IS NULL AND ratio IS NOT NULL AS ratio_filled
FROM derived
