-- The rows on which a nowcast is scored: each country's cases as known on past days, and in the end.
-- uses: final_country_cases
WITH days AS (
    SELECT DATE '2021-03-01' + n::INT AS as_of FROM range(92) days(n)
), claims AS (
    SELECT *, loaded_at AS known_at, false AS withdrawn FROM lake_reports
    UNION ALL BY NAME
    SELECT *, issued_at AS known_at FROM report_revisions
), known AS (
    SELECT as_of, country_region, province_state, lat, long_, report_date, confirmed
    FROM claims JOIN days ON known_at::DATE <= as_of
    QUALIFY NOT withdrawn AND row_number() OVER (
        PARTITION BY as_of, report_date, country_region, province_state, lat, long_
        ORDER BY issued_at DESC NULLS LAST, revision_id DESC, confirmed DESC NULLS LAST) = 1
), rises AS (
    SELECT *, confirmed::BIGINT - lag(confirmed) OVER (
        PARTITION BY as_of, country_region, province_state, lat, long_ ORDER BY report_date) AS rise
    FROM known
    WHERE confirmed >= 0
), sums AS (
    SELECT as_of, country_region, report_date, sum(greatest(rise, 0))::BIGINT AS cases
    FROM rises
    GROUP BY ALL
), asked AS (
    SELECT as_of, country_region, as_of - unnest(range(1, 8))::INT AS date
    FROM (SELECT DISTINCT as_of, country_region FROM known
          WHERE report_date BETWEEN as_of - 14 AND as_of - 1)
)
SELECT a.*, coalesce(k.cases, 0) AS known_cases, coalesce(f.latest, 0) AS final_cases
FROM asked a
LEFT JOIN sums k ON k.as_of = a.as_of AND k.report_date = a.date
 AND k.country_region IS NOT DISTINCT FROM a.country_region
LEFT JOIN final_country_cases f ON f.report_date = a.date
 AND f.country_region IS NOT DISTINCT FROM a.country_region
