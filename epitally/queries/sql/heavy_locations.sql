-- The labels with at least 0.5% of the recent cases at valid points.
-- uses: recent_point_cases
SELECT province_state, sum(cases)::BIGINT AS estimated_cases,
       sum(sum(cases)) OVER ()::BIGINT AS total_cases
FROM recent_point_cases
WHERE is_valid
GROUP BY province_state
QUALIFY 200 * estimated_cases >= total_cases
