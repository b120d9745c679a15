-- Each location's new cases of the last 180 days.
-- uses: recent_daily_cases
SELECT coordinates, province_state, sum(cases)::BIGINT AS monthly_cases
FROM recent_daily_cases
GROUP BY ALL
