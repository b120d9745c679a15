-- New cases per province and day over the last three months.
-- uses: recent_daily_cases
SELECT province_state, date, sum(cases)::BIGINT AS cases
FROM recent_daily_cases
WHERE date >= DATE '2021-04-01'
GROUP BY ALL
