-- Calendar-month cases and deaths per province, per country and for the world.
-- uses: daily_place_series
SELECT CASE grouping(country_region, province_state)
            WHEN 0 THEN 'province' WHEN 1 THEN 'country' ELSE 'world' END AS level,
       date_trunc('month', date)::DATE AS month_start, country_region, province_state,
       sum(new_cases)::BIGINT AS cases, sum(new_deaths)::BIGINT AS deaths,
       count(DISTINCT (country_region, province_state, lat, long_)) FILTER (reported) AS n_places
FROM daily_place_series
GROUP BY month_start, ROLLUP (country_region, province_state)
