-- The places that are clustered: with rows in all six months, and at least 100 cases in them.
-- uses: daily_place_series
SELECT country_region, province_state, lat, long_, sum(greatest(cases, 0))::BIGINT AS total_cases
FROM (SELECT country_region, province_state, lat, long_, month(date), sum(new_cases) AS cases
      FROM daily_place_series
      WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
      GROUP BY ALL)
GROUP BY ALL
HAVING count(*) = 6 AND total_cases >= 100
