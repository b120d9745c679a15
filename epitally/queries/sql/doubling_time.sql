-- The latest earlier day on which a place had at most half its cases.
-- uses: daily_place_series
SELECT a.country_region, a.province_state, a.lat, a.long_, a.date, a.confirmed,
       max(b.date) AS half_date, (a.date - max(b.date))::INT AS doubling_days
FROM daily_place_series a LEFT JOIN daily_place_series b
  ON b.date < a.date AND 2 * b.confirmed <= a.confirmed
 AND a.country_region IS NOT DISTINCT FROM b.country_region
 AND a.province_state IS NOT DISTINCT FROM b.province_state
 AND a.lat IS NOT DISTINCT FROM b.lat AND a.long_ IS NOT DISTINCT FROM b.long_
WHERE a.confirmed >= 100
GROUP BY a.country_region, a.province_state, a.lat, a.long_, a.date, a.confirmed
