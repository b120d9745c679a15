-- The recent increases that have both coordinates.
-- uses: differenced_observations
SELECT lat, long_, province_state, last_update::DATE AS date, diff AS cases,
       abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0) AS is_valid
FROM differenced_observations
WHERE diff > 0 AND last_update >= DATE '2021-07-01' - 180 AND lat IS NOT NULL AND long_ IS NOT NULL
