-- The last history row of every location.
-- uses: differenced_observations
SELECT coordinates, province_state, country_region, last_update, confirmed, incident_rate, diff
FROM differenced_observations
QUALIFY seq = max(seq) OVER (PARTITION BY coordinates, province_state)
