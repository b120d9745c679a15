-- Every timed report with its series key and its increase in confirmed cases.
-- uses: differenced_observations
SELECT province_state, country_region, last_update, confirmed, deaths, coordinates, incident_rate,
       case_fatality_ratio, diff
FROM differenced_observations
