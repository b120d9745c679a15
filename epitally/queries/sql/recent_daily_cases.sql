-- Each positive increase of the last 180 days.
-- uses: full_history
SELECT coordinates, province_state, last_update::DATE AS date, diff AS cases, incident_rate
FROM full_history
WHERE diff > 0 AND last_update >= DATE '2021-07-01' - 180
